"""Point-in-time evaluation of URL blocklists and allowlists at each capture's fetch time.

A list is a history of dated entries ``(list_name, rule, action, effective_at, expires_at)``. A rule
is a host, which also matches its subdomains, optionally followed by a path, which also matches its
subpaths. The action is ``block``, ``allow`` or ``remove``.

Captures are never joined to a rule's full history. They are unioned with its validity intervals
into one range-partitioned timeline, so hot hosts and frequently updated rules do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframes.plans.lineage import TempTableScope
from quadframes.plans.skew import add_preceding_max, prepare_for_skew_join

# In ascending precedence, which breaks ties between entries with the same rule and timestamp.
ACTIONS = ("allow", "block", "remove")

# An optional scheme and user, then the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"\A\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
)


def _split_non_empty(text: Column, separator: str) -> Column:
    return F.array_remove(F.split(text, separator), "")


def _host_labels(url: Column) -> Column:
    return _split_non_empty(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\.")


def _path_segments(url: Column) -> Column:
    return _split_non_empty(F.regexp_extract(url, _URL_PATTERN, 2), "/")


def _rule_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``(list_name, rule, action, valid_from, valid_to)`` for each block or allow entry.

    An entry is valid from ``effective_at`` (inclusive) to the earlier of its ``expires_at`` and the
    next entry for the same list and rule (exclusive); ``valid_to`` is null if neither exists.
    Entries without a host, an effective time or a known action are dropped, a null list name is
    treated as the empty string, and entries are deduplicated.
    """
    raw_rule = F.col("rule")
    normalized = entries.filter(F.size(_host_labels(raw_rule)) > 0).select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        _rule_key(_host_labels(raw_rule), _path_segments(raw_rule)).alias("rule"),
        F.col("effective_at").alias("valid_from"),
        F.struct(
            F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("strength"),
            F.col("expires_at").isNull().alias("is_lasting"),
            "expires_at",
            "action",
        ).alias("entry"),
    )
    changes = (
        normalized.filter(
            F.col("valid_from").isNotNull() & (F.col("entry.strength") > 0)
        )
        .groupBy("list_name", "rule", "valid_from")
        .agg(F.max("entry").alias("entry"))
        .withColumn("age", -F.unix_micros("valid_from"))
    )
    with_next = add_preceding_max(
        changes, ["list_name", "rule"], "age", F.col("age"), "next_age"
    )
    valid_to = F.least(
        F.timestamp_micros(-F.col("next_age")), F.col("entry.expires_at")
    )
    intervals = with_next.select(
        "list_name", "rule", "entry.action", "valid_from", valid_to.alias("valid_to")
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def _join_matching_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to every matching rule and its specificity, regardless of validity time."""
    rules = intervals.select(
        "list_name",
        "rule",
        F.size(_host_labels(F.col("rule"))).alias("n_labels"),
        F.size(_path_segments(F.col("rule"))).alias("n_segments"),
    )
    # Cap join keys at the maximum rule depth, so very long URLs do not generate extra keys.
    max_labels, max_segments = rules.agg(F.max("n_labels"), F.max("n_segments")).first()
    labels = F.col("labels")
    segments = F.col("segments")

    def length_range(parts: Column, min_len: int, max_len: int | None) -> Column:
        return F.sequence(
            F.lit(min_len), F.least(F.size(parts), F.lit(max_len or min_len))
        )

    def keys_for_host_suffix(n: Column) -> Column:
        return F.transform(
            length_range(segments, 0, max_segments),
            lambda m: _rule_key(F.slice(labels, -n, n), F.slice(segments, 1, m)),
        )

    parsed = captures.withColumns(
        {"labels": _host_labels(F.col("url")), "segments": _path_segments(F.col("url"))}
    ).filter((F.size(labels) > 0) & F.col("fetched_at").isNotNull())
    join_keys = F.flatten(
        F.transform(length_range(labels, 1, max_labels), keys_for_host_suffix)
    )
    candidates = parsed.select(
        "capture", "fetched_at", F.explode(join_keys).alias("rule")
    )
    return candidates.join(prepare_for_skew_join(rules.distinct()), "rule")


def _join_active_entries(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each match to the ``latest`` interval at fetch time, keeping only active ones."""

    def event_sort_key(time_col: str, tiebreaker: int, capture: Column) -> Column:
        fields = (
            F.col(time_col).alias("at"),
            F.lit(tiebreaker).alias("turn"),
            capture.alias("capture"),
        )
        return F.struct(*fields).alias("moment")

    interval_starts = intervals.select(
        "list_name",
        "rule",
        event_sort_key("valid_from", 0, F.lit(b"")),
        F.struct("valid_from", "valid_to", "action").alias("opened"),
    )
    fetches = matches.select(
        "list_name",
        "rule",
        event_sort_key("fetched_at", 1, F.col("capture")),
        "n_labels",
        "n_segments",
    )
    timeline = fetches.unionByName(interval_starts, allowMissingColumns=True)
    with_latest = add_preceding_max(
        timeline, ["list_name", "rule"], "moment", F.col("opened"), "latest"
    )
    is_active = "latest IS NOT NULL AND (latest.valid_to IS NULL OR moment.at < latest.valid_to)"
    return with_latest.filter(f"moment.turn = 1 AND {is_active}")


def apply_url_lists(
    captures: DataFrame, entries: DataFrame, key: str = "page_id"
) -> DataFrame:
    """Return ``key, url, fetched_at``, a ``blocked`` flag and the deciding entry for each capture.

    ``n_active`` counts the entries that matched the URL at fetch time. Precedence goes to the
    longest host, then the longest path, then ``block`` over ``allow``, then the list name that
    sorts last. The deciding entry is returned as ``list_name, rule, action, valid_from, valid_to``.
    Matching ignores the scheme, user, port, query and host case.

    A capture without a host or a fetch time has no active entry and is not blocked. Rows are
    deduplicated on key, URL and fetch time, treating nulls as equal. Other columns are ignored.
    """
    identity = F.to_json(F.struct("id", "url", F.unix_micros("fetched_at").alias("at")))
    captures = captures.select(F.col(key).alias("id"), "url", "fetched_at").withColumn(
        "capture", F.unhex(F.md5(identity))
    )
    captures = captures.distinct()
    with TempTableScope() as temp_tables:
        intervals = temp_tables.save(validity_intervals(entries))
        active = _join_active_entries(
            _join_matching_rules(captures, intervals), intervals
        )
    entry_cols = [
        "latest.action",
        "list_name",
        "rule",
        "latest.valid_from",
        "latest.valid_to",
    ]
    decisions = active.groupBy("moment.capture").agg(
        F.count("*").alias("n_active"),
        F.max(F.struct("n_labels", "n_segments", *entry_cols)).alias("entry"),
    )
    return captures.join(decisions, "capture", "left").select(
        F.col("id").alias(key),
        "url",
        "fetched_at",
        F.col("entry.action").eqNullSafe("block").alias("blocked"),
        F.coalesce("n_active", F.lit(0)).alias("n_active"),
        *(
            f"entry.{name}"
            for name in ("list_name", "rule", "action", "valid_from", "valid_to")
        ),
    )
