"""Detect secrets and use corpus-wide ownership to distinguish live credentials from examples.

Regexes find candidates, which are then identified by SHA-256, so raw values are never shuffled or
stored. A value found across many repositories and owners is a copied example. A random-looking
value with a single owner is likely live, and is also detected where it appears without a keyword.
Only built-in Spark functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframes.llm.corpus import (
    select_docs_with_id,
    document_struct,
    filter_to_ids,
    exclude_ids,
)
from quadframes.plans.lineage import TempTableScope, materialize
from quadframes.plans.skew import prepare_for_skew_join


class Detector(NamedTuple):
    """A regex and minimum value length. ``group`` captures the value and must end the match."""

    kind: str
    pattern: str
    group: int
    shortest: int


# These matches are always reported: assigned values, cloud access key ids and long hex strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Detector("hex", r"[0-9a-f]{32,}", 0, 32),
)
BASE_KINDS = [detector.kind for detector in BASE_DETECTORS]

# Any other token containing a digit. Reported only if its ownership suggests a credential.
BARE_TOKEN_DETECTOR = Detector(
    "bare",
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,}+={0,2}",
    0,
    8,
)

# Substrings that commonly mark a value as a placeholder.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{6}|12345678"
)

# Minimum length for a mixed-case alphanumeric token to look like a generated key without context.
GENERATED_KEY_LENGTH = 24

MASK = "<SECRET>"


def _extract_matches(detector: Detector) -> Column:
    """Return each match's length, value and end offset relative to the previous match's end."""
    text, pattern = F.col("text"), detector.pattern

    def build_match_struct(gap: Column, match: Column) -> Column:
        value = (
            F.regexp_extract(match, pattern, detector.group)
            if detector.group
            else match
        )
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            (F.length(gap) + F.length(match)).alias("step"),
            F.length(match).alias("width"),
            F.when(F.length(value) >= detector.shortest, value).alias("value"),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    match_structs = F.zip_with(F.split(text, pattern), matches, build_match_struct)
    return F.when(text.rlike(pattern), match_structs).otherwise(F.array())


def _looks_random(value: Column) -> Column:
    num_distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    is_varied = num_distinct_chars >= F.least(F.length(value) / 2, F.lit(10))
    is_mixed = value.rlike("[A-Za-z]") & value.rlike(r"[0-9]|\AAKIA|[a-z][A-Z]")
    return is_varied & is_mixed & ~value.rlike(PLACEHOLDER_PATTERN)


def _looks_generated(value: Column) -> Column:
    """Flag long values that alternate digits, uppercase and lowercase far more than names do."""
    runs = F.regexp_count(value, F.lit("[0-9]+|[A-Z]+|[a-z]+"))
    is_long = F.length(value) >= GENERATED_KEY_LENGTH
    return (
        is_long
        & value.rlike("[A-Z]")
        & value.rlike("[a-z]")
        & (runs >= 0.4 * F.length(value))
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return each candidate's span and hash, dropping bare tokens that overlap a base span."""
    matches = F.concat(*map(_extract_matches, (*BASE_DETECTORS, BARE_TOKEN_DETECTOR)))
    value = F.col("match.value")
    exploded = docs.select(
        "doc_id", "repository", "owner", F.posexplode(matches).alias("n", "match")
    )
    hashed = exploded.filter(F.col("match.step").isNotNull()).select(
        *exploded.drop("match").columns,
        "match.kind",
        "match.step",
        "match.width",
        F.length(value).alias("length"),
        F.sha2(value, 256).alias("sha256"),
        _looks_random(value).alias("looks_random"),
        _looks_generated(value).alias("looks_generated"),
    )
    doc_window = Window.partitionBy("doc_id")
    end = F.sum("step").over(Window.partitionBy("doc_id", "kind").orderBy("n"))
    spans = (
        hashed.repartition("doc_id")
        .dropDuplicates(["doc_id", "n"])
        .withColumn("end", end)
        .filter(F.col("sha256").isNotNull())
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("width"))
    )
    is_base = F.col("kind").isin(BASE_KINDS)
    prev_end = F.max(F.when(is_base, F.col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (prev_end > F.col("start")) | (next_start < F.col("end"))
    flagged = spans.withColumn("stays", is_base | ~F.coalesce(overlaps, F.lit(False)))
    return flagged.filter("stays").drop("n", "step", "width", "length", "stays")


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per hash, pre-aggregating before each shuffle."""
    is_flagged = F.bool_or("is_flagged").alias("is_flagged")
    return (
        candidates.withColumn("is_flagged", F.col("kind").isin(BASE_KINDS))
        .groupBy("sha256", "owner", "repository")
        .agg(is_flagged)
        .groupBy("sha256", "owner")
        .agg(is_flagged, F.count("*").alias("n"))
        .groupBy("sha256")
        .agg(
            is_flagged,
            F.sum("n").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )


def find_secrets(
    docs: DataFrame,
    *,
    repository: str = "doc_id",
    owner: str = "source",
    example_repositories: int = 10,
    example_owners: int = 5,
) -> DataFrame:
    """Detect and classify secrets, returning one row per occurrence.

    Columns: ``doc_id, kind, start, end, sha256, n_repositories, n_owners, verdict, match_start``.

    ``start`` and ``end`` are the value's zero-based code point offsets, with ``end`` exclusive. The
    full match, which includes the keyword for an assignment, begins at ``match_start``.

    The verdict is ``example`` if the value appears in at least ``example_repositories``
    repositories across at least ``example_owners`` owners. Otherwise, a random-looking value is
    ``live`` with one owner or ``shared`` with several, and any other value is ``weak``.

    Besides the base kinds, ``reuse`` is a live or shared value that a base pattern found elsewhere,
    and ``opaque`` is a live value that looks like a generated key.

    ``repository`` and ``owner`` are column names; null counts as a distinct value in both. Null
    text is treated as empty. Duplicate rows count once. Rows without an id and all other columns
    are ignored.
    """
    ownership_cols = F.col(repository).alias("repository"), F.col(owner).alias("owner")
    n_owners = F.col("n_owners")
    is_widespread = (F.col("n_repositories") >= example_repositories) & (
        n_owners >= example_owners
    )
    verdict = (
        F.when(is_widespread, "example")
        .when(~F.col("looks_random"), "weak")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    kind = (
        F.when(F.col("kind").isin(BASE_KINDS), F.col("kind"))
        .when(F.col("is_flagged") & verdict.isin("live", "shared"), "reuse")
        .when(F.col("looks_generated") & (verdict == "live"), "opaque")
    )
    with TempTableScope() as temp_tables:
        candidates = temp_tables.save(
            _find_candidates(select_docs_with_id(docs, *ownership_cols))
        )
        classified = candidates.join(
            prepare_for_skew_join(_count_repositories_and_owners(candidates)), "sha256"
        ).select(
            "doc_id",
            kind.alias("kind"),
            *("start", "end", "sha256", "n_repositories", "n_owners"),
            verdict.alias("verdict"),
            "match_start",
        )
        return materialize(classified.filter(F.col("kind").isNotNull()))


def summarize_secrets(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id`` with its spans and counts by base kind and verdict.

    ``spans`` lists each full match as ``kind:start:end``, sorted by start and then kind, and is
    empty if there are no secrets. ``base_sha256`` is the digest of that list for base kinds only.
    """
    kinds = F.lit([*BASE_KINDS, "reuse", "opaque"])
    span = F.struct(
        "match_start",
        F.array_position(kinds, F.col("kind")).alias("turn"),
        F.concat_ws(":", "kind", "match_start", "end").alias("text"),
    )

    def format_spans(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, span)))["text"], ","
        )

    ids = select_docs_with_id(docs).select("doc_id").distinct()
    per_document = ids.join(spans, "doc_id", "left").groupBy("doc_id")
    return per_document.agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(F.col("kind").isin(BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("kind").isNotNull()).alias("spans"),
        *(
            F.count_if(F.col("verdict") == name).alias(f"n_{name}")
            for name in ("live", "example")
        ),
    )


def redact_secrets(docs: DataFrame, spans: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace every secret span with ``mask``, except for widely copied examples.

    Overlapping spans are merged into one mask. All rows are kept and other columns are unchanged.
    """
    secrets = spans.filter(F.col("verdict") != "example")
    span_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_end = F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1))
    gap_before = F.when(F.col("start") >= F.col("reach"), F.struct("reach", "start"))
    doc_gaps = (
        secrets.withColumn("reach", F.coalesce(prev_end, F.lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(gap_before)).alias("gaps"),
            F.max("end").alias("last"),
        )
    )
    # Array slices cost the same at any offset, whereas substring scans from the start of the text.
    chars = F.col("letters")

    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(
            F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), ""
        )

    masked = F.concat_ws(
        mask,
        F.transform("gaps", lambda gap: slice_text(gap["reach"], gap["start"])),
        slice_text(F.col("last"), F.size(chars)),
    )
    affected = (
        filter_to_ids(docs, secrets)
        .select("doc_id", document_struct())
        .join(doc_gaps, "doc_id")
    )
    redacted = affected.withColumn("letters", F.split("document.text", "")).select(
        F.col("document").withField("text", masked).alias("document")
    )
    return exclude_ids(docs, secrets).union(redacted.select("document.*"))
