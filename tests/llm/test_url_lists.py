import random
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from quadframes.llm.url_lists import ACTIONS, apply_url_lists, validity_intervals
from tests.support import make_df, timestamp_at_minute, rows

ENTRIES_SCHEMA = "list_name string, rule string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def at(minute):
    return None if minute is None else timestamp_at_minute(minute)


def make_entries_df(*records):
    return make_df(
        ENTRIES_SCHEMA, [(*row[:3], at(row[3]), at(row[4])) for row in records]
    )


def captures(*records):
    df = make_df(
        CAPTURES_SCHEMA,
        [(page_id, url, at(minute)) for page_id, url, minute in records],
    )
    return df.withColumns(
        {name: F.lit(0) for name in ("rule", "blocked", "capture", "id")}
    )


def test_entry_is_valid_until_expired_or_superseded():
    entries_df = make_entries_df(
        *[("a", "Bad.Example.", "block", 1, None)] * 2,
        ("a", "http://bad.example/", "allow", 5, 7),
        ("a", "bad.example", "block", 9, 99),
        ("a", "bad.example", "remove", 12, None),
        ("a", "bad.example", "block", 12, None),
        (None, "bad.example//x/", "block", 3, None),
        ("a", "stale.example", "block", 3, 3),
        ("a", None, "block", 1, None),
        ("a", "bad.example", None, 2, None),
        ("a", "bad.example", "remove", None, None),
    )
    assert sorted(rows(validity_intervals(entries_df)), key=lambda row: row[3]) == [
        ("a", "bad.example", "block", at(1), at(5)),
        ("", "bad.example/x", "block", at(3), None),
        ("a", "bad.example", "allow", at(5), at(7)),
        ("a", "bad.example", "block", at(9), at(12)),
    ]


def test_rules_match_subdomains_and_paths_and_allow_incomplete_captures():
    entries_df = make_entries_df(
        ("a", "bad.example", "block", 1, 9), ("b", "bad.example/ok", "allow", 1, 99)
    )
    cases = {
        (1, "https://user@WWW.Bad.Example:8080/x?y#z", 1): True,
        (2, "https://bad.example/ok/page", 5): False,
        (3, "https://bad.example/okay", 5): True,
        (4, "https://notbad.example/", 5): False,
        (5, "https://good.example/?to=//bad.example", 5): False,
        (6, "bad.example", 0): False,
        (6, "bad.example", 8): True,
        (6, "bad.example", 9): False,
        (7, f"http://{'a.' * 5000}bad.example{'/b' * 5000}", 5): True,
        (None, "//bad.example", 5): True,
        (8, "bad.example", None): False,
        (9, None, 5): False,
        (10, "", 5): False,
    }
    actual = rows(apply_url_lists(captures(*cases, *cases), entries_df))
    assert len(actual) == len(cases)
    assert {row[:3]: row[3] for row in actual} == {
        (page_id, url, at(minute)): blocked
        for (page_id, url, minute), blocked in cases.items()
    }


def reference_active_rules(history, url, fetched_at):
    url_parts, latest_entries = urlsplit(url), {}
    for entry in sorted(
        history, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or 10**9)
    ):
        if entry[3] <= fetched_at:
            latest_entries[entry[:2]] = entry
    for list_name, rule, action, _, expires_at in latest_entries.values():
        host, _, path = rule.partition("/")
        matches = f".{url_parts.hostname}".endswith(
            f".{host}"
        ) and url_parts.path.startswith(f"/{path}")
        if (
            matches
            and action != "remove"
            and (expires_at is None or fetched_at < expires_at)
        ):
            yield host.count("."), bool(path), action, list_name, rule


def test_skewed_host_with_long_history_matches_reference(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    hosts = ["hot.example"] * 4 + ["m.hot.example", "cold.example", "example"]
    history = [
        (
            rng.choice("ab"),
            rng.choice(hosts) + rng.choice(["", "", "/x"]),
            rng.choice(ACTIONS),
            (effective_at := rng.randrange(100)),
            rng.choice([None, effective_at + 1 + rng.randrange(9)]),
        )
        for _ in range(150)
    ]
    capture_rows = [
        (n, f"https://{rng.choice(hosts)}/{rng.choice('xy')}/{n}", rng.randrange(110))
        for n in range(600)
    ]
    expected = []
    for page_id, url, fetched_at in capture_rows:
        active_rules = list(reference_active_rules(history, url, fetched_at))
        *_, action, list_name, rule = max(active_rules, default=[None] * 3)
        expected.append(
            (page_id, action == "block", len(active_rules), list_name, rule)
        )
    result_df = apply_url_lists(captures(*capture_rows), make_entries_df(*history))
    assert (
        sorted(rows(result_df["page_id", "blocked", "n_active", "list_name", "rule"]))
        == expected
    )


def test_empty_tables():
    assert apply_url_lists(
        captures(), make_entries_df(("a", "x.example", "block", 1, None))
    ).isEmpty()
    assert (
        not apply_url_lists(captures((1, "x.example", 1)), make_entries_df())
        .first()
        .blocked
    )
