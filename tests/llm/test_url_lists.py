import random
from urllib.parse import urlsplit

from pyspark.sql.functions import col, lit

from termtide.llm.url_lists import apply_url_lists, build_validity_intervals
from termtide.operators import joins
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import assert_native_plan

# Timestamps are in seconds. All hosts and lists are synthetic.
ENTRY_SCHEMA = "list_name string, pattern string, action string, listed_at bigint, expires_at bigint"
CAPTURE_SCHEMA = "url string, fetched_at bigint"
ENTRY_LOG = [
    ("abuse", "bad.example", "block", 10, None),
    ("abuse", "HTTPS://Bad.Example/", "remove", 20, None),
    ("abuse", "bad.example", "block", 30, 40),
    ("abuse", "bad.example", "allow", 30, None),
    ("reviewed", "bad.example/docs", "allow", 15, None),
    ("reviewed", "bad.example/docs", "allow", 17, None),
    (None, "cdn.bad.example", "block", 0, None),
    ("abuse", None, "block", 0, None),
    ("abuse", "undated.example", "block", None, None),
    ("abuse", "other.example", None, 0, None),
]


def classify_test_captures(spark, captures, entries=ENTRY_LOG):
    return apply_url_lists(
        spark.createDataFrame(captures, CAPTURE_SCHEMA),
        spark.createDataFrame(entries, ENTRY_SCHEMA),
    )


def is_blocked(url: str, fetched_at: int, entries: list[tuple]) -> bool:
    """Replay the entry log up to ``fetched_at`` and check the URL against every active entry."""
    latest_entries = {}
    for list_name, pattern, action, listed_at, expires_at in entries:
        entry = (
            listed_at,
            ["remove", "allow", "block"].index(action),
            expires_at or float("inf"),
        )
        if listed_at <= fetched_at:
            latest_entries[list_name, pattern] = max(
                latest_entries.get((list_name, pattern), entry), entry
            )
    url_parts, matches = urlsplit(url), [(0, 0, 0)]
    for (_, pattern), (_, action, expires_at) in latest_entries.items():
        host, _, path = pattern.partition("/")
        is_match = f".{url_parts.hostname}".endswith(
            f".{host}"
        ) and f"{url_parts.path}/".startswith(f"/{path}/" if path else "/")
        if is_match and action and fetched_at < expires_at:
            matches.append((len(host), len(path), action))
    return max(matches)[2] == 2


def test_builds_validity_intervals_from_entry_log(spark):
    intervals_df = build_validity_intervals(
        spark.createDataFrame(ENTRY_LOG + ENTRY_LOG, ENTRY_SCHEMA)
    )
    epoch_columns = [col(name).cast("long") for name in ("valid_from", "valid_to")]
    assert rows_of(intervals_df.select("rule", "action", *epoch_columns)) == [
        ("bad.example", "block", 10, 20),
        ("bad.example", "block", 30, 40),
        ("bad.example/docs", "allow", 15, None),
        ("cdn.bad.example", "block", 0, None),
    ]


def test_applies_url_lists_as_of_fetch_time(spark):
    expected = [
        *[
            ("http://bad.example/", fetched_at, fetched_at in (10, 19, 30))
            for fetched_at in (9, 10, 19, 20, 30, 40)
        ],
        ("https://user@WWW.bad.example.:8080/a?b#c", 12, True),
        ("http://notbad.example/", 12, False),
        ("http://good.example/?next=http://bad.example", 12, False),
        ("http://bad.example/docs/a", 12, True),
        ("http://bad.example/docs/a", 16, False),
        ("http://bad.example/docsify", 16, True),
        ("http://cdn.bad.example/docs", 16, True),
        ("http://" + "a." * 5000 + "bad.example" + "/b" * 5000, 12, True),
        *[("bad.example", 12, True)] * 2,
        *[
            (url, 12, False)
            for url in (
                None,
                "",
                "not a url",
                "/docs",
                "undated.example",
                "other.example",
            )
        ],
        ("http://bad.example/", None, False),
    ]
    result_df = classify_test_captures(spark, [row[:2] for row in expected])
    assert_native_plan(result_df)
    assert_rows_equal(result_df, expected, "url", "fetched_at", "blocked")


def test_matches_brute_force_with_large_list_and_skewed_host(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_ROWS", 5)
    monkeypatch.setattr(joins, "HOT_ROWS", 20)
    rng = random.Random(3)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "b.test", "hot.test", "hot.test"]
    paths = ["", "/p", "/p/q", "/r"]
    entries = [
        (
            rng.choice("AB"),
            rng.choice(hosts) + rng.choice(paths),
            action,
            listed_at,
            rng.choice([None, listed_at + 9]),
        )
        for listed_at in rng.choices(range(60), k=50)
        for action in rng.sample(["block", "allow", "remove"], 2)
    ]
    captures = [
        (f"http://{rng.choice(hosts)}{rng.choice(paths)}/z", rng.randrange(70))
        for _ in range(900)
    ]
    expected = [
        (url, fetched_at, is_blocked(url, fetched_at, entries))
        for url, fetched_at in captures
    ]
    assert_rows_equal(
        classify_test_captures(spark, captures, entries),
        expected,
        "url",
        "fetched_at",
        "blocked",
    )


def test_handles_empty_input_and_colliding_columns(spark):
    assert classify_test_captures(spark, []).count() == 0
    captures_df = spark.createDataFrame([("bad.example", 12)], CAPTURE_SCHEMA)
    captures_df = captures_df.withColumns(
        {name: lit(name) for name in ("place", "entry", "_salt", "blocked")}
    )
    result_df = apply_url_lists(
        captures_df, spark.createDataFrame([], ENTRY_SCHEMA).drop("expires_at")
    )
    assert rows_of(result_df) == [
        ("bad.example", 12, "place", "entry", "_salt", False, *[None] * 5)
    ]
