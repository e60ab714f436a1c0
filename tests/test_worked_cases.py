"""Tests for every audit and demand report, using inputs small enough to verify by hand."""

from calendar import month_abbr
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from termtide.cli import JOBS
from termtide.schema import REQUIRED_HEADERS
from tests.compare import assert_rows_equal, sort_rows, rows_of
from tests.scenario import Scenario, write_files

JAN, FEB, MAR, APR, NOV = (date(2021, month, 1) for month in (1, 2, 3, 4, 11))


def feeds() -> Scenario:
    return (
        Scenario()
        .track("SG", "gold", "Gold", "plan", "fx rate", "loan", "desk")
        .track("HK", "gold")
        .sheet("TH", REQUIRED_HEADERS[1:], [["x"]])
        .primary(
            1,
            "SG",
            [
                ("gold", 10),
                ("GOLD", 20),
                ("plan", 30),
                ("fx  rate", 5),
                ("loans", "1,5"),
                ("desk", 8),
            ],
        )
        .secondary(1, "SG", [("gold", 25), ("plan", None), ("extra", 7)])
        .secondary(1, "MY", [("x", 1)])
        .primary(2, "SG", [("gold", 40), ("loans", 6), ("new", 1)])
        .primary(3, "TH")
        .primary(3, "HK", month="Okt 2021")
        .history("SG", "desk", "Nov", 2021, None)
        .history("SG", "old", "Oct", 2021, 3)
        .history("SG", "plan", "Oct", 2021, 4, keywords_grouping="Brand")
    )


def make_volume_series(
    keyword: str, *volumes, year: int = 2021, country: str = "SG", **overrides
) -> list[tuple]:
    """Build a keyword's monthly volume series starting in January. An ellipsis omits that month's row."""
    months = [
        (name, volume)
        for name, volume in zip(month_abbr[1:], volumes)
        if volume is not ...
    ]
    return [
        ((country, keyword, name, year, volume), overrides) for name, volume in months
    ]


def history(*series: list[tuple]) -> Scenario:
    scenario = Scenario()
    for values, overrides in sum(series, []):
        scenario.history(*values, **overrides)
    return scenario


def translation_scenario(**markets: list[tuple]) -> Scenario:
    scenario = Scenario()
    for market, pairs in markets.items():
        rows = [
            ["A", "S", "G", keyword, market, "xx", translation]
            for keyword, translation in pairs
        ]
        scenario.sheet(market, [*REQUIRED_HEADERS, "EN Translations"], rows)
    return scenario


def conflicting_catalog_scenario() -> Scenario:
    entries = [
        "A S gold",
        "A T loan",
        "B S gold",
        "B S loan",
        "B S plan",
        "B S fx",
        "C S FX",
        "C S desk",
    ]
    rows = [
        [bank, segment, "G", keyword, "SG", "xx"]
        for bank, segment, keyword in map(str.split, entries)
    ]
    return history(make_volume_series("plan", 90, 7, None)).sheet(
        "SG", REQUIRED_HEADERS, rows
    )


# Job name -> (input scenario, columns to compare, expected rows).
CASES = {
    "validate_drops": (
        feeds(),
        "drop_id market fault",
        [(3, "TH", "bad_catalog_sheet"), (3, "HK", "bad_period")],
    ),
    "pair_feeds": (
        feeds(),
        "drop_id market state primary_rows secondary_rows",
        [
            (1, "SG", "paired", 6, 3),
            (1, "MY", "secondary_only", None, 1),
            (2, "SG", "primary_only", 3, None),
        ]
        + [(3, market, "primary_only", 0, None) for market in ("TH", "HK")],
    ),
    "match_catalog_markets": (
        feeds(),
        "market state catalog_row_count",
        [("SG", "matched", 6), ("HK", "not_delivered", 1), ("TH", "not_delivered", 1)]
        * 2
        + [
            ("SG", "not_delivered", 6),
            ("HK", "matched", 1),
            ("TH", "unusable_sheet", 1),
        ],
    ),
    "catalog_coverage": (
        feeds(),
        "*",
        [(1, "SG", NOV, 6, 1, 2, 1, 2, 0.5), (2, "SG", NOV, 6, 2, 0, 0, 4, 1 / 3)],
    ),
    "quarantine_bad_volumes": (
        feeds(),
        "*",
        [(1, "SG", "primary", 6, "loans", "1,5", "not_a_number")],
    ),
    "superseded_feed_rows": (
        feeds(),
        "keywords search_volume winner_row_no winner_volume reason erased",
        [
            (keyword, volume, 2, 25, "other_feed", False)
            for keyword, volume in (("gold", 10), ("GOLD", 20))
        ]
        + [("plan", 30, 3, None, "other_feed", True)],
    ),
    "feed_disagreement": (feeds(), "*", [(1, "SG", 3, 1, 2, 1, 0, 1, 0.25)]),
    "volume_revisions": (feeds(), "*", [("SG", "gold", NOV, 2, 1, 20, 40, 2, 20, 40)]),
    "feed_keyword_churn": (
        feeds(),
        "keywords change search_volume",
        [
            ("plan", "lost", None),
            ("fx  rate", "lost", 5),
            ("desk", "lost", 8),
            ("extra", "lost", 7),
        ]
        + [("new", "gained", 1)],
    ),
    "untracked_keywords": (
        feeds(),
        "keywords drops max_volume latest_volume",
        [
            ("fx  rate", 1, 5, 5),
            ("loans", 2, 6, 6),
            ("extra", 1, 7, 7),
            ("new", 1, 1, 1),
        ],
    ),
    "near_miss_keywords": (
        feeds(),
        "*",
        [("SG", "fx rate", "fx  rate", "fx rate", 1, 5)],
    ),
    "misspelled_keywords": (
        feeds(),
        "*",
        [
            ("SG", "fx rate", "fx  rate", "insert", 5),
            ("SG", "loan", "loans", "insert", 6),
        ],
    ),
    "similar_tracked_keywords": (
        Scenario()
        .track("SG", "credit card")
        .primary(1, "SG", [("credit cards", 1), ("debit card", 1)]),
        "*",
        [("SG", "credit cards", "credit card", 0.9)],
    ),
    "catalog_key_collisions": (
        feeds(),
        "keywords entries markets winning_market winning_row_no",
        [("gold", 2, 1, "SG", 3)],
    ),
    "catalog_drift": (
        feeds(),
        "keywords state months last_volume",
        [
            ("desk", "continuing", 1, None),
            ("old", "retired", 1, 3),
            ("plan", "relabeled", 1, 4),
        ]
        + [
            (keyword, "new", 0, None)
            for keyword in ("gold", "gold", "plan", "fx rate", "loan")
        ],
    ),
    "ignored_corrections": (
        feeds(),
        "drop_id keywords offered_volume kept_volume kept_drop_id kind",
        [
            (1, "desk", 8, None, None, "would_fill"),
            (2, "gold", 40, 25, 1, "would_change"),
        ],
    ),
    "union_markets": (
        Scenario()
        .track("SG")
        .track("HK")
        .primary(1, "SG", [("gold", 1), ("Gold", 2)])
        .secondary(1, "SG", [("gold", 3)])
        .primary(1, "HK", [("fx", 4), ("fx", 5)])
        .secondary(1, "MY", [("lost", 6)]),
        "market keywords search_volume",
        [("SG", "Gold", 2), ("SG", "gold", 3), ("HK", "fx", 4), ("HK", "fx", 5)],
    ),
    "history_duplicate_keys": (
        history(
            make_volume_series("gold", 5),
            make_volume_series("gold", 7),
            make_volume_series("gold", None),
            make_volume_series("Gold", 1),
        ),
        "keywords copies kept_row_no kept_volume min_volume max_volume lost_volumes",
        [("gold", 3, 4, None, 5, 7, 2)],
    ),
    "validate_history": (
        history(
            make_volume_series("gold", None, date=datetime(2021, 1, 1)),
            make_volume_series("gold", 1, -1, date=datetime(2021, 1, 1, 9)),
            make_volume_series("Plan", 1, year=1899, bank=None),
        ),
        "row_no problem",
        [
            (2, "superseded"),
            (3, "timed_date"),
            (4, "timed_date"),
            (4, "wrong_date"),
            (4, "negative_volume"),
        ]
        + [
            (5, problem)
            for problem in ("no_period", "no_date", "blank_dimension", "keyword_case")
        ],
    ),
    "history_gaps": (
        history(
            make_volume_series("gold", *[...] * 10, 1, year=2020),
            make_volume_series("gold", ..., None, ..., 1),
        ),
        "gap_start gap_end months",
        [(date(2020, 12, 1), JAN, 2), (MAR, MAR, 1)],
    ),
    "share_of_search": (
        history(
            *[
                make_volume_series(keyword, volume)
                for keyword, volume in (("gold", 30), ("GOLD", 20), ("plan", 10))
            ],
            make_volume_series("gold", 40, bank="B"),
            make_volume_series("fx", 20, bank="C"),
        ),
        "bank keyword_count volume share bank_rank",
        [("A", 2, 40, 0.4, 1), ("B", 1, 40, 0.4, 1), ("C", 1, 20, 0.2, 3)],
    ),
    "volume_rollup": (
        history(
            make_volume_series("gold", 10, 5),
            make_volume_series("gold", 12, keywords_grouping="Brand"),
        ),
        "level keywords_grouping observations tracked_volume keyword_count unique_volume",
        [(4, "Generic", 2, 15, 1, 15), (4, "Brand", 1, 12, 1, 12)]
        + [(level, None, 3, 27, 1, 17) for level in range(4)],
    ),
    "like_for_like_demand": (
        history(
            make_volume_series("gold", 10, year=2020),
            make_volume_series("old", 3, year=2020),
            make_volume_series("gold", 15, 9),
            make_volume_series("new", 7),
        ),
        "*",
        [("SG", JAN, 22, 13, 1, 5, 7, 3, 0.5)],
    ),
    "cross_market_topics": (
        history(
            make_volume_series("gold", 4, 4),
            make_volume_series("gold", 5, bank="B"),
            make_volume_series("oro", 7, country="ES", en_translations="Gold"),
        ),
        "*",
        [("gold", 2021, 2, 2, 16, "SG", 9)],
    ),
    "keyword_trends": (
        history(
            make_volume_series("gold", 8, year=2020),
            make_volume_series("gold", 10, 20, ..., 60),
        ),
        "volume month_growth year_growth mean_3 mean_12 year_to_date",
        [(8, None, None, 8.0, 8.0, 8), (10, None, 0.25, 10.0, 10.0, 10)]
        + [(20, 1.0, None, 15.0, 15.0, 30), (60, None, None, 40.0, 30.0, 90)],
    ),
    "volume_spikes": (
        history(make_volume_series("gold", 1, 2, 3, 5, 6, 90, 12, 14)),
        "*",
        [("SG", "gold", date(2021, 7, 1), 12, 4.0, 6, 3.0)],
    ),
    "top_keywords": (
        history(
            *[make_volume_series(letter, 5) for letter in "abcdefghij"],
            make_volume_series("k", 5, 2),
            make_volume_series("new", ..., 3),
        ),
        "period place keywords previous_place",
        [(JAN, rank, letter, None) for rank, letter in enumerate("abcdefghij", 1)]
        + [(FEB, 1, "new", None), (FEB, 2, "k", 11)],
    ),
    "top_movers": (
        history(
            make_volume_series("gold", 1, 4),
            make_volume_series("plan", 1, 9),
            make_volume_series("fx", 5, 3),
            make_volume_series("flat", 2, 2),
            make_volume_series("gap", 1, ..., 9),
        ),
        "direction place keywords change",
        [("up", 1, "plan", 8), ("up", 2, "gold", 3), ("down", 1, "fx", -2)],
    ),
    "pivot_history_by_month": (
        history(
            make_volume_series("gold", 9),
            make_volume_series("gold", 1, None, 3),
            make_volume_series("gold", None, year=2020),
        ),
        "year volume_jan volume_feb volume_mar months_filled total",
        [(2021, 1, None, 3, 2, 4), (2020, None, None, None, 0, None)],
    ),
    "fill_missing_months": (
        history(make_volume_series("gold", 10, ..., None, 40, None)),
        "period volume origin",
        [
            (JAN, 10.0, "known"),
            (FEB, 20.0, "absent"),
            (MAR, 30.0, "blank"),
            (APR, 40.0, "known"),
        ],
    ),
    "seasonality_index": (
        history(
            make_volume_series("gold", 13, *[1] * 11),
            make_volume_series("plan", *[900] * 12),
            make_volume_series("partial", *[5] * 11),
        ),
        "month_no keyword_years season_index",
        [(1, 2, 3.75), *[(month, 2, 0.75) for month in range(2, 13)]],
    ),
    "keyword_grouping_versions": (
        history(
            make_volume_series("gold", 1, 1, ..., 1),
            make_volume_series("Gold", ..., ..., 1, keywords_grouping="Brand"),
        ),
        "version keywords_grouping valid_from valid_to months",
        [
            (1, "Generic", JAN, MAR, 2),
            (2, "Brand", MAR, APR, 1),
            (3, "Generic", APR, None, 1),
        ],
    ),
    "keyword_families": (
        translation_scenario(
            ES=[("oro", "Gold"), ("solo", None)],
            FR=[("Or", "gold"), ("or", "aurum")],
            LA=[("zz", "aurum")],
        ),
        "*",
        [
            ("oro", "or", 3, 3),
            ("or", "or", 3, 3),
            ("zz", "or", 3, 3),
            ("solo", "solo", 1, 1),
        ],
    ),
    "resolve_bank_renames": (
        history(
            make_volume_series("gold", 1, bank="Old", local_bank_name="x"),
            *[
                make_volume_series("gold", ..., 1, bank="Middle", local_bank_name=name)
                for name in "xy"
            ],
            make_volume_series("gold", ..., ..., 1, 1, bank="New", local_bank_name="y"),
            make_volume_series(
                "gold", 1, bank="Abroad", local_bank_name="x", country="HK"
            ),
        ),
        "bank current_name group_size last_period",
        [
            ("Old", "New", 3, JAN),
            ("Middle", "New", 3, FEB),
            ("New", "New", 3, APR),
            ("Abroad", "Abroad", 1, JAN),
        ],
    ),
    "rival_keyword_gaps": (
        conflicting_catalog_scenario(),
        "bank place keywords rivals latest_volume",
        [
            ("A", 1, "fx", 2, None),
            ("A", 2, "plan", 1, 7),
            ("A", 3, "desk", 1, None),
            ("B", 1, "desk", 1, None),
        ]
        + [
            ("C", 1, "gold", 2, None),
            ("C", 2, "plan", 1, 7),
            ("C", 3, "loan", 1, None),
        ],
    ),
    "banks_searched_together": (
        history(
            make_volume_series("Alfa vs. red-oak or alfa", 1, 2, bank="Alfa Bank"),
            make_volume_series("alfa zed", 5, bank="Red Oak Trust"),
            make_volume_series("alfalfa red oak bank", 9, bank="Zed"),
            make_volume_series("oak red zed", 9, bank="Bank"),
        ),
        "brand rival keyword_count volume rival_rank",
        [("alfa", "red oak", 1, 3, 2), ("alfa", "zed", 1, 5, 1)]
        + [("red oak", "alfa", 1, 3, 1), ("zed", "alfa", 1, 5, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since a single small job leaves most cores idle."""

    def run_job(name: str, folder) -> list[tuple]:
        scenario, columns, _ = CASES[name]
        return rows_of(JOBS[name](spark, scenario.write(folder)), *columns.split())

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == sort_rows(CASES[name][2])


@pytest.mark.parametrize(
    "name",
    ["conform_catalog", "conform_catalog_legacy_guards", "import_catalog_workbooks"],
)
def test_rejected_catalog_sheets_are_reported(spark, tmp_path, out, name):
    scenario = feeds().sheet("ID", [*REQUIRED_HEADERS, "Local Full Segment Name"])
    reads_workbooks = name.endswith("workbooks")
    folder = (
        write_files(tmp_path / "in", scenario.account_files("acme"))
        if reads_workbooks
        else scenario.write(tmp_path / "in")
    )
    JOBS[name](spark, folder, out)
    report = spark.read.parquet(
        f"{out}/reports/{'account_' * reads_workbooks}catalog_faults"
    )
    expected = [("TH", "Bank")] + [
        ("ID", "Local Full Segment Specific Name")
    ] * name.endswith("guards")
    assert_rows_equal(report, expected, "market", "lacking_header")
