"""Tests for the monthly refresh rules, using manually derived expected results."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from termtide.layout import LEGACY_GUARDS, Layout
from termtide.operators.drops import FaultyDropError
from termtide.operators.history import merge_offers, get_observations
from termtide.plans import queries, refresh
from termtide.plans.inputs import Inputs, read_history
from termtide.schema import REQUIRED_HEADERS
from termtide.sinks.history_table import HistoryTable
from termtide.sinks.outputs import Outputs
from tests import messy
from tests.compare import assert_rows_equal, rows_of
from tests.scenario import SECONDARY_HEADER, Scenario, primary_header, snapshot_files

OCT = ("Oct", 2021, date(2021, 10, 1))
NOV = ("Nov", 2021, date(2021, 11, 1))
DEC = ("Dec", 2021, date(2021, 12, 1))


def traced_scenario() -> Scenario:
    def build_entry(market, bank, grouping, keyword, *translation):
        return [bank, "Affluent", grouping, keyword, market, "xx", *translation]

    generic_keywords = [
        "wealth plan",
        "gold card",
        "fx rate",
        "private desk",
        "no data",
        None,
    ]
    sg_entries = [
        ("A", "Brand", "Priority Banking"),
        ("B", "Generic", "priority banking"),
    ]
    sg_entries += [("A", "Generic", keyword) for keyword in generic_keywords]
    hk_entries = [
        ("A", "Brand", "优先理财", "priority banking"),
        ("A", "Generic", "理财", None),
    ]
    primary_volumes = {
        "priority banking": 100,
        "wealth plan": 200,
        "Gold Card": 300,
        "fx rate": 400,
        "untracked": 500,
        None: 7,
    }
    secondary_volumes = {
        "priority banking": 110,
        "wealth plan": None,
        "gold card": 330,
        "private desk": 40,
    }
    return (
        Scenario()
        .primary(1, "SG", primary_volumes.items())
        .primary(1, "HK", [("优先理财", 60), ("优先理财", 65)], "Dec 2021")
        .secondary(1, "SG", secondary_volumes.items())
        .secondary(1, "MY", [("priority banking", 999)])
        .sheet("SG", REQUIRED_HEADERS, [build_entry("SG", *row) for row in sg_entries])
        .sheet(
            "HK",
            [*REQUIRED_HEADERS, "EN Translations"],
            [build_entry("HK", *row) for row in hk_entries],
        )
        .track("MY", "priority banking")
        .history(
            "SG",
            "priority banking",
            "Oct",
            2021,
            80,
            keywords_grouping="Brand",
            date=datetime(2021, 10, 1),
        )
        .history(
            "SG",
            "priority banking",
            "Oct",
            2021,
            90,
            keywords_grouping="Brand",
            date=datetime(2021, 10, 1, 23),
        )
        .history("SG", "fx rate", "Nov", 2021, None, date=datetime(2021, 11, 1))
        .history("SG", "Gold Card", "Nov", 2021, 1, date=datetime(2021, 11, 1))
    )


TRACED_RESULT = {
    "the secondary feed wins": ("SG", "A", "-", "priority banking", *NOV, 110),
    "one volume serves every entry": ("SG", "B", "-", "priority banking", *NOV, 110),
    "a blank secondary volume wins too": ("SG", "A", "-", "wealth plan", *NOV, None),
    "the last case variant wins": ("SG", "A", "-", "gold card", *NOV, 330),
    "a blank history row beats an offer": ("SG", "A", "-", "fx rate", *NOV, None),
    "secondary rows take the primary month": ("SG", "A", "-", "private desk", *NOV, 40),
    "an unreported keyword gets a row": ("SG", "A", "-", "no data", *NOV, None),
    "null matches null": ("SG", "A", "-", None, *NOV, 7),
    "the last repeat wins": ("HK", "A", "priority banking", "优先理财", *DEC, 65),
    "a blank cell is not an absent column": ("HK", "A", None, "理财", *DEC, None),
    "the history's own repeats collapse": (
        "SG",
        "A",
        "-",
        "priority banking",
        *OCT,
        90,
    ),
    "history keywords keep their case": ("SG", "A", "-", "Gold Card", *NOV, 1),
}
TRACED_COLUMNS = (
    "country",
    "bank",
    "en_translations",
    "keywords",
    "month",
    "year",
    "date",
    "search_volume",
)


def test_refresh_matches_expected_rows_and_is_idempotent(spark, tmp_path, out):
    input_path = traced_scenario().write(tmp_path / "in", parts=3)
    input_snapshot = snapshot_files(input_path)
    assert_rows_equal(
        queries.refresh_history(spark, input_path, out),
        TRACED_RESULT.values(),
        *TRACED_COLUMNS,
    )
    history_snapshot = snapshot_files(f"{out}/history", "*.parquet")
    assert_rows_equal(
        queries.refresh_history(spark, input_path, out),
        TRACED_RESULT.values(),
        *TRACED_COLUMNS,
    )
    assert snapshot_files(f"{out}/history", "*.parquet") == history_snapshot
    assert snapshot_files(input_path) == input_snapshot
    assert queries.append_history(spark, input_path, out).isEmpty()


def test_incremental_load_reads_and_writes_only_delivered_month(spark, tmp_path, out):
    def write_drop(drop_id: int, month: str) -> str:
        scenario = Scenario().track("SG", "gold").history("SG", "gold", "Oct", 2021, 1)
        return scenario.primary(drop_id, "SG", [("gold", drop_id)], month).write(
            tmp_path / month
        )

    queries.refresh_history(spark, write_drop(2, "Nov 2021"), out)
    # Corrupt the existing partitions so that the load fails if it reads them.
    for file in Path(out, "history").rglob("*.parquet"):
        file.write_bytes(b"not parquet")
    appended_df = queries.append_history(spark, write_drop(3, "Dec 2021"), out)
    assert_rows_equal(
        appended_df,
        [("Dec", 3, 3, "primary", 2)],
        "month",
        "search_volume",
        "drop_id",
        "feed",
        "feed_row_no",
    )


def test_deduplication_prefers_earliest_drop_then_greatest_market_name(spark, tmp_path):
    scenario = Scenario()
    for drop_id, market, volume in [(2, "Zed", 3), (1, "West", 2), (1, "East", 1)]:
        scenario.track(market, "gold", country="X").primary(
            drop_id, market, [("gold", volume)]
        )
    assert_rows_equal(
        queries.refresh_history(spark, scenario.write(tmp_path)),
        [(2,)],
        "search_volume",
    )


def test_refresh_ignores_row_order_and_feed_keyword_case(spark, messy_dir, tmp_path):
    def build_refreshed_history(input_path: str):
        inputs = Inputs.read(spark, input_path)
        return merge_offers(inputs.history, inputs.offers)

    scenario = messy.scenario(seed=1)
    rng = random.Random(5)
    for table, keyword_index in (("primary_feed", 0), ("secondary_feed", 1)):
        for cells in [
            row["cells"] for row in scenario.rows[table] if "gold card" in row["cells"]
        ]:
            cells[keyword_index] = rng.choice(["GOLD card", "gold CARD"])
    for rows in scenario.rows.values():
        rng.shuffle(rows)
    assert_rows_equal(
        build_refreshed_history(scenario.write(tmp_path, parts=7)),
        rows_of(build_refreshed_history(messy_dir)),
    )


def test_faulty_drop_is_skipped_and_reported_once(spark, tmp_path, out):
    scenario = (
        Scenario()
        .track("SG", "gold")
        .primary(1, "SG", [("gold", 1)])
        .primary(1, "Atlantis")
    )
    input_path = scenario.primary(2, "SG", [("gold", "1,200")], "Dec 2021").write(
        tmp_path / "in"
    )
    for _ in range(2):
        assert_rows_equal(
            queries.refresh_history(spark, input_path, out),
            [("Dec", None)],
            "month",
            "search_volume",
        )
    faults_df, malformed_df = (
        spark.read.parquet(f"{out}/reports/{name}")
        for name in ("drop_faults", "malformed_volumes")
    )
    assert_rows_equal(
        faults_df, [(1, "Atlantis", "no_catalog_sheet")], "drop_id", "market", "fault"
    )
    assert_rows_equal(
        malformed_df, [(2, "SG", "primary", 2, "gold", "1,200", "not_a_number")]
    )


@pytest.mark.parametrize(
    ("file", "complaint"),
    [
        (
            ("primary", "HK.xlsx", primary_header(), [], ["Sheet1"]),
            "HK.xlsx of drop 1 has no sheet named Keywords",
        ),
        (
            ("primary", "HK.xlsx", primary_header()[:13]),
            "HK.xlsx of drop 1 ends before its volume column",
        ),
        (
            ("secondary", "SG.xlsx", SECONDARY_HEADER[:4]),
            "secondary file SG.xlsx of drop 1 ends before",
        ),
        (
            ("primary", "HK.xlsx", ["Phrase", *primary_header()[1:]]),
            "HK.xlsx of drop 1 does not head",
        ),
        (
            ("primary", "HK.xlsx", primary_header("Okt 2021")),
            "HK.xlsx of drop 1 names no month",
        ),
        (
            ("primary", "MY.xlsx", primary_header()),
            "MY.xlsx of drop 1 is for a market without",
        ),
        (
            ("primary", "TH.xlsx", primary_header()),
            "TH.xlsx of drop 1 is for a market whose catalog sheet lacks",
        ),
        (
            ("primary", "HK.xlsx", primary_header(), [["12.5"] * 14]),
            "row 2 of the primary file for HK .* '12.5'",
        ),
    ],
)
def test_strict_mode_reports_faulty_file_and_writes_nothing(
    spark, tmp_path, out, file, complaint
):
    scenario = (
        Scenario()
        .track("SG")
        .track("HK")
        .sheet("TH", ["Keywords"])
        .primary(1, "SG")
        .file(1, *file)
    )
    with pytest.raises(FaultyDropError, match=complaint):
        queries.refresh_history(
            spark, scenario.write(tmp_path / "in"), out, strict=True
        )
    assert not Path(out).exists()


def test_strict_mode_reports_total_fault_count(spark, tmp_path):
    scenario = Scenario().track("SG").primary(1, "SG", [("gold", "many")] * 25)
    with pytest.raises(FaultyDropError, match="^25 fault"):
        queries.refresh_history(spark, scenario.write(tmp_path), strict=True)


def test_refresh_preserves_user_added_columns(spark, tmp_path, out):
    scenario = (
        Scenario()
        .track("SG", "gold")
        .primary(1, "SG")
        .history("SG", "gold", "Oct", 2021, 1)
    )
    inputs = Inputs.read(spark, scenario.write(tmp_path / "in"))
    inputs = inputs.replacing(
        volume_history=inputs.history.drop("note").withColumn("Owner no.", lit(1.5))
    )
    result_df = refresh.refresh(inputs, Outputs(spark, out))
    assert_rows_equal(result_df, [("Oct", 1.5), ("Nov", None)], "month", "`Owner no.`")


def test_custom_layout_overrides_columns_offsets_and_guards(spark, tmp_path):
    layout = Layout(
        1,
        0,
        0,
        0,
        1,
        month_offset=5,
        year_offset=0,
        missing_words=("?",),
        guards=LEGACY_GUARDS,
    )
    entries = [
        ["A", "S", "G", keyword, "SG", "xx", "Wealth Banking"]
        for keyword in ("NA", "gold")
    ]
    scenario = Scenario().sheet(
        "SG", [*REQUIRED_HEADERS, "English Full Segment Name"], entries
    )
    scenario.file(
        1, "primary", "SG.xlsx", ["2021-Nov", "Keywords"], [["1", "NA"], ["2", "gold"]]
    )
    scenario.file(1, "secondary", "SG.xlsx", ["Phrase", "Searches"], [["gold", "?"]])
    result_df = queries.refresh_history(
        spark, scenario.write(tmp_path), layout=layout, strict=True
    )
    columns = (
        "keywords",
        "english_full_segment_name",
        "month",
        "year",
        "date",
        "search_volume",
    )
    assert_rows_equal(
        result_df, [("na", "-", *NOV, 1), ("gold", "-", *NOV, None)], *columns
    )


def test_history_table_reads_single_month_partition(spark, messy_dir, out):
    table = HistoryTable(out, Inputs.read(spark, messy_dir).history).start()
    march_df = table.read([date(2021, 3, 1)])
    assert set(rows_of(march_df, "month", "year")) == {("Mar", 2021), ("MAR", 2021)}
    assert (
        spark.read.parquet(f"{out}/period_year=2021/period_month=3").count()
        == march_df.count()
    )


def test_reports_can_read_stored_history(spark, tmp_path, out):
    scenario = Scenario().track("SG", "gold").history("SG", "gold", "Oct", 2021, 1)
    for drop_id, month in enumerate(["OCT 2021", "NOV 2021", "Nov 2021"], 2):
        scenario.primary(drop_id, "SG", [("gold", drop_id)], month)
    queries.refresh_history(spark, scenario.write(tmp_path / "in"), out)
    assert_rows_equal(
        get_observations(read_history(spark, out)),
        [(OCT[2], 1), (NOV[2], 3)],
        "period",
        "search_volume",
    )


def test_drop_overwrites_only_its_staged_market_partitions(spark, tmp_path, out):
    markets = ["Dún+vara", "x=y%41", "007"]
    first, second = Scenario(), Scenario()
    for market in markets:
        first.track(market).primary(1, market, [("old", 1), ("older", 2)])
        second.track(market)
    second.primary(2, "Dún+vara", [("new", 3)]).primary(2, "x=y%41")
    queries.write_by_market(spark, first.write(tmp_path / "first"), out)
    partition_snapshot = snapshot_files(f"{out}/staged_feeds/market=007")
    input_path = second.write(tmp_path / "second")
    for _ in range(2):
        staged_df = queries.write_by_market(spark, input_path, out)
        assert_rows_equal(
            staged_df,
            [("Dún+vara", "new"), ("007", "old"), ("007", "older")],
            "market",
            "keywords",
        )
    assert (
        partition_snapshot
        and snapshot_files(f"{out}/staged_feeds/market=007") == partition_snapshot
    )
