"""Tests that wide history rows are repartitioned into bounded tasks before sorting, with minimal shuffles."""

import re
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id
from termtide.cli import JOBS
from termtide.operators import dealing, joins
from termtide.operators.dealing import (
    MonthCounts,
    repartition_by_month,
    count_rows_by_month,
)
from termtide.operators.history import deduplicate_history
from termtide.plans.inputs import read_history
from termtide.schema import DIMS, HISTORY_KEY
from termtide.sinks.history_table import PARTITION_COLUMNS
from termtide.sinks.table import ParquetTable
from tests.compare import assert_rows_equal, rows_of

# Matches the shuffle of an aggregate that first sorts each entire input split by all dimensions.
EXCHANGE_AFTER_UNBOUNDED_SORT = (
    r"Exchange hashpartitioning\(_groupingexpression#\w+, bank#\w+, local_bank_name"
)


def make_skewed_history(spark, num_rows: int, keywords: str = "id"):
    """Build a history with 90% of its rows in one month and 1% with an invalid month."""
    dimensions = [
        f"CAST({keywords if name == 'keywords' else 'NULL'} AS string) AS {name}"
        for name in DIMS
    ]
    month = "CASE WHEN id % 100 = 0 THEN '?' WHEN id % 10 = 0 THEN 'JAN' ELSE 'Nov' END AS month"
    exprs = [
        "id AS row_no",
        *dimensions,
        month,
        "2024L AS year",
        "DATE'2024-11-01' AS date",
        "id AS search_volume",
    ]
    return spark.range(num_rows).selectExpr(*exprs)


def capture_job_plans(job, spark, folder, monkeypatch, capsys) -> str:
    """Return the physical plans of every DataFrame a job writes and of its result."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or get_writer(df))
    )
    job(spark, folder).explain()
    return capsys.readouterr().out


def count_sorts_per_write(job, spark, folder, monkeypatch, capsys) -> list[int]:
    """Count the sorts in the final stage of each history write, including the sort by partition columns."""
    original_write = ParquetTable._write
    sort_counts = []

    def count_sorts(table, df, *options):
        if table.partition_by == list(PARTITION_COLUMNS):
            capsys.readouterr()
            df.sortWithinPartitions(*PARTITION_COLUMNS).explain()
            sort_counts.append(
                capsys.readouterr().out.partition("Exchange")[0].count("Sort [")
            )
        return original_write(table, df, *options)

    monkeypatch.setattr(ParquetTable, "_write", count_sorts)
    job(spark, folder)
    return sort_counts


def assert_repartitioned_first(plans: str) -> None:
    assert not re.search(EXCHANGE_AFTER_UNBOUNDED_SORT, plans)
    assert dealing.TASK_COLUMN in plans


def assert_shuffles_packed_rows(
    plans: str, shuffle_pattern: str = dealing.TASK_COLUMN
) -> None:
    projections = re.findall(
        rf"Exchange .*{shuffle_pattern}.*\n(?:.*Union\n)?.*Project (.*search_volume.*)",
        plans,
    )
    assert projections and all("AS _line#" in columns for columns in projections)
    for columns in projections:
        assert not re.search(r"\bbank#", columns.partition("CASE WHEN _splits")[0])


def assert_sorts_packed_rows(plans: str) -> None:
    sort_orders = re.findall(rf"Sort \[(.*{dealing.TASK_COLUMN}#.*)", plans)
    assert sort_orders and all(
        "_line#" in order and "bank#" not in order for order in sort_orders
    )


def test_repartition_bounds_task_size_and_splits_skewed_month(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 1000)
    history_df = make_skewed_history(spark, 20_000)
    repartitioned_df = repartition_by_month(
        history_df, count_rows_by_month(history_df)
    ).withColumn("task", spark_partition_id())
    counts = [count for _, count in rows_of(repartitioned_df.groupBy("task").count())]
    assert sum(counts) == 20_000 and max(counts) < 1200
    assert (
        repartitioned_df.select("task", "month").distinct().count() <= len(counts) + 2
    )


@pytest.mark.parametrize(
    "sizes", [{}, {None: 5}, {date(2024, 10, 1): 3, date(1900, 1, 1): 900}]
)
def test_inaccurate_month_counts_do_not_change_result(spark, messy_dir, sizes):
    history_df = read_history(spark, messy_dir)
    assert_rows_equal(
        deduplicate_history(history_df, MonthCounts(sizes)),
        rows_of(deduplicate_history(history_df)),
    )


def test_hot_key_duplicates_are_preaggregated_before_repartition(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(joins, "HOT_ROWS", 100)
    history_df = make_skewed_history(spark, 5000, keywords="least(id, 1000)")
    deduped_df = deduplicate_history(history_df, count_rows_by_month(history_df))
    deduped_df.explain()
    assert capsys.readouterr().out.count("partial_max_by") == 2
    assert_rows_equal(deduped_df, rows_of(deduplicate_history(history_df)))


@pytest.mark.parametrize(
    "name",
    [
        "undo_drop",
        "archive_drops",
        "refresh_history",
        "append_history",
        "load_pending_drops",
        "write_history",
        "import_history",
        "dedup_history_keep_last",
    ],
)
def test_job_repartitions_before_sorting(spark, messy_dir, monkeypatch, capsys, name):
    assert_repartitioned_first(
        capture_job_plans(JOBS[name], spark, messy_dir, monkeypatch, capsys)
    )


def test_beside_matches_null_safe_left_join(spark):
    history_df = make_skewed_history(spark, 600)
    left_df = history_df.filter("row_no < 400")
    right_df = history_df.filter("row_no % 3 = 0").selectExpr(
        *HISTORY_KEY, "-row_no AS other"
    )
    expected_df = joins.null_safe_join(left_df, right_df, HISTORY_KEY, "left")
    assert_rows_equal(
        dealing.beside(left_df, right_df, HISTORY_KEY).select(expected_df.columns),
        rows_of(expected_df),
    )


def test_interpolation_uses_one_shuffle(spark, messy_dir, monkeypatch, capsys):
    assert (
        capture_job_plans(
            JOBS["fill_missing_months"], spark, messy_dir, monkeypatch, capsys
        ).count("Exchange")
        == 1
    )


def test_rollup_does_not_shuffle_monthly_rows_after_exploding_levels(
    spark, messy_dir, monkeypatch, capsys
):
    plan = capture_job_plans(
        JOBS["volume_rollup"], spark, messy_dir, monkeypatch, capsys
    )
    operators = re.findall("Exchange|Generate|Expand", plan)
    assert operators == [
        "Exchange",
        "Exchange",
        "Generate",
        "Generate",
        "Exchange",
        "Exchange",
    ]


def test_packed_shuffle_preserves_arbitrary_strings(spark):
    # Synthetic edge cases: the marker characters used for packing, and invalid UTF-8 bytes.
    strings = [
        "",
        " ",
        "-",
        "宝 é",
        dealing.SEPARATOR,
        dealing.BLANK,
        f"a{dealing.SEPARATOR}b",
    ]
    values = [None, *(text.encode() for text in strings), b"\xe5\xae", b"\x9d"]
    df = spark.createDataFrame(
        [(left, right) for left in values for right in values],
        "one binary, other binary",
    )
    df = df.selectExpr("string(one) AS bank", "*", "string(other) AS keywords")
    shuffled_df = dealing.shuffle_packed(df, lambda packed_df: packed_df.repartition(3))
    assert shuffled_df.columns == df.columns
    assert (
        shuffled_df.filter(
            "binary(bank) <=> one AND binary(keywords) <=> other"
        ).count()
        == len(values) ** 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "refresh_history",
        "append_history",
        "load_pending_drops",
        "write_history",
        "import_history",
    ],
)
def test_job_packs_rows_before_repartition(spark, messy_dir, monkeypatch, capsys, name):
    assert_shuffles_packed_rows(
        capture_job_plans(JOBS[name], spark, messy_dir, monkeypatch, capsys)
    )


def test_colocated_rows_stay_clustered_when_month_grows(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 1000)
    history_df = make_skewed_history(spark, 20_000).filter("month = 'Nov'")
    month_counts = count_rows_by_month(history_df)
    stored_df = repartition_by_month(history_df, month_counts).withColumnRenamed(
        dealing.TASK_COLUMN, "file"
    )
    repartitioned_df = repartition_by_month(
        stored_df, month_counts + MonthCounts({date(2024, 11, 1): 1234})
    )
    assert (
        max(
            num_tasks
            for _, num_tasks in repartitioned_df.groupBy("file")
            .agg(count_distinct(dealing.TASK_COLUMN))
            .collect()
        )
        <= 3
    )


def test_deduplicated_rows_are_clustered_by_month_country_and_bank(spark):
    column_exprs = {
        "country": "row_no % 3",
        "bank": "row_no % 7",
        "segment": "row_no % 11",
    }
    history_df = make_skewed_history(spark, 5000).withColumns(
        {name: F.expr(f"string({expr})") for name, expr in column_exprs.items()}
    )
    deduped_df = deduplicate_history(history_df, count_rows_by_month(history_df))
    rows = deduped_df.select(
        spark_partition_id(), "month", "country", "bank", "row_no"
    ).collect()
    for prefix_len in (2, 3, 4):
        run_keys = [key for key, _ in groupby(row[:prefix_len] for row in rows)]
        assert len(run_keys) == len(set(run_keys))


def test_distinct_keys_do_not_collide_when_packed(spark, capsys):
    # Synthetic edge cases: strings that differ only in the packing markers, and invalid UTF-8 bytes.
    strings = [
        "",
        "a",
        dealing.SEPARATOR,
        dealing.BLANK,
        f"a{dealing.SEPARATOR}",
        f"{dealing.SEPARATOR}a",
    ]
    values = [None, *(text.encode() for text in strings), b"\xe5\xae", b"\x9d"]
    pairs = [(left, right) for left in values for right in values]
    numbered_rows = [(row_no, *pair) for row_no, pair in enumerate(pairs * 2)]
    pairs_df = spark.createDataFrame(
        numbered_rows, "row_no long, one binary, other binary"
    )
    column_exprs = {
        "bank": "string(one)",
        "local_bank_name": "string(other)",
        "month": "'Nov'",
    }
    history_df = make_skewed_history(spark, len(numbered_rows), keywords="NULL").join(
        pairs_df, "row_no"
    )
    history_df = history_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    deduped_df = deduplicate_history(
        history_df, MonthCounts({date(2024, 11, 1): len(numbered_rows)})
    )
    assert deduped_df.columns == history_df.columns
    intact_df = deduped_df.filter(
        "binary(bank) <=> one AND binary(local_bank_name) <=> other"
    ).select("row_no")
    assert sorted(row_no for (row_no,) in intact_df.collect()) == list(
        range(len(pairs), len(numbered_rows))
    )
    deduped_df.explain()
    assert_sorts_packed_rows(capsys.readouterr().out)


def test_refresh_sorts_packed_rows(spark, messy_dir, monkeypatch, capsys):
    assert_sorts_packed_rows(
        capture_job_plans(
            JOBS["refresh_history"], spark, messy_dir, monkeypatch, capsys
        )
    )


def test_appended_rows_are_sorted_once(spark, messy_dir, monkeypatch, capsys):
    assert count_sorts_per_write(
        JOBS["append_history"], spark, messy_dir, monkeypatch, capsys
    )[1:] == [1]


@pytest.mark.parametrize("name", ["write_history", "refresh_history"])
def test_merged_history_is_sorted_once(spark, messy_dir, monkeypatch, capsys, name):
    assert count_sorts_per_write(JOBS[name], spark, messy_dir, monkeypatch, capsys) == [
        1
    ]


def test_imported_history_is_sorted_once(spark, messy_dir, monkeypatch, capsys):
    assert count_sorts_per_write(
        JOBS["import_history"], spark, messy_dir, monkeypatch, capsys
    ) == [1]
