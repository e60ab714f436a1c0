"""What keeps the jobs fit for a large cluster: even tasks, checked broadcasts, pruned scans, shared folders."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from termtide import scratch
from termtide.analytics import queries as analytics
from termtide.cli import JOBS
from termtide.operators import joins, update
from termtide.operators.history import deduplicate_history
from termtide.plain_sql import load_statement
from termtide.plans.inputs import Inputs, read_history
from termtide.schema import HISTORY_KEY, REQUIRED_HEADERS
from termtide.sources.files import FileTree
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.scenario import Scenario


@pytest.fixture
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df) -> float:
    partition_sizes = [
        count for _, count in rows_of(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_preserves_results(spark, nothing_is_small, how):
    left_df = spark.range(60_000).selectExpr(
        "id", "CASE WHEN id < 20000 THEN 7 WHEN id < 30000 THEN id END AS key"
    )
    right_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (None, "c"), (20_001, "d"), (-1, "e")],
        "key int, value string",
    )
    unsalted_df = joins.null_safe_join(left_df, right_df, ["key"], how)
    salted_df = joins.salted_join(left_df, right_df, ["key"], "id", how)
    assert_rows_equal(salted_df, rows_of(unsalted_df))
    assert largest_task_share(salted_df) < 0.25 < largest_task_share(unsalted_df)


def test_skewed_keyword_is_distributed_across_partitions(
    spark, tmp_path, nothing_is_small
):
    entries = [[f"Bank {i}", "S", "G", "account", "SG", "xx"] for i in range(20_000)]
    scenario = (
        Scenario()
        .sheet("SG", REQUIRED_HEADERS, entries)
        .primary(1, "SG", [("account", 5)])
    )
    offers_df = Inputs.read(spark, scenario.write(tmp_path)).offers.filter(
        "search_volume = 5"
    )
    assert offers_df.count() == len(entries) and largest_task_share(offers_df) < 0.3


@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("plans", "refresh_history"),
        ("audits", "superseded_feed_rows"),
        ("audits", "similar_tracked_keywords"),
        ("analytics", "share_of_search"),
        ("analytics", "top_keywords"),
        ("analytics", "keyword_families"),
    ],
)
def test_results_match_sql_with_broadcast_disabled_and_salting_forced(
    spark, messy_dir, nothing_is_small, monkeypatch, package, name
):
    monkeypatch.setattr(joins, "SMALL_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_ROWS", 2)
    assert_matches_sql(
        JOBS[name](spark, messy_dir),
        load_statement(f"termtide.{package}", name),
        messy_dir,
    )


def test_lookup_is_broadcast_only_within_size_limits(spark, nothing_is_small, capsys):
    def is_broadcast(lookup_df) -> bool:
        joined_df = spark.range(9).join(
            joins.broadcast_if_local(joins.materialize_lookup(lookup_df)), "id"
        )
        return "BroadcastHashJoin" in capture_plan(joined_df, capsys)

    assert is_broadcast(spark.range(100))
    assert not is_broadcast(spark.range(joins.SMALL_ROWS + 1))
    assert not is_broadcast(
        spark.range(2).withColumn(
            "text", repeat(lit("x"), joins.BROADCAST_THRESHOLD_BYTES)
        )
    )


def test_feed_rows_avoid_shuffle_and_push_down_file_id_filter(
    spark, messy_dir, nothing_is_small, capsys
):
    plan = capture_plan(Inputs.read(spark, messy_dir).feed_rows, capsys)
    assert not re.search(r"\bExchange", plan)
    assert len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(file_id", plan)) == 2


def test_deduplication_uses_partial_aggregation_and_single_shuffle(
    spark, messy_dir, capsys
):
    plan = capture_plan(deduplicate_history(read_history(spark, messy_dir)), capsys)
    assert "partial_max_by" in plan and len(re.findall(r"\) Exchange", plan)) == 1


def test_count_keys_per_drop_aggregates_before_join(spark, input_dir, capsys):
    inputs = Inputs.read(spark, input_dir)
    key_counts_df = update.count_keys_per_drop(inputs.entries, inputs.accepted)
    key_counts_df.explain()
    after_join, _, before_join = capsys.readouterr().out.partition("Join")
    assert "xxhash64" in before_join and "xxhash64" not in after_join
    keys_df = (
        update.expand_entries_by_delivery(inputs.entries, inputs.accepted)
        .select("drop_id", *HISTORY_KEY)
        .distinct()
    )
    assert_rows_equal(key_counts_df, rows_of(keys_df.groupBy("drop_id").count()))


def test_top_movers_applies_partial_limit_before_shuffle(spark, messy_dir, capsys):
    assert "row_number(), 10, Partial" in capture_plan(
        analytics.top_movers(spark, messy_dir), capsys
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_dir(
        spark, "test"
    )


def test_write_rejects_path_outside_output_dir(spark, out):
    with pytest.raises(ValueError, match="inside"):
        FileTree(spark, out).write("../history.xlsx", b"")
