import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from termtide.llm.frames import with_range_index
from termtide.llm.queries import balanced_shards
from termtide.llm.sharding import histogram_sort
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_native_plan, create_documents_df


def run_sharding(spark, rows, num_shards, **options):
    df = spark.createDataFrame(rows, "key bigint, tie bigint, size bigint")
    result_df = histogram_sort(
        df, col("key"), col("tie"), col("size"), num_shards, **options
    )
    assert_native_plan(result_df)
    sharded_rows = sorted(result_df.collect(), key=lambda row: (row.shard, row.slot))
    assert Counter(tuple(row)[:3] for row in sharded_rows) == Counter(rows)
    counts = Counter(row.shard for row in sharded_rows)
    assert [row.slot for row in sharded_rows] == [
        slot for count in counts.values() for slot in range(count)
    ]
    assert len({(row.key, row.shard) for row in sharded_rows}) == len(
        {row.key for row in sharded_rows}
    )
    return sharded_rows


def bytes_per_shard(sharded_rows):
    sizes = Counter()
    for row in sharded_rows:
        sizes[row.shard] += row.size
    return list(sizes.values())


@pytest.mark.parametrize("spread", ["even", "clustered"])
def test_shards_are_sorted_and_boundaries_match_prefix_sums(spark, spread):
    rng = random.Random(1)
    generate_key = {
        "even": lambda tiebreaker: rng.randrange(-(2**63), 2**63),
        "clustered": lambda tiebreaker: int(rng.lognormvariate(10, 6)) % 2**49 * 8000
        + tiebreaker,
    }[spread]
    rows = [
        (generate_key(tiebreaker), tiebreaker, rng.randint(1, 100))
        for tiebreaker in range(8000)
    ]
    sharded_rows = run_sharding(spark, rows, 7, tolerance=0.002)
    assert [tuple(row)[:3] for row in sharded_rows] == sorted(rows)
    cumulative_sizes = list(accumulate(size for _, _, size in sorted(rows)))
    end_offsets = {
        row.shard: total for row, total in zip(sharded_rows, cumulative_sizes)
    }
    target_size = cumulative_sizes[-1] / 7
    assert end_offsets == pytest.approx(
        {shard: (shard + 1) * target_size for shard in range(7)},
        abs=0.002 * target_size,
    )


def test_shards_are_balanced_without_splitting_hot_keys(spark):
    rng = random.Random(2)
    hot_key_rows = [
        (key, tiebreaker, 10)
        for key in range(5_000, 5_012)
        for tiebreaker in range(175)
    ]
    rows = [
        *hot_key_rows,
        *[
            (rng.randrange(10**9), tiebreaker, 10)
            for tiebreaker in range(8000 - len(hot_key_rows))
        ],
    ]
    sharded_rows = run_sharding(spark, rows, 16)
    assert bytes_per_shard(sharded_rows) == pytest.approx([5000] * 16, rel=0.01)
    cold_keys = [row.key for row in sharded_rows if not 5_000 <= row.key < 5_012]
    assert cold_keys == sorted(cold_keys)


def test_oversized_key_group_gets_dedicated_shard(spark):
    rows = [(2**63 - 1 if i % 5 < 2 else i, i, 1) for i in range(10_000)]
    sharded_rows = run_sharding(spark, rows, 7)
    assert sorted(bytes_per_shard(sharded_rows)) == pytest.approx(
        [1000] * 6 + [4000], abs=10
    )
    assert [row.tie for row in sharded_rows if row.key == 2**63 - 1] == [
        i for i in range(10_000) if i % 5 < 2
    ]


def test_balanced_shards_handles_edge_case_texts(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "x")]
    create_documents_df(spark, rows).withColumn("size", lit("mine")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = balanced_shards(spark, str(tmp_path))
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(
        result_df,
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
        *result_df.columns[:3],
    )
    assert len(set(rows_of(result_df.filter("size = 1"), "shard"))) == 1


def test_cold_keys_spanning_input_partitions_stay_in_one_shard(spark):
    sharded_rows = run_sharding(spark, [(i // 75, i, 1) for i in range(75 * 21)], 2)
    assert sorted(bytes_per_shard(sharded_rows)) == [75 * 10, 75 * 11]


def test_handles_nulls_duplicates_oversized_row_and_empty_input(spark):
    sharded_rows = run_sharding(
        spark, [(None, None, None), (1, 1, 0), (2, 2, 10**12), *[(3, 3, 5)] * 4], 4
    )
    assert (
        sharded_rows[0].key is None
        and len({row.shard for row in sharded_rows if row.key == 3}) == 1
    )
    assert run_sharding(spark, [], 4) == []


def test_colliding_columns_are_preserved_or_overwritten(spark):
    df = spark.range(4).withColumns(
        {name: lit(name) for name in ("range", "row", "place", "shard")}
    )
    result_df = histogram_sort(df, col("id"), lit(0), lit(1), 2)
    assert rows_of(result_df) == [
        (i, "range", "row", "place", i // 2, i % 2) for i in range(4)
    ]


def test_with_range_index_finds_containing_range(spark):
    range_starts = [(0, 0), (2, 0), (2, 5), (4, 0), (9, 9)]
    keys = [(-1, 0), (0, 0), (2, 4), (2, 5), (3, 0), (9, 8), (9, 9), (20, 0)]
    indexed_rows = with_range_index(
        spark.createDataFrame(keys, "a bigint, b bigint"), ["a", "b"], range_starts
    ).collect()
    assert [row.range for row in indexed_rows] == [0, 0, 1, 2, 2, 3, 4, 4]


def test_sample_data_shards_are_balanced_with_duplicates_colocated(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    texts = dict(
        rows_of(spark.read.parquet(f"{input_dir}/documents.parquet"), "doc_id", "text")
    )
    result_df = balanced_shards(spark, input_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(result_df, expected, "doc_id", "size", "text_crc32")
    sharded_rows = result_df.collect()
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert bytes_per_shard(sharded_rows) == pytest.approx(
        [sum(row.size for row in sharded_rows) / 16] * 16, rel=0.03
    )
