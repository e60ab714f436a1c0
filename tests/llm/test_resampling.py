import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from termtide.llm.ngrams import hash_ngrams
from termtide.llm.queries import resampled_documents
from termtide.llm.radix_sort import rank_by_radix_sort
from termtide.llm.resampling import (
    sample_documents,
    fit_importance,
    filter_sampled_documents,
)
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    random_words,
)

TEXTS = st.lists(st.sampled_from([*"aZ09 \n\0_É😀-", "long" * 12]), max_size=30).map(
    "".join
)


def buckets_of(text: str | None, ngram_size: int) -> list[int]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    ngrams = (
        " ".join(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    )
    return [zlib.crc32(ngram.encode()) % 10_000 for ngram in ngrams]


def brute_force_scores(rows, target_texts) -> list[tuple]:
    features = [buckets_of(text, 1) + buckets_of(text, 2) for _, text in rows]
    source_counts = Counter(
        bucket for doc_buckets in features for bucket in doc_buckets
    )
    target_counts = Counter(
        bucket
        for text in target_texts
        for ngram_size in (1, 2)
        for bucket in buckets_of(text, ngram_size)
    )
    totals = source_counts.total() + 10_000.0, target_counts.total() + 10_000.0
    ratios = [
        (target_counts[bucket] + 1)
        * totals[0]
        / ((source_counts[bucket] + 1) * totals[1])
        for bucket in range(10_000)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    scored = []
    eligible = []
    for (doc_id, text), doc_buckets in zip(rows, features):
        weight = sum(log_ratios[bucket] for bucket in doc_buckets) // max(
            len(doc_buckets), 1
        )
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(doc_buckets), weight, weight + gumbel_noise, None])
        eligible += [scored[-1]] * (len(buckets_of(text, 1)) >= 20)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: len(eligible) // 4], 1):
        row[4] = rank
    return list(map(tuple, scored))


def run_resampling(docs_df, target_df):
    sampled_df = sample_documents(
        fit_importance(docs_df, target_df).weigh(docs_df).drop("text"), 25, 20, 7
    )
    return sampled_df.select("doc_id", "n_features", "weight", "score", "rank")


@given(st.lists(TEXTS, max_size=4))
def test_ngram_buckets_match_crc32_of_joined_words(texts):
    batch = pa.array(["left out", *texts], pa.string())[1:]
    for ngram_size, (doc_indices, buckets) in enumerate(
        hash_ngrams(batch, 3, 10_000), 1
    ):
        expected = [
            (doc_index, bucket)
            for doc_index, text in enumerate(texts)
            for bucket in buckets_of(text, ngram_size)
        ]
        assert list(zip(doc_indices.tolist(), buckets.tolist())) == expected


def test_ranks_match_stable_sort_with_skewed_null_and_extreme_keys(spark):
    rng = random.Random(0)
    first_keys = [None, -70_000, 3, 3, 3, *range(-5, 5)]
    second_keys = [None, -(2**63), 2**63 - 1, -1, 0, 0, 0, 2**40]
    rows = [(i, rng.choice(first_keys), rng.choice(second_keys)) for i in range(3000)]
    df = spark.createDataFrame(
        rows, "position bigint, key_0 bigint, digit bigint"
    ).withColumn("rank", lit("old"))
    ranked_df = rank_by_radix_sort(df, [col("key_0"), col("digit")], digit_bits=16)
    expected = sorted(
        rows, key=lambda row: [(key is None, key or 0) for key in row[1:]]
    )
    assert_rows_equal(ranked_df, [(*row, rank) for rank, row in enumerate(expected, 1)])


def test_ranking_handles_equal_keys_and_empty_input(spark):
    assert_rows_equal(
        rank_by_radix_sort(spark.range(20), [lit(4), lit(None)]),
        [(i, i + 1) for i in range(20)],
    )
    assert rank_by_radix_sort(spark.range(0), [col("id")]).collect() == []


def test_sampling_matches_brute_force_on_edge_cases_and_favours_target_distribution(
    spark,
):
    rows = [
        (i, " ".join(random_words(i, 15 + i % 30, 40 if i % 4 else 9)))
        for i in range(400)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        *rows[:40],
        (None, rows[8][1]),
        (-5, "x" * 5000),
    ]
    target_texts = [None, "", " ".join(random_words("target", 50_000, 9))]
    docs_df = create_documents_df(spark, rows).withColumns(
        {name: lit(name) for name in ("row", "score", "eligible", "weight")}
    )
    expected = brute_force_scores(rows, target_texts)
    assert_rows_equal(
        run_resampling(docs_df, create_documents_df(spark, enumerate(target_texts))),
        expected,
    )
    sampled_ids = [row[0] or 0 for row in expected if row[4]]
    assert sum(doc_id % 4 == 0 for doc_id in sampled_ids) > 0.8 * len(sampled_ids)


def test_filter_sampled_documents_preserves_columns_without_shuffle(spark):
    rows = [
        (i, " ".join(random_words(i, 15 + i % 30, 40 if i % 4 else 9)))
        for i in range(200)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 1000), *rows[:40], (None, rows[8][1])]
    target_texts = [" ".join(random_words("target", 5000, 9))]
    colliding_columns = ("row", "score", "weight", "n_words")
    docs_df = create_documents_df(spark, rows).withColumns(
        {name: lit(name) for name in colliding_columns}
    )
    importance = fit_importance(
        docs_df, create_documents_df(spark, enumerate(target_texts))
    )
    sampled_ids = {row[0] for row in brute_force_scores(rows, target_texts) if row[4]}
    sampled_df = filter_sampled_documents(docs_df, importance, 25, 20, 7)
    assert_rows_equal(
        sampled_df,
        [(*row, *colliding_columns) for row in rows if row[0] in sampled_ids],
    )
    assert (
        sampled_ids
        and sampled_df.dtypes == docs_df.dtypes
        and "Exchange" not in get_physical_plan(sampled_df)
    )
    assert filter_sampled_documents(docs_df.limit(0), importance, 25).collect() == []


def test_ties_are_broken_by_smallest_doc_id(spark):
    rows = [(9, 30, 0), (None, 30, 0), (-2, 30, 0), (5, 30, 0), (1, 30, None)]
    noise_df = sample_documents(
        spark.createDataFrame(rows, "doc_id long, n_words long, weight long"), 0
    )
    sampled_df = sample_documents(noise_df.withColumn("weight", -col("score")), 75)
    assert_rows_equal(
        sampled_df,
        [(-2, 0, 1), (5, 0, 2), (9, 0, 3), (None, 0, None), (1, None, None)],
        "doc_id",
        "score",
        "rank",
    )


def test_resampling_handles_empty_source_or_target(spark):
    empty_df = create_documents_df(spark, [])
    rows = [(1, "a few words")]
    assert run_resampling(empty_df, create_documents_df(spark, rows)).collect() == []
    assert_rows_equal(
        run_resampling(create_documents_df(spark, rows), empty_df),
        brute_force_scores(rows, []),
    )


def test_resampled_documents_matches_brute_force_on_sample_data(spark, sample_dir):
    docs_df, target_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = brute_force_scores(
        rows_of(docs_df, "doc_id", "text"),
        [text for (text,) in rows_of(target_df, "text")],
    )
    assert_rows_equal(resampled_documents(spark, sample_dir), expected)
