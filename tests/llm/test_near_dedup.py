import math
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from termtide.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from termtide.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_sketches,
    compute_weighted_shingles,
)
from termtide.llm.queries import near_duplicates
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    create_documents_df,
    mutate_words,
    rows_dealt,
    random_words,
)


def shingle_weights(text: str | None, width: int = 5) -> dict:
    tokens = (text or "").lower().split()
    counts = Counter(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(left: dict, right: dict) -> float:
    union = list(left | right)
    left_vec, right_vec = (
        np.array([weights.get(shingle, 0) for shingle in union])
        for weights in (left, right)
    )
    return sum(
        1 / np.maximum(left_vec / left[shingle], right_vec / right[shingle]).sum()
        for shingle in left.keys() & right
    )


def brute_force_pairs(rows, threshold: float = 0.8) -> list[tuple]:
    """Cluster documents by computing the exact similarity of every pair with at least 30% shingle overlap."""
    weights = {doc_id: shingle_weights(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    candidates = [
        (a, b)
        for (a, b), shared in overlaps.items()
        if shared >= 0.3 * min(len(weights[a]), len(weights[b]))
    ]
    edges = [
        (a, b)
        for a, b in candidates
        if reference_similarity(weights[a], weights[b]) >= threshold - 1e-9
    ]
    return [
        (doc_id, root, doc_id == root)
        for doc_id, root in reference_components(weights, edges).items()
    ]


@given(*[st.lists(st.sampled_from("abC"), max_size=25).map(" ".join)] * 2)
def test_probability_jaccard_matches_reference(left, right):
    expected = reference_similarity(shingle_weights(left, 2), shingle_weights(right, 2))
    pair = compute_weighted_shingles(pa.array([left, right]), 2)
    assert probability_jaccard(*pair) == pytest.approx(expected)
    assert probability_jaccard(*pair, floor=expected - 1e-9) == pytest.approx(expected)


@pytest.mark.parametrize("size", [2, 40, 3000])
def test_sketch_similarity_estimate_is_unbiased(size):
    rng = np.random.default_rng(size)
    weights_a, weights_b = rng.exponential(size=(2, size)) + 0.01
    hash_sets = [
        np.sort(rng.integers(0, 2**64, size, dtype=np.uint64)) for _ in range(100)
    ]
    sketches_a, sketches_b = (
        compute_sketches([Shingles(hashes, weights) for hashes in hash_sets])
        for weights in (weights_a, weights_b)
    )
    exact = probability_jaccard(
        Shingles(hash_sets[0], weights_a), Shingles(hash_sets[0], weights_b)
    )
    assert (sketches_a == sketches_b).mean() == pytest.approx(exact, abs=0.015)
    assert (sketches_a == sketches_b).mean(axis=1).std() < 1.3 * math.sqrt(
        exact * (1 - exact) / 128
    )


def test_sketches_are_independent_of_batching():
    batch = compute_weighted_shingles(
        pa.array(
            ["one", " ".join(random_words(1, 5000)), " ".join(random_words(2, 50))]
        ),
        5,
    )
    assert np.array_equal(
        compute_sketches(batch),
        np.vstack([compute_sketches([shingles]) for shingles in batch]),
    )


SMALL_BLOCKS = NearDedupConfig(sketches_per_block=12, texts_per_block=8)
ALWAYS_NARROWED = replace(SMALL_BLOCKS, screen_beyond=0, divide_beyond=0)


@pytest.mark.parametrize("settings", [NearDedupConfig(), SMALL_BLOCKS, ALWAYS_NARROWED])
def test_clusters_match_brute_force_regardless_of_block_size(spark, settings):
    base = random_words("crowd", 200)
    passage = random_words("passage", 80)
    chain = [random_words("chain", 200)]
    for step in range(12):
        chain.append(mutate_words(chain[-1], step, 3))
    outliers = [mutate_words(base, f"stray {seed}", 5) for seed in range(15)]
    texts = [
        *[mutate_words(base, seed, seed % 8) for seed in range(90)],
        *outliers,
        *[mutate_words(outlier, "partner", 1) for outlier in outliers],
        *chain,
        *[passage + random_words(seed, 40) for seed in range(40)],
        *[random_words(seed, 60) for seed in range(100, 130)],
    ]
    rows = list(
        enumerate(
            [*map(" ".join, texts), *EDGE_CASE_TEXTS, "X", " ".join(base).upper()]
        )
    )
    assert_rows_equal(
        cluster_near_duplicates(create_documents_df(spark, rows), settings),
        brute_force_pairs(rows),
    )


@pytest.mark.parametrize("with_original", [False, True])
def test_row_replication_is_bounded_for_templated_texts(
    spark, monkeypatch, with_original
):
    template = random_words("template", 154)
    count = 2000
    texts = [template + random_words(seed, 30) for seed in range(count)]
    texts += [texts[7][:-1], template if with_original else template[:100]]
    with rows_dealt(monkeypatch) as assignment_counts:
        docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
        clusters_df = cluster_near_duplicates(
            docs_df, NearDedupConfig(sketches_per_block=32, texts_per_block=32)
        )
    # Similarity is 150 / 210 between two templated texts, and 150 / 180 between each text and the template itself.
    roots = [0] * len(texts) if with_original else [*range(count), 7, count + 1]
    assert_rows_equal(clusters_df, enumerate(roots), "doc_id", "class_id")
    assert sum(assignment_counts) < 4 * count, assignment_counts


def test_clusters_templated_near_duplicates_without_all_pairs_comparison(
    spark, monkeypatch
):
    originals = [
        " ".join(random_words("template", 154) + random_words(seed, 30))
        for seed in range(1000)
    ]
    with rows_dealt(monkeypatch) as assignment_counts:
        docs_df = create_documents_df(
            spark, enumerate(originals + [f"{text} again" for text in originals])
        )
        clusters_df = cluster_near_duplicates(
            docs_df, NearDedupConfig(sketches_per_block=32, texts_per_block=32)
        )
    assert_rows_equal(
        clusters_df,
        [(doc_id, doc_id % 1000) for doc_id in range(2000)],
        "doc_id",
        "class_id",
    )
    assert sum(assignment_counts) < 6 * 2000, assignment_counts


def test_similarity_threshold_is_inclusive(spark):
    base = random_words("edge", 104)
    rows = [(1, " ".join(base)), (2, " ".join(base[:84])), (3, " ".join(base[21:]))]
    assert rows_of(cluster_near_duplicates(create_documents_df(spark, rows))) == [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
    ]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    docs_df = create_documents_df(
        spark,
        [(None, "same"), (1, "same"), (1, "same"), (2, "SAME"), (2, "SAME"), (3, None)],
    )
    extra_cols = {name: lit(name) for name in ("node", "root", "row", "sketch")}
    expected = [(None, "same"), (1, "same"), (1, "same"), (3, None)]
    assert_rows_equal(
        drop_near_duplicates(docs_df.withColumns(extra_cols)),
        [(*row, *extra_cols) for row in expected],
    )
    assert cluster_near_duplicates(docs_df.limit(0)).count() == 0


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = rows_of(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert_rows_equal(near_duplicates(spark, sample_dir), brute_force_pairs(rows))
