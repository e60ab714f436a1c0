import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from termtide.llm.code_store import CodeStore
from termtide.llm.exact_gemm import (
    exact_dot_products,
    max_limb_bits,
    nearest,
    split_limbs,
)
from termtide.llm.queries import vector_codes
from termtide.llm.vector_codes import Codebooks, fit_codebooks
from tests.compare import assert_rows_equal, rows_of

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_codes(rows) -> list[tuple]:
    """Compute the expected ``vector_codes`` output using Python's arbitrary-precision integers."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subvector_dim = math.ceil(max(len(row[1]) for row in valid_rows) / 4)
    quantized = [
        [math.floor(1024 * x) for x in vector] + [0] * (4 * subvector_dim - len(vector))
        for _, vector, _ in valid_rows
    ]
    codebook_values, codes, errors = [], [], 0
    for points in (
        np.array(quantized, object)
        .reshape(len(valid_rows), 4, subvector_dim)
        .swapaxes(0, 1)
    ):
        centroids = points[:256].copy()
        for is_last_iteration in (False, False, False, False, True):
            best_matches = [
                min(zip(((centroids - point) ** 2).sum(axis=1), range(256)))
                for point in points
            ]
            assignments = np.array([cluster for _, cluster in best_matches])
            for cluster in () if is_last_iteration else set(assignments):
                centroids[cluster] = points[assignments == cluster].sum(axis=0) // int(
                    (assignments == cluster).sum()
                )
        codebook_values += centroids.ravel().tolist()
        codes.append(assignments.tolist())
        errors += np.array([distance for distance, _ in best_matches], object)
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    encoded_rows = zip(valid_rows, zip(*codes), errors)
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in encoded_rows
    ]


def run_vector_codes(spark, tmp_path, rows, num_partitions: int = 3):
    spark.createDataFrame(rows, VECTOR_SCHEMA).repartition(
        num_partitions
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    return vector_codes(spark, str(tmp_path))


@given(st.integers(0, 70), st.integers(1, 55), st.integers(0, 1000))
def test_dot_products_are_exact_beyond_float_precision(dim, bits, seed):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-(1 << bit_width), 1 << bit_width, (5, dim))
        for bit_width in (bits, 56 - bits)
    )
    assert (
        exact_dot_products(left, right).tolist()
        == (left.astype(object) @ right.astype(object).T).tolist()
    )
    max_abs_limb = max(
        np.abs(limb).max(initial=0) for limb in split_limbs(left, max_limb_bits(dim))
    )
    assert dim * max_abs_limb**2 < 2**53


def test_nearest_resolves_unit_differences_and_breaks_ties_by_index():
    point = np.array([[1 << 30, 1 << 30]])
    centroids = point + np.array([[1, 1], [0, 1], [-1, 0], [-(1 << 32), 0]])
    assert [result.tolist() for result in nearest(point, centroids)] == [[1], [1]]
    with pytest.raises(OverflowError):
        nearest(point, centroids[3:])


@pytest.mark.parametrize("magnitude", [0.002, 40_000.0])
def test_vector_codes_match_brute_force_on_edge_cases(spark, tmp_path, magnitude):
    rng = random.Random(3)

    def generate_vector(dim: int = 8) -> list[float]:
        return [
            magnitude * (rng.uniform(-1, 1) + 20 * (magnitude > 1)) for _ in range(dim)
        ]

    rows = [
        (i * 7 - 900, generate_vector(), rng.choice([1, 2, None])) for i in range(330)
    ]
    rows += [(2000 + i, rows[300][1], 1) for i in range(150)]
    rows += [
        rows[5],
        (rows[6][0], generate_vector(), 3),
        (None, generate_vector(), 3),
        (-999, generate_vector(5), 3),
        (-998, [], 3),
    ]
    rows += [
        (-2000, None, 1),
        *[
            (-1999, [invalid_value, *generate_vector(11)], 1)
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ],
    ]
    assert_rows_equal(run_vector_codes(spark, tmp_path, rows), brute_force_codes(rows))


def test_small_input_round_trips_and_preserves_other_columns(spark):
    rows = [(i, [i / 4, -1.5, 2.0, float(i)], None) for i in range(5)]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        {name: lit(name) for name in ("row", "coded", "code")}
    )
    codebooks = fit_codebooks(vectors_df, parts=2)
    decoded_df = codebooks.decode(codebooks.encode(vectors_df))
    expected = [(*row, "row", "coded", bytes([row[0]] * 2), 0, row[1]) for row in rows]
    assert_rows_equal(decoded_df, expected)
    assert (
        codebooks.decode(spark.createDataFrame([(None,)], "code binary"))
        .first()
        .decoded
        is None
    )


def test_invalid_codes_decode_to_null(spark):
    codebooks = fit_codebooks(
        spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [3.0, 4.0], 0)], VECTOR_SCHEMA),
        parts=2,
    )
    expected = [
        (b"", None),
        (b"\0\1", [1.0, 4.0]),
        (b"\0\2", None),
        (b"\0\0\0", None),
        (b"\1\0", [3.0, 2.0]),
    ]
    codes_df = spark.createDataFrame(
        [row[:1] for row in expected], "code binary"
    ).coalesce(1)
    assert_rows_equal(codebooks.decode(codes_df), expected)


def test_store_reports_reconstruction_errors_and_adds_batches_idempotently(
    spark, sample_dir, out
):
    digest = vector_codes(spark, sample_dir, out).first().codebooks_sha256
    original_vectors = dict(
        rows_of(
            spark.read.parquet(f"{sample_dir}/embeddings.parquet"),
            "vec_id",
            "embedding",
        )
    )
    store = CodeStore(spark, out)
    initial_count, original_vectors[-1] = (
        store.codes().count(),
        [0.25] * store.codebooks.entries[:, 0].size,
    )
    for _ in range(2):
        store.add(
            spark.createDataFrame(
                [(-1, original_vectors[-1], 0), (-2, None, 0)], VECTOR_SCHEMA
            ).drop("label"),
            "2027-01",
        )
    decoded_rows = rows_of(store.vectors(), "vec_id", "embedding", "error")
    assert store.codebooks.sha256 == digest and len(decoded_rows) == initial_count + 1
    for vec_id, vector, error in decoded_rows:
        assert (
            (
                np.floor(1024 * np.array(original_vectors[vec_id]))
                - 1024 * np.array(vector)
            )
            ** 2
        ).sum() == error


def test_store_rejects_mismatched_and_corrupted_codebooks(spark, tmp_path):
    codebooks, mismatched_codebooks = (
        Codebooks(np.full((2, 1, 1), value), 1024) for value in (7, 8)
    )
    for _ in range(2):
        CodeStore.create(spark, str(tmp_path / "store"), codebooks)
    with pytest.raises(FileExistsError):
        CodeStore.create(spark, str(tmp_path / "store"), mismatched_codebooks)
    # Simulate a corrupted codebooks file.
    (tmp_path / "codebooks.json").write_text(
        (tmp_path / "store/codebooks.json").read_text().replace("7, 7", "7, 9")
    )
    with pytest.raises(ValueError, match="damaged"):
        CodeStore(spark, str(tmp_path))


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    assert run_vector_codes(spark, tmp_path, rows).collect() == []


def test_vector_codes_match_brute_force_on_sample_data(spark, sample_dir):
    rows = rows_of(spark.read.parquet(f"{sample_dir}/embeddings.parquet"))
    assert_rows_equal(vector_codes(spark, sample_dir), brute_force_codes(rows))
