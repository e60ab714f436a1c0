import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from termtide.llm import packing, recipe, tokens
from termtide.llm.packing import (
    FirstFitPacker,
    pack_documents,
    pack_pieces,
    build_padded_sequences,
)
from termtide.llm.queries import packed_documents
from termtide.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, get_physical_plan

EDGE_CASE_CHARS = " \t\n\x0b\x1c\x85\xa0 'sSdIİΣé́̇19.!漢😀"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(recipe.TOKENIZER_FILENAME))


@pytest.fixture(scope="module", params=[recipe.TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def plain_and_cached(request):
    uncached = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return uncached, TextEncoder(uncached.to_str())


def expected_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids[start : start + capacity]), len(ids), ids[
                start : start + capacity
            ].tobytes()


def sequence_lengths(packed_df, capacity):
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows_of(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id] and offset + length <= capacity
        lengths[sequence_id] += length
    return list(lengths.values())


@given(st.lists(st.integers(0, 20), max_size=120))
def test_first_fit_packer_matches_linear_scan(lengths):
    packer = FirstFitPacker(20)
    bin_loads = [0] * (len(lengths) + 1)
    for length in lengths:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        assert packer.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError):
        FirstFitPacker(4).place(5)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS) | st.text() | st.just("a<|endoftext|> b"),
        min_size=1,
        max_size=6,
    )
)
def test_word_cache_does_not_change_token_ids(plain_and_cached, texts):
    uncached, cached = plain_and_cached
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "CACHED_WORDS", 30)
        ids, offsets = cached.encode(pa.array(["left out", *texts])[1:])
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == uncached.encode(text, add_special_tokens=False).ids
        )


def test_packs_each_token_of_edge_case_documents_exactly_once(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "a repeated row")] * 2,
        (51, "one " * 63),
    ]
    docs_df = create_documents_df(spark, rows).withColumn("length", lit("clash"))
    packed_df = pack_documents(
        docs_df, resolve_tokenizer_path(recipe.TOKENIZER_FILENAME), 2, 64
    )
    assert_rows_equal(
        packed_df,
        expected_chunks(tokenizer, rows, 64),
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
    )
    sequence_lengths(packed_df, 64)
    assert (
        pack_documents(
            docs_df.limit(0), resolve_tokenizer_path(recipe.TOKENIZER_FILENAME), 2
        ).count()
        == 0
    )


def test_packing_and_padded_sequences_match_hand_computed_example(spark):
    rows = [
        (doc_id, 0, length, bytes([doc_id, 0, 0, 0]) * length)
        for doc_id, length in enumerate([2, 7, 5, 4, 4], 1)
    ]
    chunks_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, length bigint, ids binary"
    )
    packed_df = pack_pieces(
        chunks_df.withColumns({"group": lit("mine"), "offset": lit("replaced")}),
        10,
        groups=1,
    )
    assert rows_of(packed_df, "doc_id", "sequence_id", "offset") == [
        (1, 0, 7),
        (2, 0, 0),
        (3, 1, 0),
        (4, 1, 5),
        (5, 2, 0),
    ]
    assert packed_df.first()["group"] == "mine"
    assert [
        (offsets, list(ids[::4]))
        for _, _, offsets, ids in rows_of(
            build_padded_sequences(packed_df, 10, pad_id=9)
        )
    ] == [
        ([0, 7], [2] * 7 + [1, 1, 9]),
        ([0, 5], [3] * 5 + [4] * 4 + [9]),
        ([0], [5] * 4),
    ]


def test_packing_is_independent_of_input_partitioning(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS start", "1 + pmod(hash(id), 60) AS length"
    )
    packed_df = pack_pieces(chunks_df, 100, groups=5)
    assert rows_of(packed_df) == rows_of(
        pack_pieces(chunks_df.repartition(3), 100, groups=5)
    )
    assert np.mean(sequence_lengths(packed_df, 100)) > 98


def test_partition_count_scales_with_group_count(spark):
    chunks_df = spark.range(1).selectExpr("id AS doc_id", "0 AS start", "1 AS length")
    assert ", 500), REPARTITION" in get_physical_plan(
        pack_pieces(chunks_df, 8, groups=500 * packing.GROUPS_PER_TASK)
    )


def test_job_shuffles_token_ids_instead_of_checksums(spark, sample_dir, monkeypatch):
    shuffled_columns = []
    original_spread = packing.spread

    def spread_spy(df, *keys, **kwargs):
        shuffled_columns.extend(df.schema["row"].dataType.names)
        return original_spread(df, *keys, **kwargs)

    monkeypatch.setattr(packing, "spread", spread_spy)
    packed_df = packed_documents(spark, sample_dir)
    assert "ids" in shuffled_columns and "ids_crc32" not in shuffled_columns
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]


def test_job_packs_sample_data_completely_and_efficiently(spark, sample_dir, tokenizer):
    rows = rows_of(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    packed_df = packed_documents(spark, sample_dir)
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in expected_chunks(tokenizer, rows, 4096)
    ]
    assert_rows_equal(
        packed_df, expected, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    )
    assert np.mean(sequence_lengths(packed_df, 4096)) > 0.99 * 4096


def test_job_matches_reference_first_fit_decreasing(spark, sample_dir, tokenizer):
    rows = rows_of(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    chunks = sorted(
        expected_chunks(tokenizer, rows, 4096),
        key=lambda chunk: (-chunk[2], *chunk[:2]),
    )
    bin_loads, expected = [0] * len(chunks), []
    for doc_id, start, length, *_ in chunks:
        sequence_id = next(
            index for index, load in enumerate(bin_loads) if load + length <= 4096
        )
        expected.append((doc_id, start, sequence_id, bin_loads[sequence_id]))
        bin_loads[sequence_id] += length
    assert_rows_equal(
        packed_documents(spark, sample_dir),
        expected,
        "doc_id",
        "start",
        "sequence_id",
        "offset",
    )
