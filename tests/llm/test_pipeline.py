import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from termtide import scratch
from tests.compare import rows_of
from tests.llm.corpus import mutate_words

COLLIDING_COLUMN_NAMES = (
    "row",
    "score",
    "digest",
    "root",
    "tokens",
    "rate",
    "copy",
    "label",
    "length",
)


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


def collect_doc_ids(df) -> set:
    return {doc_id for (doc_id,) in rows_of(df, "doc_id")}


def test_each_stage_filters_expected_docs_without_modifying_rows(
    spark, sample_dir, docs
):
    # Synthetic test cases built from the words of a sample document.
    reversed_words = (
        docs.filter("lang = 'en' AND n_chars > 3000").first().text.split()[::-1]
    )
    texts = [
        None,
        "",
        "404 - 500",
        " ".join(reversed_words),
        " ".join(reversed_words),
        " ".join(mutate_words(reversed_words, 1, 2)),
        "the " * 50_000,
    ]
    synthetic_rows = [
        (5000 + i, text, "en", None, None) for i, text in enumerate(texts)
    ]
    synthetic_rows += [
        synthetic_rows[4],
        (None, "It is the one that has no id.", None, None, None),
    ]
    current_df = docs.union(spark.createDataFrame(synthetic_rows, docs.schema))
    current_df = current_df.withColumns(
        {name: lit(name) for name in COLLIDING_COLUMN_NAMES}
    )
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = scratch.as_table(stage(spark, current_df, sample_dir), name)
        assert (
            filtered_df.dtypes == current_df.dtypes
            and filtered_df.exceptAll(current_df).isEmpty()
        )
        removed_ids[name], current_df = (
            collect_doc_ids(current_df) - collect_doc_ids(filtered_df),
            filtered_df,
        )
    assert removed_ids["language_id"] == {5000, 5001, 5002}
    assert removed_ids["exact_dedup"] & {5003, 5004, 5005} == {5003}
    assert removed_ids["near_dedup"] & {5004, 5005} == {5005}
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    clean_ids = collect_doc_ids(labels_df.filter("quality = 1 AND toxic = 0"))
    toxic_ids = collect_doc_ids(labels_df.filter("toxic = 1"))
    assert len(removed_ids["mixing"] & clean_ids) < 0.05 * len(clean_ids) and len(
        removed_ids["mixing"] & toxic_ids
    ) > 0.3 * len(toxic_ids)
    assert collect_doc_ids(
        corpus_pipeline.pack_sequences(spark, current_df, sample_dir)
    ) == collect_doc_ids(current_df)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, sample_dir, docs, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), sample_dir).collect()
        == []
    )


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_dir}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_produces_tightly_packed_sequences(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    lengths = [
        length for _, length in rows_of(packed_df.groupBy("sequence_id").sum("length"))
    ]
    assert (
        max(lengths) <= 4096
        and len(lengths) <= sum(lengths) / 4096 + 2
        and 120 < len(collect_doc_ids(packed_df)) < 189
    )
