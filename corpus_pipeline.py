"""Pipeline from raw documents to packed training sequences: ``spark-submit corpus_pipeline.py INPUT OUTPUT``.

Each stage takes the previous stage's output and the input directory, from which it reads any other table it needs.
All stages but the last are row filters that preserve every input column. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termtide import scratch
from termtide.llm import recipe
from termtide.llm.exact_dedup import drop_exact_duplicates
from termtide.llm.frames import wrap_in_struct, unwrap_struct
from termtide.llm.language import fit_language_model, filter_by_language_score
from termtide.llm.mixing import fit_mix
from termtide.llm.near_dedup import drop_near_duplicates
from termtide.llm.packing import pack_documents
from termtide.llm.tokens import resolve_tokenizer_path
from termtide.session import build_session
from termtide.sources.tables import read_table_all_columns


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by language using a model fit on the documents' own labels. Null or letterless texts are dropped."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the highest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with a null id are always kept."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample low-quality and toxic text to its target weight. Never upsamples, as that would undo deduplication.

    Null or empty text has zero tokens and is classified like text with no informative terms. Sampling is keyed on the
    id, so duplicate rows are kept or dropped together. If there are no usable labels, all rows are kept.
    """
    classifier = recipe.fit_quality_classifier(
        docs, read_table_all_columns(spark, sf_dir, "labels")
    )
    scored_df = classifier.classify(
        wrap_in_struct(docs, doc_id=col("doc_id"), text=col("text"))
    )
    scored_df = scratch.as_table(scored_df.drop("text"), "classified")
    return unwrap_struct(
        fit_mix(scored_df, recipe.DOMAIN_WEIGHTS, max_rate=1.0).sample(scored_df)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks and assign each chunk a training sequence and an offset within it.

    Null or empty text yields only the EOS token. Duplicate rows and rows with a null id are packed like any other.
    """
    return pack_documents(
        docs,
        resolve_tokenizer_path(recipe.TOKENIZER_FILENAME),
        recipe.EOS_TOKEN_ID,
        recipe.SEQUENCE_LENGTH,
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``. Each result is stored as Parquet in the shared folder and reread."""
    docs = read_table_all_columns(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.as_table(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "input_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.input_dir).write.parquet(options.output_dir)
