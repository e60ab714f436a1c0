"""Corpus jobs that read ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` from a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, octet_length, xxhash64

from termtide import scratch
from termtide.llm import archive, recipe
from termtide.llm.code_store import CodeStore
from termtide.llm.exact_dedup import group_exact_duplicates
from termtide.llm.frames import text_or_empty
from termtide.llm.language import fit_language_model, identify_languages
from termtide.llm.main_text import extract_main_text
from termtide.llm.mixing import fit_mix
from termtide.llm.near_dedup import cluster_near_duplicates
from termtide.llm.packing import pack_documents
from termtide.llm.resampling import sample_documents, fit_importance
from termtide.llm.sharding import histogram_sort
from termtide.llm.spotsigs import cluster_similar_prose
from termtide.llm.tokens import resolve_tokenizer_path
from termtide.llm.vector_codes import fit_codebooks
from termtide.operators.joins import lookup_join
from termtide.sources.tables import read_table_all_columns


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    docs = read_table_all_columns(spark, input_dir, "documents")
    packed_df = pack_documents(
        docs,
        resolve_tokenizer_path(recipe.TOKENIZER_FILENAME),
        recipe.EOS_TOKEN_ID,
        recipe.SEQUENCE_LENGTH,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def similar_prose(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents with similar SpotSigs fingerprints, even if boilerplate such as menus differs."""
    return cluster_similar_prose(read_table_all_columns(spark, input_dir, "documents"))


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(
        read_table_all_columns(spark, input_dir, "documents")
    )


def domain_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's domain posteriors, plus its sampling rate and copy count for the target domain mix."""
    docs = read_table_all_columns(spark, input_dir, "documents")
    classified_df = recipe.fit_quality_classifier(
        docs, read_table_all_columns(spark, input_dir, "labels")
    ).classify(docs)
    scored_df = scratch.as_table(
        classified_df.select("doc_id", "source", "tokens", "posteriors"), "posteriors"
    )
    posterior_cols = [
        col("posteriors")[domain].alias(f"p_{domain}")
        for domain in recipe.DOMAIN_WEIGHTS
    ]
    rates_df = fit_mix(scored_df, recipe.DOMAIN_WEIGHTS).rate(scored_df)
    return rates_df.select(
        "doc_id", "source", "tokens", *posterior_cols, "rate", "copies"
    )


def balanced_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size, in a pseudorandom order that keeps identical texts together.

    A text whose duplicates exceed the shard size gets a dedicated shard. Null text is treated as empty.
    """
    docs = read_table_all_columns(spark, input_dir, "documents").select(
        "doc_id", text_or_empty().alias("text")
    )
    size = octet_length("text").cast("long") + 1
    return histogram_sort(
        docs, xxhash64("text"), xxhash64("doc_id"), size, recipe.NUM_SHARDS
    ).select(
        "doc_id",
        size.alias("size"),
        crc32("text").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with identical text. The highest id in each group is the one to keep."""
    return group_exact_duplicates(read_table_all_columns(spark, input_dir, "documents"))


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect each document's language and language spans. A third is held out of training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table_all_columns(spark, input_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def page_main_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, removing markup, boilerplate and the host's template."""
    main_text_df = extract_main_text(read_table_all_columns(spark, input_dir, "pages"))
    return main_text_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "template_chars",
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a new content-addressed archive and index the WARC records restored from it."""
    archive_dir = output_dir or scratch.new_scratch_dir(spark, "archive")
    archive.archive_pages(
        read_table_all_columns(spark, input_dir, "pages"), archive_dir
    )
    return archive.index_pages(archive.restore_records(spark, archive_dir))


def vector_codes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each embedding as a four-byte code and return its squared error and the total error for its label."""
    embeddings_df = read_table_all_columns(spark, input_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = fit_codebooks(embeddings_df)
    store = CodeStore.create(
        spark, output_dir or scratch.new_scratch_dir(spark, "codes"), codebooks
    )
    store.add(embeddings_df, "embeddings")
    codes_df = store.codes()
    label_errors_df = codes_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup_join(codes_df, label_errors_df, ["label"], "vec_id").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def resampled_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark corpus, and its rank if sampled."""
    docs = read_table_all_columns(spark, input_dir, "documents").select(
        "doc_id", "text"
    )
    weighted_df = (
        fit_importance(docs, read_table_all_columns(spark, input_dir, "benchmark"))
        .weigh(docs)
        .drop("text")
    )
    ranked_df = sample_documents(
        weighted_df,
        recipe.SAMPLE_PERCENT,
        recipe.MIN_WORDS_TO_SAMPLE,
        recipe.SAMPLE_SEED,
    )
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")
