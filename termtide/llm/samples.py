"""Size-limited training samples for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from termtide.llm.frames import collection_literal, deterministic_uniform
from termtide.operators.ranking import top_n_per_group


def count_by_label(labels_df: DataFrame) -> dict[str, int]:
    """Return the row count for each non-null ``label``, sorted by label."""
    return dict(
        sorted(
            labels_df.filter(col("label").isNotNull())
            .groupBy("label")
            .count()
            .collect()
        )
    )


def sample_per_label(
    labels_df: DataFrame, label_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` document ids per ``label``, with a broadcast hint. Drop null ids and labels."""
    random_key = deterministic_uniform("training sample", "doc_id")
    # Downsample first to keep window partitions small, however many rows a label has.
    downsampled_df = labels_df.filter(
        random_key
        * collection_literal(label_counts, "map<string,bigint>")[col("label")]
        < 2 * sample_size + 100
    )
    candidates_df = downsampled_df.select("doc_id", "label").dropna().distinct()
    return broadcast(
        top_n_per_group(
            candidates_df, ["label"], [random_key, "doc_id"], sample_size
        ).drop("place")
    )
