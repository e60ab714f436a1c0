"""A staging table that holds each market's latest merged feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termtide.operators import feeds
from termtide.operators.joins import materialize_lookup
from termtide.plans.inputs import Inputs
from termtide.sinks.outputs import Outputs


def stage_markets(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Overwrite the partition of each delivered market and return the staging table.

    Only each market's latest drop is merged and written, since it would overwrite any earlier ones.
    """
    is_latest = col("drop_id") == F.max("drop_id").over(Window.partitionBy("market"))
    latest_files_df = materialize_lookup(
        inputs.accepted.withColumn("is_newest", is_latest).filter("is_newest")
    )
    key_cols = ["market", "feed", "row_no"]
    merged_df = feeds.merge_feeds(inputs.rows_of(latest_files_df)).select(
        *key_cols, "drop_id", "keywords", "search_volume", "volume_header"
    )
    staging_table = outputs.table("staged_feeds", merged_df, key_cols, ["market"])
    staging_table.replace_partitions(
        merged_df, also_empty=latest_files_df.select("market").distinct().collect()
    )
    return staging_table.read()
