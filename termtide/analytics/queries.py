"""Entry points that run the demand reports on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from termtide.analytics import demand, lineage, rivals, series, sketches, trends
from termtide.plans.inputs import Inputs, read_history
from termtide.sinks.outputs import Outputs


def share_of_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each bank's monthly share of search demand and its rank within a country and segment."""
    return demand.share_of_search(read_history(spark, input_dir))


def rival_keyword_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top ten keywords that competitors track and a bank does not, per bank, country and segment."""
    return rivals.find_keyword_gaps(
        Inputs.read(spark, input_dir).entries, read_history(spark, input_dir)
    )


def banks_searched_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find which banks users compare, based on the demand for keywords that mention both."""
    return rivals.compute_brand_cooccurrence(read_history(spark, input_dir))


def volume_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up demand by year, country, segment and grouping without double-counting keywords in subtotals."""
    return demand.rollup(read_history(spark, input_dir))


def like_for_like_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each country's year-over-year change into like-for-like growth and changes in tracked keywords."""
    return demand.compute_like_for_like_growth(read_history(spark, input_dir))


def cross_market_topics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate demand per topic across countries and languages, matching keywords by English translation."""
    return demand.cross_market_topics(read_history(spark, input_dir))


def keyword_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly and yearly growth, moving averages and the year-to-date total per keyword and country."""
    return trends.keyword_trends(read_history(spark, input_dir))


def volume_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect months in which a keyword's volume is far above its baseline, e.g. after a campaign or vendor error."""
    return trends.detect_spikes(read_history(spark, input_dir))


def top_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten most searched keywords per country and month, with their rank in the previous month."""
    return trends.top_keywords(read_history(spark, input_dir))


def top_movers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the keywords with the ten largest volume increases and decreases per country and month."""
    return trends.top_movers(read_history(spark, input_dir))


def pivot_history_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot the history to wide format for analysts: one row per series and year with twelve month columns."""
    return series.pivot_by_month(read_history(spark, input_dir))


def fill_missing_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return gap-free monthly series for charting, interpolating missing months and null volumes."""
    return series.interpolate_volumes(read_history(spark, input_dir))


def seasonality_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a seasonal index per country, keyword grouping and calendar month, for timing campaigns."""
    return series.compute_seasonality(read_history(spark, input_dir))


def keyword_grouping_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each tracked keyword's grouping history as SCD Type 2 versions with validity ranges."""
    return lineage.build_grouping_versions(read_history(spark, input_dir))


def keyword_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster catalog keywords into families linked by translations across languages and markets."""
    return lineage.keyword_families(Inputs.read(spark, input_dir).entries)


def resolve_bank_renames(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map every bank name in the history to its current name, resolving renames transitively."""
    return lineage.bank_renames(read_history(spark, input_dir))


def approx_distinct_keywords(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct keyword counts per country and month, per country and overall from persisted HLL sketches.

    Later runs append their sketches. Reprocessing a month is safe because the sketch union is idempotent.
    """
    monthly_sketches_df = sketches.build_keyword_sketches(
        read_history(spark, input_dir)
    )
    sketch_table = Outputs(spark, output_dir).table(
        "keyword_sketches", monthly_sketches_df, monthly_sketches_df.columns
    )
    sketch_table.insert_missing(monthly_sketches_df)
    return sketches.estimate_distinct_keywords(sketch_table.read())


def approx_volume_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate search volume quantiles per country and year, to separate head from long-tail keywords."""
    return sketches.estimate_volume_quantiles(read_history(spark, input_dir))


def approx_frequent_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most frequent words in each market's delivered keywords without counting every rare word."""
    return sketches.find_frequent_words(Inputs.read(spark, input_dir).feed_rows)
