"""Entry points that fit and apply each model on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from termtide.models import calibration, forecast, grouping, seasons, themes
from termtide.plans.inputs import Inputs, read_history


def calibrate_secondary_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calibrate secondary volumes against primary volumes per market, since the history mixes both."""
    return calibration.calibrate(Inputs.read(spark, input_dir).feed_rows)


def forecast_keyword_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast each keyword's next month from trend and seasonality, with a backtest on its last observed month."""
    return forecast.forecast(read_history(spark, input_dir))


def cluster_seasonal_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster keywords into six groups with similar seasonality, so that each can share a campaign calendar."""
    return seasons.cluster_profiles(
        seasons.seasonal_profiles(read_history(spark, input_dir))
    )


def suggest_keyword_grouping(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest a grouping for every keyword, learned from the manual groupings of all other keywords."""
    inputs = Inputs.read(spark, input_dir)
    return grouping.suggest_groupings(inputs.entries, inputs.feed_rows)


def discover_keyword_themes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find named themes in tracked and untracked keywords across languages, as candidates for new groupings."""
    inputs = Inputs.read(spark, input_dir)
    return themes.discover_themes(inputs.entries, inputs.vocabulary)
