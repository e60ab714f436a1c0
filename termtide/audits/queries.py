"""Audit jobs that run on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from termtide.audits import catalog, deliveries, feeds, history, keywords
from termtide.operators import drops
from termtide.plans import refresh
from termtide.plans.inputs import Inputs, read_history
from termtide.sinks.outputs import Outputs


def validate_drops(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every delivered file that would prevent its drop from loading, with the reason."""
    get_table = Inputs.read(spark, input_dir).table
    return drops.list_faults(
        drops.inspect_files(get_table("feed_files"), get_table("catalog_sheets"))
    )


def pair_feeds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the delivered feeds and their row counts per drop and market, whether or not a load uses them."""
    get_table = Inputs.read(spark, input_dir).table
    return deliveries.summarize_feed_pairs(
        get_table("feed_files"), get_table("primary_feed"), get_table("secondary_feed")
    )


def match_catalog_markets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each drop against the catalog, reporting delivered, missing and unknown markets."""
    get_table = Inputs.read(spark, input_dir).table
    return deliveries.reconcile_markets(
        get_table("feed_files"), get_table("catalog_sheets"), get_table("catalog_rows")
    )


def catalog_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each delivery's tracked keywords with a volume, by source feed, and those without one."""
    inputs = Inputs.read(spark, input_dir)
    return deliveries.compute_catalog_coverage(
        inputs.entries, inputs.accepted, inputs.winners
    )


def quarantine_bad_volumes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine volume cells that are not valid integers so they can be sent back to the vendor."""
    return refresh.quarantine_malformed_volumes(
        Inputs.read(spark, input_dir), Outputs(spark, output_dir)
    )


def superseded_feed_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """List feed rows superseded by another row for the same keyword, flagging volumes overwritten by a blank."""
    return feeds.find_superseded_rows(Inputs.read(spark, input_dir).feed_rows)


def feed_disagreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the overlap and volume differences between the two feeds of each delivery."""
    inputs = Inputs.read(spark, input_dir)
    return feeds.compare_feeds(inputs.feed_rows, inputs.deliveries)


def volume_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find monthly volumes that the primary vendor revised between deliveries."""
    return feeds.find_volume_revisions(Inputs.read(spark, input_dir).reported_months)


def feed_keyword_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report keywords added to or removed from a market's feeds between deliveries."""
    inputs = Inputs.read(spark, input_dir)
    return feeds.compute_keyword_churn(inputs.winners, inputs.deliveries)


def untracked_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """List feed keywords that the refresh discards because they are not in the catalog, with their search volumes."""
    inputs = Inputs.read(spark, input_dir)
    return keywords.find_untracked_keywords(inputs.winners, inputs.entries)


def near_miss_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find tracked keywords that lack a volume only because the feed uses different whitespace or Unicode forms."""
    return keywords.find_normalization_mismatches(
        Inputs.read(spark, input_dir).vocabulary
    )


def misspelled_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match tracked keywords that no feed reports to untracked feed keywords at edit distance 1."""
    return keywords.find_misspellings(Inputs.read(spark, input_dir).vocabulary)


def similar_tracked_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match untracked feed keywords to highly similar tracked ones to suggest where they belong in the catalog."""
    return keywords.find_similar_keywords(Inputs.read(spark, input_dir).vocabulary)


def catalog_key_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find catalog entries that map to the same history key, so only one of their volumes is retained."""
    return catalog.find_key_collisions(Inputs.read(spark, input_dir).entries)


def catalog_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which history series continue, start, end or lose their labels under the current catalog."""
    return catalog.detect_catalog_drift(
        Inputs.read(spark, input_dir).entries, read_history(spark, input_dir)
    )


def ignored_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """List delivered volumes that differ from the stored ones but are ignored because the history is insert-only."""
    inputs = Inputs.read(spark, input_dir)
    return history.find_rejected_updates(
        read_history(spark, input_dir), inputs.offers, inputs.periods
    )


def history_duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate history keys and the volumes that deduplication will discard."""
    return history.find_duplicate_keys(read_history(spark, input_dir))


def validate_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the history for errors from manual edits, returning one row per history row and violated rule."""
    return history.find_rule_violations(read_history(spark, input_dir))


def history_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ranges of missing months in each series so a backfill can be requested."""
    return history.find_period_gaps(read_history(spark, input_dir))
