"""Track each drop's offers (candidate volumes) per account, and which drops were undone. Sheets cannot store this lineage.

The offers for a key form a queue, ordered by load and drop name, starting at the latest load that found the key missing
from the history. The first offer supplied the volume; if its drop is undone, the next is promoted. Each load updates the
ledger, so an undo needs neither the drops' files nor the catalog as of load time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from termtide.functions.cells import parse_volume
from termtide.operators.joins import null_safe_join
from termtide.schema import DIMS, HISTORY_KEY
from termtide.sinks.outputs import Outputs
from termtide.sinks.table import ParquetTable

ACCOUNT_KEY = ["account", *HISTORY_KEY]
ACCOUNT_DROP = ["account", "drop_id"]
# Volumes are stored as strings so that no files need rewriting when the histories switch to fractional volumes.
OFFERS_SCHEMA = (
    f"account string, {', '.join(f'{name} string' for name in DIMS)}, month string, year bigint, "
    "drop_id string, volume string, vacant boolean, load int"
)
UNDONE_DROPS_SCHEMA = "account string, drop_id string, settled boolean"


def collect_distinct_offers() -> Column:
    """Aggregate a key's distinct offers in priority order for ``merge_offers``. Drop and market counts bound the size."""
    offer = struct(
        "drop_id", "market_rank", col("search_volume").cast("string").alias("volume")
    )
    return sort_array(collect_set(when(isnotnull("drop_id"), offer)))


class OfferLedger:
    """Two append-only tables, of offers and undone drops, stored next to the editions."""

    def __init__(self, outputs: Outputs):
        offers_schema = StructType.fromDDL(OFFERS_SCHEMA)
        undone_schema = StructType.fromDDL(UNDONE_DROPS_SCHEMA)
        key = [*ACCOUNT_KEY, "drop_id", "load"]
        self._offers = ParquetTable(
            outputs.spark, outputs.path("account_offers"), offers_schema, key, ["load"]
        )
        self._undone = ParquetTable(
            outputs.spark,
            outputs.path("undone_drops"),
            undone_schema,
            undone_schema.names,
        )

    def record(self, merged: DataFrame) -> None:
        """Record each drop's top-priority offer per key, from the ``offered`` column built by ``collect_distinct_offers``.

        Call this before the edition is published. If publishing fails, the next load finds the same keys missing and
        restarts their queues.
        """

        def is_first_in_drop(offer: Column, index: Column) -> Column:
            return ~offer["drop_id"].eqNullSafe(get("offered", index - 1)["drop_id"])

        offers_by_key = merged.select(
            *ACCOUNT_KEY, isnotnull("drop_id").alias("vacant"), "offered"
        )
        offers = offers_by_key.select(
            *ACCOUNT_KEY, "vacant", inline(F.filter("offered", is_first_in_drop))
        )
        new_offers = offers.filter("vacant")
        if self._offers.folder.exists():
            existing_key_offers = offers.filter("NOT vacant")
            new_offers = new_offers.union(
                null_safe_join(
                    existing_key_offers,
                    self._offers.read(),
                    [*ACCOUNT_KEY, "drop_id"],
                    "left_anti",
                )
            )
        self._add_load(new_offers)

    def drops(self) -> DataFrame:
        """Return the ``account`` and ``drop_id`` of every drop with a recorded offer."""
        return self._offers.read().select(*ACCOUNT_DROP).dropna().distinct()

    def without_undone(self, offers: DataFrame) -> DataFrame:
        """Filter out offers from undone drops."""
        return (
            offers.join(self._undone.read(), ACCOUNT_DROP, "left_anti")
            if self._undone.folder.exists()
            else offers
        )

    def begin_undo(self, drops: DataFrame) -> None:
        """Exclude these drops from future loads. They stay ``unsettled`` until their volumes are removed from the editions."""
        self._undone.insert_missing(
            drops.select(*ACCOUNT_DROP, lit(False).alias("settled")).distinct()
        )

    def unsettled(self) -> DataFrame:
        return self._undos().filter("NOT settled").select(*ACCOUNT_DROP)

    def successions(self, volume_type: str) -> DataFrame:
        """Return keys whose ``supplier`` has a pending undo, with any ``successor``. Both hold a ``drop_id`` and ``volume``."""
        offers = self._offers.read().join(self.unsettled(), "account", "left_semi")
        offer_struct = struct(
            "load",
            "drop_id",
            "settled",
            parse_volume(col("volume"), volume_type).alias("volume"),
        )
        offers_by_key = offers.join(self._undos(), ACCOUNT_DROP, "left").groupBy(
            xxhash64(*ACCOUNT_KEY), *ACCOUNT_KEY
        )
        offers_by_key = offers_by_key.agg(
            sort_array(collect_set(offer_struct)).alias("offers"),
            F.max(when(col("vacant"), col("load"))).alias("since"),
        )
        queue = F.filter(
            "offers",
            lambda offer: (offer["load"] >= col("since"))
            & ~offer["settled"].eqNullSafe(True),
        )
        active_offers = F.filter(queue, lambda offer: offer["settled"].isNull())
        top_offers = offers_by_key.select(
            *ACCOUNT_KEY,
            get(queue, 0).alias("supplier"),
            get(active_offers, 0).alias("successor"),
        )
        return top_offers.filter("NOT supplier.settled")

    def settle(self, drops: DataFrame, ended: DataFrame) -> None:
        """Complete the undo of these drops. The ``ended`` keys get a tombstone so that later undos skip them."""
        null_string = lit(None).cast("string")
        tombstone_columns = {
            "drop_id": null_string,
            "volume": null_string,
            "vacant": lit(True),
        }
        self._add_load(ended.select(*ACCOUNT_KEY).withColumns(tombstone_columns))
        self._undone.append(drops.select(*ACCOUNT_DROP, lit(True).alias("settled")))

    def _undos(self) -> DataFrame:
        return (
            self._undone.read()
            .groupBy(*ACCOUNT_DROP)
            .agg(F.max("settled").alias("settled"))
        )

    def _add_load(self, offers: DataFrame) -> None:
        load_ids = [
            int(name.partition("=")[2])
            for name in self._offers.folder.subfolders()
            if name.startswith("load=")
        ]
        self._offers.append(
            offers.withColumn("load", lit(max(load_ids, default=0) + 1)),
            rebalance=False,
        )
