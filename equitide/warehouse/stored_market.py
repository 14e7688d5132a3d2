"""A ``Market`` backed by warehouse tables, including uploaded data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.ingest.reshaping import STAGED_MACRO
from equitide.market import Market
from equitide.market.adjustment import adjusted_columns
from equitide.sources.store import Snapshot
from equitide.warehouse import integration, membership
from equitide.warehouse.adjustments import PRICE_ADJUSTMENTS
from equitide.warehouse.macro_fact import MACRO_FACT

VAULTS = {feed.source: feed.vault for feed in integration.FEEDS}


class StoredMarket(Market):
    """Drop-in ``Market`` that reads from the store, falling back to the data directory.

    Research queries start from bars that are already deduplicated and adjusted. Bar reads are
    pruned to the monthly partitions between ``since`` and ``through``, inclusive.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        data_dir: str,
        through: date | None = None,
        since: date | None = None,
    ):
        super().__init__(snapshot.spark, data_dir, through)
        self._tables, self._bars = snapshot, None
        if snapshot.has(PRICE_ADJUSTMENTS):
            self._bars = snapshot.read_between(PRICE_ADJUSTMENTS, since, through)

    def __getitem__(self, name: str) -> DataFrame:
        source_df = super().__getitem__(name)
        snapshot = self._tables
        if name in VAULTS and snapshot.has(VAULTS[name].table):
            # Within a key, version numbers give the same ordering as load sequence numbers.
            sequence_cols = dict.fromkeys(
                ("row_id", "action_id"), F.col("version_number").cast("long")
            )
            return (
                VAULTS[name]
                .versions(snapshot)
                .withColumns(sequence_cols)
                .select(*source_df.columns)
            )
        if name == "index_constituents":
            return membership.with_uploads(snapshot, source_df).select(
                *source_df.columns
            )
        if name == "macro_indicators" and snapshot.has(MACRO_FACT):
            return snapshot.read(MACRO_FACT).select(*source_df.columns)
        if name == "macro_indicators" and snapshot.has(STAGED_MACRO):
            # Treat an uploaded value as published on the date it was received.
            received_date = F.col("received_at").cast("date")
            uploaded_df = snapshot.read(STAGED_MACRO).withColumn(
                "publication_date", received_date
            )
            return _union_uploaded(source_df, uploaded_df)
        return source_df

    @property
    def adjusted(self) -> DataFrame:
        return super().adjusted if self._bars is None else self._bars

    @property
    def prices(self) -> DataFrame:
        if self._bars is None:
            return super().prices
        return self._bars.drop("cumulative_factor", *adjusted_columns())


def _union_uploaded(source_df: DataFrame, uploaded_df: DataFrame) -> DataFrame:
    return source_df.unionByName(uploaded_df, allowMissingColumns=True).select(
        *source_df.columns
    )
