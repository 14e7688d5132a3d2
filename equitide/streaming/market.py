"""Streaming jobs for statements and prices that handle late, corrected and out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equitide.market.records import get_latest_prices
from equitide.research.returns import HORIZONS, price_history, with_returns
from equitide.scratch import checkpoint
from equitide.sources.store import Store, Table, Transaction
from equitide.sources.tables import PRICE_KEY
from equitide.streaming.runner import start
from equitide.warehouse.increments import changes_of
from equitide.warehouse.vault import STATEMENT_VAULT

LIVE_RETURNS = Table("presentation.live_returns", "price_date")
LIVE_HORIZONS = ("return_1d_pct", "return_3y_pct")


def statement_vault_stream(
    stream_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Merge streamed statements into the vault, tolerating duplicate and out-of-order records."""
    return start(stream_df, store, "statement_vault", STATEMENT_VAULT.merge, every)


def returns_stream(
    stream_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update unadjusted closes and returns, matching the result of a full load."""
    return start(stream_df, store, "live_returns", update_returns, every)


def update_returns(run: Transaction, batch: DataFrame) -> None:
    """Merge a micro-batch of prices into the stored closes and returns.

    A late-arriving date shifts the lookback rows of later returns, so each security is recomputed
    from its earliest date in the batch. Only the months that changed for it are rewritten.
    """
    closes = get_latest_prices(batch).select(*PRICE_KEY, "row_id", "close_price")
    if not run.has(LIVE_RETURNS):
        run.replace(
            LIVE_RETURNS,
            with_returns(closes, LIVE_HORIZONS, "close_price"),
            regroup=False,
        )
        return
    if not (changes := changes_of(closes, "price_date")):
        return

    stored = changes.with_lead_in(
        run, LIVE_RETURNS, max(map(HORIZONS.get, LIVE_HORIZONS))
    )
    candidates = stored.select(
        *closes.columns, F.lit(True).alias("_stored")
    ).unionByName(closes, allowMissingColumns=True)
    # A replayed row sorts before its stored duplicate, so the stored row is kept unchanged.
    window = price_history().orderBy("price_date", "row_id", F.isnotnull("_stored"))
    is_superseded = F.lead("price_date").over(window).eqNullSafe(F.col("price_date"))
    deduped = candidates.withColumn("_superseded", is_superseded).filter(
        ~F.col("_superseded")
    )
    recomputed = with_returns(deduped, LIVE_HORIZONS, "close_price")
    affected = changes.among(recomputed.drop("_stored", "_superseded"), "price_date")
    changes.write(run, LIVE_RETURNS, checkpoint(affected))
