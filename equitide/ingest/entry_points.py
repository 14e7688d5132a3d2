"""Scheduler entry points for ingest jobs. Each takes a job name, a landing zone and a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from equitide.ingest import feeds, reshaping, staging
from equitide.ingest.gate import PRICE_VALIDATOR, STATEMENT_VALIDATOR
from equitide.sources.store import Snapshot, Store, Table
from equitide.sources.uploads import raw_prefix, read_uploads


@dataclass(frozen=True)
class Ingest:
    """Loads a feed's uploads into ``table``. If ``dated``, ``load`` also receives the as-of date."""

    feed: str
    load: Callable[..., object]
    table: Table
    dated: bool = False

    def run(
        self,
        spark: SparkSession,
        job_name: str,
        landing_path: str,
        store_path: str,
        as_of: date,
    ) -> Snapshot:
        """Load the feed's files from ``landing_path`` into the store at ``store_path``."""
        uploads = read_uploads(spark, landing_path, raw_prefix(self.feed))
        load_args = (uploads, as_of) if self.dated else (uploads,)
        with Store(spark, store_path).job(job_name) as txn:
            self.load(txn, *load_args)
        return txn


CHECK_PRICES = Ingest(
    feeds.PRICES.name, PRICE_VALIDATOR.check, PRICE_VALIDATOR.verdict_table, dated=True
)
CHECK_STATEMENTS = Ingest(
    feeds.FINANCIALS.name,
    STATEMENT_VALIDATOR.check,
    STATEMENT_VALIDATOR.verdict_table,
    dated=True,
)
PRICES = Ingest(
    feeds.PRICES.name, staging.load_prices, staging.STAGED_PRICES, dated=True
)
STATEMENTS = Ingest(
    feeds.FINANCIALS.name, staging.load_financials, staging.STAGED_FINANCIALS
)
LONG_STATEMENTS = Ingest(
    feeds.FINANCIALS_LONG.name,
    reshaping.load_long_statements,
    reshaping.STAGED_WIDE_FILINGS,
)
FLOWS = Ingest(feeds.FLOWS.name, staging.load_flows, staging.STAGED_FLOWS)
CORPORATE_ACTIONS = Ingest(
    feeds.CORPORATE_ACTIONS.name, staging.load_corporate_actions, staging.STAGED_ACTIONS
)
INDEX_CONSTITUENTS = Ingest(
    feeds.INDEX_CONSTITUENTS.name,
    staging.load_index_constituents,
    staging.STAGED_CONSTITUENTS,
)
QUOTES = Ingest(feeds.QUOTES.name, reshaping.load_quotes, reshaping.STAGED_QUOTES)
MARKET_FLOWS = Ingest(
    feeds.CATEGORY_FLOWS.name,
    reshaping.load_market_flows,
    reshaping.STAGED_MARKET_FLOWS,
)
MACRO = Ingest(feeds.MACRO_CSV.name, reshaping.load_macro, reshaping.STAGED_MACRO)
