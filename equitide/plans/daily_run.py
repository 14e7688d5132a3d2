"""End-to-end warehouse pipeline, from all feeds' uploads to the fact and analyst tables.

Each stage is a single transaction that processes the feeds concurrently. Stages share their ledgers
and backlogs with the single-feed jobs, so those jobs can run before, between or after the stages.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.concurrency import map_concurrently, run_concurrently
from equitide.functions.numeric import as_double, zero_if_negligible
from equitide.ingest import feeds, reshaping, staging
from equitide.ingest.gate import PRICE_VALIDATOR, STATEMENT_VALIDATOR
from equitide.operators.keys import broadcast_if_small, union_with_table_name, union_all
from equitide.plans import end_to_end, views
from equitide.plans.stages import run_stages
from equitide.sources.store import Snapshot, Store, Table, Transaction
from equitide.sources.tables import InputTables
from equitide.sources.uploads import raw_prefix, read_uploads
from equitide.warehouse import date_dimension, dimensions, facts, integration
from equitide.warehouse.adjustments import update_adjustments
from equitide.warehouse.increments import sources_changed
from equitide.warehouse.macro_fact import MACRO_FACT, merge_releases
from equitide.warehouse.membership import update_membership

FILE_REGISTRY = Table("control.file_register")
GATES = {
    validator.feed.name: validator
    for validator in (PRICE_VALIDATOR, STATEMENT_VALIDATOR)
}
# Maps each feed to its loader and the staging table whose ledger tracks its files.
LOADS = {
    feeds.PRICES.name: (staging.load_checked_prices, staging.CHECKED_PRICES),
    feeds.FINANCIALS.name: (
        staging.load_checked_financials,
        staging.CHECKED_FINANCIALS,
    ),
    feeds.FINANCIALS_LONG.name: (
        reshaping.load_long_statements,
        reshaping.STAGED_METRICS,
    ),
    feeds.FLOWS.name: (staging.load_flows, staging.STAGED_FLOWS),
    feeds.CORPORATE_ACTIONS.name: (
        staging.load_corporate_actions,
        staging.STAGED_ACTIONS,
    ),
    feeds.INDEX_CONSTITUENTS.name: (
        staging.load_index_constituents,
        staging.STAGED_CONSTITUENTS,
    ),
    feeds.MACRO_CSV.name: (reshaping.load_macro_releases, reshaping.STAGED_RELEASES),
    feeds.QUOTES.name: (reshaping.follow_quotes, reshaping.STAGED_QUOTES),
    feeds.CATEGORY_FLOWS.name: (
        reshaping.follow_market_flows,
        reshaping.STAGED_MARKET_FLOWS,
    ),
}


def run_warehouse(
    store: Store,
    inputs: InputTables,
    landing_path: str,
    as_of: date,
    selected_stages: Collection[str] = (),
) -> None:
    """Ingest new data from ``inputs`` and ``landing_path`` and publish the resulting changes."""
    spark = store.spark
    get_uploads = cache(
        lambda feed: read_uploads(spark, landing_path, raw_prefix(feed))
    )

    def validate_uploads(txn: Transaction) -> None:
        map_concurrently(
            spark, lambda feed: GATES[feed].check(txn, get_uploads(feed), as_of), GATES
        )

    def load_feed(txn: Transaction, feed: str) -> None:
        files_df = (
            GATES[feed].accepted(txn, get_uploads(feed))
            if feed in GATES
            else get_uploads(feed)
        )
        LOADS[feed][0](txn, files_df)

    def stage_feeds(txn: Transaction) -> None:
        map_concurrently(spark, partial(load_feed, txn), LOADS)
        _register_files(txn, read_uploads(spark, landing_path))

    def merge_into_vault(txn: Transaction) -> None:
        merges = [partial(feed.merge, txn, inputs, as_of) for feed in integration.FEEDS]
        run_concurrently(spark, *merges)

    def publish_facts(txn: Transaction) -> None:
        run_concurrently(
            spark,
            lambda: end_to_end.publish_price_changes(txn),
            lambda: end_to_end.publish_statement_changes(txn),
            lambda: end_to_end.publish_flow_changes(txn),
            lambda: merge_releases(txn, inputs["macro_indicators"]),
        )

    stages = {
        "gate": validate_uploads,
        "stage": stage_feeds,
        "vault": merge_into_vault,
        "adjust": update_adjustments,
        "dimensions": lambda txn: _update_dimensions(txn, inputs),
        "publish": publish_facts,
        "views": lambda txn: views.follow_facts(txn, as_of),
    }
    run_stages(store, "warehouse", stages, selected_stages)


def control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count, uploaded row count and control sum per published table and month."""

    def read_with_upload_flag(fact: Table, feed: integration.Feed) -> DataFrame:
        keys = list(feed.vault.keys)
        uploaded_df = (
            feed.vault.current(snapshot)
            .filter("from_upload")
            .select(*keys, "from_upload")
        )
        return snapshot.read(fact).join(
            broadcast_if_small(uploaded_df, uploaded_df.count()), keys, "left"
        )

    def aggregate_by_month(
        df: DataFrame, date_col: str, sum_col: str | None = None
    ) -> DataFrame:
        total = (
            zero_if_negligible(as_double(F.sum(sum_col)))
            if sum_col
            else as_double(F.lit(None))
        )
        return df.groupBy(F.trunc(date_col, "month").alias("month_start")).agg(
            F.count("*").alias("row_count"),
            F.count_if("from_upload").alias("upload_rows"),
            total.alias("value_sum"),
        )

    prices_df = read_with_upload_flag(facts.PRICE_FACT, integration.PRICES)
    filings_df = read_with_upload_flag(facts.STATEMENT_FACT, integration.STATEMENTS)
    flows_df = read_with_upload_flag(facts.FLOW_FACT, integration.FLOWS)
    constituents_df = snapshot.read(dimensions.DIM_INDEX_CONSTITUENTS)
    return union_with_table_name(
        {
            "prices": aggregate_by_month(prices_df, "price_date", "close_price"),
            "financials": aggregate_by_month(
                filings_df, "reporting_period_end", "revenue"
            ),
            "flows": aggregate_by_month(flows_df, "flow_date", "net_fii_flow"),
            "macro": aggregate_by_month(
                snapshot.read(MACRO_FACT), "indicator_date", "indicator_value"
            ),
            "constituents": aggregate_by_month(constituents_df, "effective_date"),
        }
    )


def _register_files(txn: Transaction, uploads_df: DataFrame) -> None:
    """Register each new file as processed, failed, quarantined or ignored (no matching feed)."""
    status_dfs = [
        txn.read(staging.get_ledger_table(table)).select(
            "file_path", "status", "reasons"
        )
        for _, table in LOADS.values()
    ]
    status_dfs += [
        txn.read(validator.verdict_table, {"false"}).selectExpr(
            "file_path", "'QUARANTINED' AS status", "errors AS reasons"
        )
        for validator in GATES.values()
    ]
    matches_feed = F.col("file_path").rlike(f"^({'|'.join(map(raw_prefix, LOADS))})")
    unmatched_df = uploads_df.filter(~matches_feed).select("file_path").distinct()
    status_dfs.append(
        unmatched_df.selectExpr(
            "*", "'IGNORED' AS status", "array('NO_FEED') AS reasons"
        )
    )
    files_df = union_all(status_dfs)
    if txn.has(FILE_REGISTRY):
        files_df = files_df.join(txn.read(FILE_REGISTRY), "file_path", "left_anti")
    txn.append(FILE_REGISTRY, txn.stamped(files_df))


def _update_dimensions(txn: Transaction, inputs: InputTables) -> None:
    def update_dates() -> None:
        price_table = integration.PRICES.vault.table
        if sources_changed(txn, date_dimension.DIM_DATE, price_table):
            date_dimension.build_date_dimension(txn, txn.read(price_table))

    def update_securities() -> None:
        end_to_end.follow_master(txn, inputs)
        run_concurrently(
            txn.spark,
            update_sectors,
            lambda: update_membership(txn, inputs["index_constituents"]),
        )

    def update_sectors() -> None:
        if sources_changed(txn, dimensions.DIM_SECTOR, dimensions.DIM_SECURITY):
            dimensions.build_sector_dimension(txn, inputs["security_master"])

    run_concurrently(txn.spark, update_dates, update_securities)
