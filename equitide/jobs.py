"""The jobs that a scheduler runs against a lasting store, by name.

Each is a function of one ``Call``. Any of them can be run again after a failure or by mistake.
Whatever is published comes from the vaults, so jobs that share a store cannot undo each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equitide.functions.calendar import start_of_day
from equitide.governance import masking, registry, result_cache
from equitide.ingest import entry_points, feeds
from equitide.language.answers import answer_requests
from equitide.language.intent_model import classify_requests
from equitide.market import Market
from equitide.market.records import filter_valid_prices
from equitide.plans import daily_run, end_to_end, metered_load, views
from equitide.quality import engine, review, suites
from equitide.sources.literals import utc_now
from equitide.sources.store import Store, Transaction
from equitide.sources.uploads import raw_prefix, read_uploads, stream_uploads
from equitide.streaming import alarms, files, market
from equitide.streaming.runner import start, stream_table
from equitide.warehouse import (
    adjustments,
    date_dimension,
    dimensions,
    facts,
    integration,
    membership,
    reloads,
    upkeep,
    vault,
)
from equitide.warehouse.increments import take_new_rows
from equitide.warehouse.stored_market import StoredMarket


class MissingArgument(ValueError):
    """A job was called without a location that it needs."""


@dataclass(frozen=True)
class Call:
    """What a job is told: where to read and write, and which dates to go by."""

    job_name: str
    store: Store
    data: str | None = None
    landing: str | None = None
    as_of: date | None = None
    start: date | None = None
    end: date | None = None
    stages: Sequence[str] = ()
    every: str | None = None
    files_per_batch: int | None = None
    closed: Sequence[date] = ()
    opened: Sequence[date] = ()

    @property
    def today(self) -> date:
        return self.as_of or utc_now().date()

    @cached_property
    def inputs(self) -> Market:
        return Market(self.store.spark, self.location("data"))

    def loaded(self, table: str) -> DataFrame:
        """An input table's deliveries that were loaded from ``start`` through ``end``."""
        rows = self.inputs[table]
        loaded_at = F.col("load_timestamp")
        if self.start:
            rows = rows.filter(loaded_at >= start_of_day(self.start))
        return (
            rows.filter(loaded_at < start_of_day(self.end + timedelta(1)))
            if self.end
            else rows
        )

    def ingest(self, entry_point: entry_points.Ingest) -> None:
        landing = self.location("landing")
        target = self.store.root.location
        entry_point.run(self.store.spark, self.job_name, landing, target, self.today)

    def uploads(self, feed: str) -> DataFrame:
        return read_uploads(
            self.store.spark, self.location("landing"), raw_prefix(feed)
        )

    def arriving_uploads(self) -> DataFrame:
        landing = self.location("landing")
        return stream_uploads(self.store.spark, landing, "raw/", self.files_per_batch)

    def arriving(self, table: str) -> DataFrame:
        folder = self.inputs.location(table)
        return stream_table(self.store.spark, table, folder, self.files_per_batch)

    def location(self, name: str) -> str:
        if not getattr(self, name):
            raise MissingArgument(f"{self.job_name} needs the {name} location")
        return getattr(self, name)


Job = Callable[[Call], StreamingQuery | None]
JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """List a job that opens its own transactions."""
    JOBS[function.__name__] = function
    return function


def logged_job(function: Callable[[Transaction, Call], object]) -> Job:
    """List a job that is one logged transaction."""

    def run_logged(call: Call) -> None:
        with call.store.job(call.job_name) as run:
            function(run, call)

    run_logged.__name__, run_logged.__doc__ = function.__name__, function.__doc__
    return job(run_logged)


@job
def check_price_files(call: Call) -> None:
    """Check new price uploads and quarantine the invalid ones."""
    call.ingest(entry_points.CHECK_PRICES)


@job
def check_statement_files(call: Call) -> None:
    """Check new statement uploads and quarantine the invalid ones."""
    call.ingest(entry_points.CHECK_STATEMENTS)


@logged_job
def stage_checked_files(run: Transaction, call: Call) -> None:
    """Stage, for the vaults, the price and statement files that passed their check."""
    for gate, load in files.GATED_LOADS.items():
        if run.has(gate.verdict_table):
            load(run, gate.accepted(run, call.uploads(gate.feed.name)))


@job
def stage_prices(call: Call) -> None:
    """Stage uploaded prices past the high-water mark, without the gate and not for publishing."""
    call.ingest(entry_points.PRICES)


@job
def stage_statements(call: Call) -> None:
    """Stage new statement uploads, without the gate and not for publishing."""
    call.ingest(entry_points.STATEMENTS)


@job
def stage_long_statements(call: Call) -> None:
    """Stage statements that were uploaded with one metric per row."""
    call.ingest(entry_points.LONG_STATEMENTS)


@job
def stage_flows(call: Call) -> None:
    """Stage new uploads of institutional flows."""
    call.ingest(entry_points.FLOWS)


@job
def stage_corporate_actions(call: Call) -> None:
    """Stage new uploads of corporate actions."""
    call.ingest(entry_points.CORPORATE_ACTIONS)


@job
def stage_index_constituents(call: Call) -> None:
    """Stage new uploads of index membership."""
    call.ingest(entry_points.INDEX_CONSTITUENTS)


@job
def stage_quotes(call: Call) -> None:
    """Stage exchange payloads and export them as price files."""
    call.ingest(entry_points.QUOTES)


@job
def stage_market_flows(call: Call) -> None:
    """Stage market-wide flow reports."""
    call.ingest(entry_points.MARKET_FLOWS)


@job
def stage_macro(call: Call) -> None:
    """Replace the macro staging table from all macro uploads."""
    call.ingest(entry_points.MACRO)


@logged_job
def check_quality(run: Transaction, call: Call) -> None:
    """Run the rule suites on prices, statements and flows, file by file."""
    inputs = call.inputs
    rules = {
        "daily_prices": suites.price_rules(inputs["corporate_actions"]),
        "quarterly_financials": suites.statement_rules(call.today),
        "institutional_flows": suites.flow_rules(inputs["security_master"]),
    }
    for source, suite in rules.items():
        engine.check(run, source, call.loaded(source), suite, ["source_file"])


@logged_job
def review_quarantine(run: Transaction, call: Call) -> None:
    """Register faulty price rows, and mark those that a later delivery has corrected."""
    review.update_quarantine_registry(run, call.loaded("daily_prices"), call.today)


@logged_job
def merge_vaults(run: Transaction, call: Call) -> None:
    """Merge what was newly loaded or staged into the vault of each feed."""
    for feed in integration.FEEDS:
        feed.merge(run, call.inputs, call.today)
    statements = take_new_rows(
        run, vault.METRIC_VAULT.name, call.inputs["quarterly_financials"]
    )
    if statements is not None:
        vault.close_out_metrics(run, statements)


@logged_job
def reload_price_dates(run: Transaction, call: Call) -> None:
    """Rebuild the dates of the latest-price table that recent deliveries touch."""
    reloads.reload_dates(run, call.inputs["daily_prices"], call.loaded("daily_prices"))


@logged_job
def insert_new_prices(run: Transaction, call: Call) -> None:
    """Append the prices whose security and date the insert-only table does not hold yet."""
    reloads.insert_new(run, filter_valid_prices(call.loaded("daily_prices")))


@logged_job
def build_dimensions(run: Transaction, call: Call) -> None:
    """Rebuild the date, security, sector and index membership dimensions."""
    stored = StoredMarket(run, call.inputs.data_dir)
    date_dimension.build_date_dimension(run, stored["daily_prices"])
    dimensions.build_security_dimension(run, stored["security_master"])
    dimensions.build_sector_dimension(run, stored["security_master"])
    spells = membership.with_uploads(run, call.inputs["index_constituents"])
    dimensions.build_index_dimension(run, spells)


@logged_job
def update_calendar(run: Transaction, call: Call) -> None:
    """Close and open the given days in the date dimension. The job's name names the list."""
    date_dimension.apply_calendar_list(run, call.closed, call.opened, call.job_name)


@logged_job
def apply_security_changes(run: Transaction, call: Call) -> None:
    """Merge the newest master rows into the stored security dimension."""
    dimensions.apply_security_changes(run, call.inputs.snapshots)


@logged_job
def trace_security_history(run: Transaction, call: Call) -> None:
    """Rebuild the security hub, its satellite and the log of changes between snapshots."""
    dimensions.build_hub_and_satellite(run, call.inputs["security_master"])
    dimensions.build_change_log(run, call.inputs["security_master"])


def _run_adjustments(run: Transaction, call: Call, rebuild: bool = False) -> None:
    integration.PRICES.merge(run, call.inputs)
    integration.ACTIONS.merge(run, call.inputs)
    adjustments.update_adjustments(run, rebuild)


@logged_job
def refresh_adjustments(run: Transaction, call: Call) -> None:
    """Recompute the adjusted bars of all securities."""
    _run_adjustments(run, call, rebuild=True)


@logged_job
def readjust_prices(run: Transaction, call: Call) -> None:
    """Update the stored adjusted bars of just the securities with new prices or actions."""
    _run_adjustments(run, call)


@logged_job
def load_price_fact(run: Transaction, call: Call) -> None:
    """Replace a date range of the price fact. Needs the dimensions."""
    _run_adjustments(run, call)
    facts.load_stored_prices(run, call.start, call.end)


@logged_job
def load_statement_fact(run: Transaction, call: Call) -> None:
    """Replace a range of periods of the statement fact. Needs the dimensions."""
    integration.STATEMENTS.merge(run, call.inputs, call.today)
    facts.load_statement_fact(
        run, integration.STATEMENTS.vault.current(run), call.start, call.end
    )


@logged_job
def load_flow_fact(run: Transaction, call: Call) -> None:
    """Replace a date range of the flow fact. Needs the dimensions."""
    integration.FLOWS.merge(run, call.inputs)
    facts.load_flow_fact(
        run, integration.FLOWS.vault.current(run), call.start, call.end
    )


@job
def publish_prices(call: Call) -> None:
    """Take price uploads all the way to the price fact and returns."""
    uploads = call.uploads(feeds.PRICES.name)
    end_to_end.publish_prices(call.store, call.inputs, uploads, call.today, call.stages)


@job
def publish_statements(call: Call) -> None:
    """Take statement uploads all the way to the statement fact and ratios."""
    uploads = call.uploads(feeds.FINANCIALS.name)
    end_to_end.publish_statements(
        call.store, call.inputs, uploads, call.today, call.stages
    )


@job
def publish_loaded_prices(call: Call) -> None:
    """Update the price fact and returns for the prices and actions loaded through the end date."""
    loaded_before = call.end and call.end + timedelta(1)
    end_to_end.publish_loaded_prices(
        call.store, call.inputs, loaded_before, call.stages
    )


@job
def publish_actions(call: Call) -> None:
    """Take uploads of corporate actions all the way to readjusted prices and returns."""
    uploads = call.uploads(feeds.CORPORATE_ACTIONS.name)
    end_to_end.publish_actions(call.store, call.inputs, uploads, call.stages)


@job
def publish_flows(call: Call) -> None:
    """Take uploads of institutional flows all the way to the flow fact."""
    end_to_end.publish_flows(
        call.store, call.inputs, call.uploads(feeds.FLOWS.name), call.stages
    )


@job
def publish_constituents(call: Call) -> None:
    """Take uploaded index entries and exits all the way to the membership dimension."""
    uploads = call.uploads(feeds.INDEX_CONSTITUENTS.name)
    end_to_end.publish_constituents(call.store, call.inputs, uploads, call.stages)


@job
def publish_macro(call: Call) -> None:
    """Take macro releases and uploads all the way to the macro fact, keeping every revision."""
    uploads = call.uploads(feeds.MACRO_CSV.name)
    end_to_end.publish_macro(call.store, call.inputs, uploads, call.stages)


@job
def run_warehouse(call: Call) -> None:
    """Take the uploads of all feeds to the dimensions, the facts and the analyst tables."""
    landing = call.location("landing")
    daily_run.run_warehouse(call.store, call.inputs, landing, call.today, call.stages)


@job
def refresh_views(call: Call) -> None:
    """Rebuild the five precomputed analyst tables."""
    stored = StoredMarket(call.store.snapshot(), call.inputs.data_dir)
    views.refresh_views(call.store, stored, call.today)


@job
def load_prices_metered(call: Call) -> None:
    """Load prices while recording the counts and speed of each stage."""
    deliveries = call.inputs["daily_prices"]
    master = call.inputs["security_master"]
    metered_load.load_prices_with_metrics(call.store, deliveries, master)


@logged_job
def cluster_prices(run: Transaction, call: Call) -> None:
    """Rewrite the price history in date and security order."""
    run.replace(upkeep.CLUSTERED_PRICES, call.inputs["daily_prices"])


@logged_job
def compact_tables(run: Transaction, _: Call) -> None:
    """Merge the small files that many appends have left in any table."""
    for table in run.tables():
        upkeep.compact(run, table)


@logged_job
def apply_retention(run: Transaction, call: Call) -> None:
    """Archive the rows of stored tables that their zone's retention period has expired."""
    for table, dated_by, period in upkeep.STORED_RETENTION:
        if run.has(table):
            upkeep.expire(run, table, dated_by, period, call.today)


@logged_job
def refresh_catalog(run: Transaction, call: Call) -> None:
    """Count the registered tables' sources afresh."""
    registry.refresh_row_counts(run, call.inputs)


@logged_job
def export_masked_log(run: Transaction, call: Call) -> None:
    """Write the shareable copy of the query log."""
    run.replace(
        masking.MASKED_LOG, masking.mask_query_log(call.inputs["query_audit_log"])
    )


@logged_job
def replay_result_cache(run: Transaction, call: Call) -> None:
    """Work out which logged queries a result cache would have answered, and the hit rate."""
    result_cache.simulate_cache(run, call.inputs["query_audit_log"])


@logged_job
def classify_logged_requests(run: Transaction, call: Call) -> None:
    """Classify the requests from the start date on, by default the last week's, and score that."""
    classify_requests(
        run, call.inputs["query_audit_log"], call.start or call.today - timedelta(6)
    )


@logged_job
def answer_logged_requests(run: Transaction, call: Call) -> None:
    """Answer and explain all plain-language requests in the query log."""
    answer_requests(run, call.inputs["query_audit_log"], call.inputs)


@job
def stream_file_gate(call: Call) -> StreamingQuery:
    """Send arriving price and statement files to staging or quarantine."""
    return files.gate_stream(
        call.arriving_uploads(), call.store, call.as_of, call.every
    )


@job
def stream_new_price_files(call: Call) -> StreamingQuery:
    """Stage, unchecked, the price files not seen before."""
    return files.bookmark_stream(call.arriving_uploads(), call.store, call.every)


@job
def stream_statements(call: Call) -> StreamingQuery:
    """Merge arriving statement deliveries into the vault."""
    deliveries = call.arriving("quarterly_financials")
    merge = integration.STATEMENTS.merge_batch
    return start(deliveries, call.store, "statements", merge, call.every)


@job
def stream_returns(call: Call) -> StreamingQuery:
    """Keep closes and returns right as price deliveries arrive."""
    return market.returns_stream(call.arriving("daily_prices"), call.store, call.every)


@job
def stream_resource_alarms(call: Call) -> StreamingQuery:
    """Evaluate alarms on arriving monitoring points."""
    points = alarms.resource_points(call.arriving("platform_metrics"))
    return alarms.RESOURCE_ALARMS.stream(points, call.store, call.every)


@job
def stream_failure_alarms(call: Call) -> StreamingQuery:
    """Evaluate alarms on the arriving logs of queries and loads."""
    points = alarms.failure_points(
        call.arriving("query_audit_log"), call.arriving("etl_job_metrics")
    )
    return alarms.FAILURE_ALARMS.stream(points, call.store, call.every)
