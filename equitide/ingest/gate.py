"""Validation of price and statement files before they are loaded.

Errors reject a file; warnings are only counted. All files are validated in one job, and a malformed
file just produces a result row with errors, so it cannot block the others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitide.concurrency import run_concurrently
from equitide.functions.logic import all_of, any_null, matching_labels
from equitide.ingest import feeds
from equitide.quality import conditions
from equitide.quality.outputs import raise_alerts
from equitide.sources.csv_feeds import CsvFeed
from equitide.sources.loose_files import is_reachable, write_files
from equitide.sources.store import Snapshot, Table, Transaction
from equitide.sources.tables import FILING_KEY, PRICE_KEY
from equitide.sources.uploads import UPLOAD_COLUMNS, feed_files

DEAD_LETTERS = Table("quarantine.dead_letters")
QUARANTINED_FILES = "quarantine/files"
COPY_UNSUPPORTED_MESSAGE = (
    f". No copy can be written on this file system; the file is in {DEAD_LETTERS.name}"
)


@dataclass(frozen=True)
class FeedValidator:
    """Validates a feed's files. ``errors`` and ``warnings`` return named row-level conditions."""

    feed: CsvFeed
    required: tuple[str, ...]
    errors: Callable[[date], dict[str, Column]]
    warnings: Callable[[], dict[str, Column]]

    @property
    def verdict_table(self) -> Table:
        """All validation results. The ``valid=true`` partition lists the files to load."""
        return Table(
            f"control.{self.feed.name}_verdicts", split_by="is_valid", part="valid"
        )

    def verdicts(self, files: DataFrame, as_of: date) -> DataFrame:
        """Return each file's record count, error codes, warning counts and ``is_valid`` flag."""
        errors = self.errors(as_of)
        warnings = self.warnings()
        has_required_columns = all_of(
            F.col("in_header")[name] for name in self.required
        )
        should_validate = has_required_columns & F.col("line_number").isNotNull()
        flags = {
            name: should_validate & rule
            for name, rule in {**errors, **warnings}.items()
        }
        flags["MISSING_COLUMNS"] = ~has_required_columns
        codes = matching_labels(
            {code: F.bool_or(code) for code in ["MISSING_COLUMNS", *errors]}
        )
        return (
            self.feed.records(files)
            .withColumns(flags)
            .groupBy("file_path")
            .agg(
                F.count("line_number").alias("record_count"),
                codes.alias("errors"),
                *[F.count_if(name).alias(name) for name in warnings],
            )
            .withColumn("is_valid", F.size("errors") == 0)
        )

    def check(self, run: Transaction, uploads: DataFrame, as_of: date) -> int:
        """Validate new files, record the results and quarantine the invalid files.

        Returns the number of files validated.
        """
        files = feed_files(uploads, self.feed.name)
        if run.has(self.verdict_table):
            files = files.join(run.read(self.verdict_table), "file_path", "left_anti")
        count = run.append(self.verdict_table, self.verdicts(files, as_of))
        self._quarantine(
            run, files, run.written(self.verdict_table).filter(~F.col("is_valid"))
        )
        return count

    def accepted(self, snapshot: Snapshot, uploads: DataFrame) -> DataFrame:
        """Return the uploads that passed validation."""
        return uploads.join(
            snapshot.read(self.verdict_table, {"true"}), "file_path", "left_semi"
        )

    def _quarantine(
        self, run: Transaction, files: DataFrame, invalid_files: DataFrame
    ) -> None:
        """Write a dead-letter record, a quarantine copy and an alert for each invalid file.

        The dead-letter record includes the full file content, so nothing is lost on file systems
        where the copy cannot be written. In that case the alert notes the missing copy.
        """
        folder = f"{run.store.root.location}/{QUARANTINED_FILES}/{self.feed.name}/"
        can_copy = is_reachable(run.store.root)
        # Upload paths are user-controlled, so give each copy a sanitized, unique name.
        base_name = F.right(F.substring_index("file_path", "/", -1), F.lit(100))
        name = F.concat_ws(
            "_", F.md5("file_path"), F.regexp_replace(base_name, r"[^\w.-]", "_")
        )
        dead_letters = files.join(invalid_files, "file_path").select(
            F.lit(self.feed.name).alias("feed"),
            *UPLOAD_COLUMNS,
            "record_count",
            "errors",
            F.when(F.lit(can_copy), F.concat(F.lit(folder), name)).alias(
                "quarantine_path"
            ),
        )
        message = F.concat(F.lit("Upload rejected: "), F.array_join("errors", ", "))
        if not can_copy:
            message = F.concat(message, F.lit(COPY_UNSUPPORTED_MESSAGE))
        subject = F.col("file_path")
        severity = F.lit("HIGH")
        writes = [
            lambda: run.append(DEAD_LETTERS, run.stamped(dead_letters)),
            lambda: raise_alerts(
                run, invalid_files, self.feed.name, subject, severity, message
            ),
        ]
        if can_copy:
            writes.append(
                lambda: write_files(dead_letters.withColumn("file_path", name), folder)
            )
        run_concurrently(run.spark, *writes)


def _price_errors(as_of: date) -> dict[str, Column]:
    return {
        "NULL_FIELD": any_null(feeds.PRICES.columns),
        "FUTURE_DATE": F.col("price_date") > as_of,
        "OLD_DATE": F.col("price_date") < conditions.EARLIEST_PRICE_DATE,
        "NON_POSITIVE": conditions.non_positive_price(),
        "EXTREME_PRICE": conditions.extreme_price(),
        "HIGH_BELOW_LOW": conditions.high_below_low(),
        "CLOSE_OUTSIDE_RANGE": conditions.close_outside_range(),
    }


def _price_warnings() -> dict[str, Column]:
    window = Window.partitionBy("file_path", "security_id").orderBy(
        "price_date", "close_price"
    )
    has_key = ~any_null(PRICE_KEY)
    close = F.when(has_key & (F.col("close_price") > 0), F.col("close_price"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        "duplicate_rows": has_key
        & (F.lag("price_date").over(window) == F.col("price_date")),
        "price_jumps": conditions.price_jump(
            close, F.last(close, ignorenulls=True).over(preceding)
        ),
    }


def _statement_errors(as_of: date) -> dict[str, Column]:
    return {
        "NULL_KEY": any_null(FILING_KEY),
        "FUTURE_PERIOD": F.col("reporting_period_end") > as_of,
        "OLD_PERIOD": F.col("reporting_period_end") < conditions.EARLIEST_PERIOD,
        "PUBLISHED_EARLY": conditions.published_before_period_end(),
    }


def _statement_warnings() -> dict[str, Column]:
    filing_window = Window.partitionBy("file_path", *FILING_KEY).orderBy("line_number")
    return {
        "imbalanced_rows": conditions.balance_sheet_mismatch(),
        "extreme_rows": conditions.extreme_amount(),
        "negative_rows": conditions.negative_balance(),
        "duplicate_rows": ~any_null(FILING_KEY)
        & (F.row_number().over(filing_window) > 1),
    }


PRICE_VALIDATOR = FeedValidator(
    feeds.PRICES, tuple(feeds.PRICES.columns), _price_errors, _price_warnings
)
STATEMENT_VALIDATOR = FeedValidator(
    feeds.FINANCIALS,
    (*FILING_KEY, *conditions.REQUIRED_AMOUNTS),
    _statement_errors,
    _statement_warnings,
)
