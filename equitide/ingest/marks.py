"""High-water marks: the latest date processed by an incremental load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitide.functions.calendar import global_date_window
from equitide.functions.logic import null_as_false
from equitide.sources.literals import single_row_df
from equitide.sources.store import Snapshot, Table, Transaction

HIGH_WATER_MARKS = Table("control.high_water_marks")


def read_high_water_mark(snapshot: Snapshot, table: Table) -> date | None:
    """Return the table's high-water mark, or None before its first load."""
    if not snapshot.has(HIGH_WATER_MARKS):
        return None
    row = (
        snapshot.read(HIGH_WATER_MARKS)
        .filter(F.col("table_name") == table.name)
        .first()
    )
    return row.high_water_mark if row else None


def set_mark(
    run: Transaction, table: Table, high_water_mark: date, row_count: int | None = None
) -> None:
    """Upsert the table's high-water mark. It commits with the transaction's other writes."""
    new_mark = single_row_df(
        run.spark,
        "table_name string, high_water_mark date, records_processed bigint",
        table_name=table.name,
        high_water_mark=high_water_mark,
        records_processed=row_count,
    )
    marks = run.stamped(new_mark, "last_updated")
    if run.has(HIGH_WATER_MARKS):
        marks = marks.unionByName(
            run.read(HIGH_WATER_MARKS).filter(F.col("table_name") != table.name)
        )
    run.replace(HIGH_WATER_MARKS, marks)


def simulate_incremental_loads(deliveries: DataFrame, date_column: str) -> DataFrame:
    """Count the rows that a daily incremental load would have loaded, skipped and rejected per day.

    Late-arriving rows are skipped because the high-water mark has already reached their date.
    """
    load_date = F.col("load_timestamp").cast("date")
    day = F.col("day")
    counts = deliveries.groupBy(
        load_date.alias("load_date"),
        F.when(F.col(date_column) <= load_date, F.col(date_column)).alias("day"),
    ).count()
    prior_runs_window = global_date_window("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = (
        counts.groupBy("load_date")
        .agg(F.max(day).alias("newest"))
        .withColumn("mark_before", F.max("newest").over(prior_runs_window))
        .withColumn("mark_after", F.greatest("mark_before", "newest"))
    )
    is_late = null_as_false(day <= F.col("mark_before"))
    outcomes = {
        "rows_loaded": day.isNotNull() & ~is_late,
        "rows_skipped": is_late,
        "rows_rejected": day.isNull(),
    }
    totals = [
        F.sum(F.when(c, F.col("count")).otherwise(0)).alias(n)
        for n, c in outcomes.items()
    ]
    # Safe to broadcast: there is only one row per load date.
    runs = counts.join(F.broadcast(high_water_marks), "load_date")
    return runs.groupBy("load_date", "mark_before", "mark_after").agg(*totals)
