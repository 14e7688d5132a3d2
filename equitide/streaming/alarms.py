"""Alarms on metrics that breach a threshold in consecutive time windows.

Each source is normalized to data points: ``alarm_name``, ``subject``, ``observed_at``, ``value``
and a ``point_id`` row hash for deduplication. Each micro-batch adds its new points to the stored
window totals and re-evaluates only the windows whose alarm state they can affect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equitide.functions.calendar import window_start
from equitide.functions.hashing import row_digest
from equitide.functions.numeric import safe_divide
from equitide.monitoring.workload import is_aborted
from equitide.operators.keys import semi_join, union_all
from equitide.scratch import checkpoint
from equitide.sources.store import Snapshot, Store, Table, Transaction
from equitide.streaming.runner import start

WINDOW_KEY = ("alarm_name", "subject", "window_start")


@dataclass(frozen=True)
class AlarmRule:
    """A rule that fires when ``periods`` consecutive windows of ``minutes`` breach the threshold.

    A window's value is the mean of its points, or their sum if ``summed``. It breaches when it is
    above the threshold, or under it if ``below``. An empty window never breaches.
    """

    name: str
    threshold: float
    periods: int = 1
    minutes: int = 5
    below: bool = False
    summed: bool = False


@dataclass(frozen=True)
class AlarmSet:
    """A set of alarm rules with its own state tables."""

    name: str
    rules: Sequence[AlarmRule]

    @property
    def point_table(self) -> Table:
        return Table(f"monitoring.{self.name}_points", "window_start")

    @property
    def window_table(self) -> Table:
        return Table(f"monitoring.{self.name}_windows", "window_start")

    def stream(
        self, points_df: DataFrame, store: Store, every: str | None = None
    ) -> StreamingQuery:
        return start(points_df, store, f"{self.name}_alarms", self.update, every)

    def states(self, snapshot: Snapshot) -> DataFrame:
        """Return every non-empty window with its value, ``is_breach`` and ``in_alarm``."""
        return snapshot.read(self.window_table).drop("total")

    def update(self, txn: Transaction, points_df: DataFrame) -> None:
        """Merge a batch of points into the stored windows, ignoring points already processed."""
        window = window_start(
            F.col("observed_at"), self._of_rule(lambda rule: rule.minutes)
        )
        points_df = points_df.withColumn("window_start", window).dropna(
            subset=["window_start", "value"]
        )
        new_df = points_df.select(*WINDOW_KEY, "point_id", "value").distinct()
        if txn.has(self.point_table):
            existing_df = txn.read_near(self.point_table, points_df)
            new_df = new_df.join(existing_df, ["alarm_name", "point_id"], "left_anti")
        added_count = txn.append(self.point_table, new_df)

        added_df = txn.written(self.point_table)
        deltas_df = self._totalled(
            added_df.selectExpr(*WINDOW_KEY, "1 AS point_count", "value AS total")
        )
        if not txn.has(self.window_table):
            txn.replace(self.window_table, self._evaluated(deltas_df))
        elif added_count:
            self._add_to_windows(txn, checkpoint(deltas_df))

    def _add_to_windows(self, txn: Transaction, deltas_df: DataFrame) -> None:
        affected_df = self._shifted(deltas_df, backwards_too=False)
        context_df = self._shifted(deltas_df, backwards_too=True)
        existing_df = semi_join(
            txn.read_near(self.window_table, context_df), context_df, WINDOW_KEY
        )
        totals_df = self._totalled(
            existing_df.select(*deltas_df.columns).unionByName(deltas_df)
        )
        states_df = semi_join(self._evaluated(totals_df), affected_df, WINDOW_KEY)
        txn.upsert(self.window_table, states_df, WINDOW_KEY)

    def _of_rule(self, get_value: Callable[[AlarmRule], object]) -> Column:
        """Return ``get_value(rule)`` for each row's alarm rule, or null if no rule matches."""
        return F.coalesce(
            *[F.when(F.col("alarm_name") == r.name, get_value(r)) for r in self.rules]
        )

    @staticmethod
    def _totalled(partial_totals_df: DataFrame) -> DataFrame:
        return partial_totals_df.groupBy(*WINDOW_KEY).agg(
            F.sum("point_count").alias("point_count"),
            F.sum("total").cast("decimal(38,4)").alias("total"),
        )

    def _shifted(self, windows_df: DataFrame, backwards_too: bool) -> DataFrame:
        """Expand each window to those whose lookback includes it and, optionally, its own lookback."""
        lookback = self._of_rule(lambda rule: rule.periods - 1)
        steps = F.explode(
            F.sequence(-lookback if backwards_too else F.lit(0), lookback)
        )
        offset_minutes = F.col("step") * self._of_rule(lambda rule: rule.minutes)
        shifted_start = F.timestamp_add("MINUTE", offset_minutes, F.col("window_start"))
        return windows_df.withColumn("step", steps).withColumn(
            "window_start", shifted_start
        )

    def _evaluated(self, windows_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("alarm_name", "subject").orderBy(
            "window_start"
        )
        divisor = self._of_rule(
            lambda rule: F.lit(1) if rule.summed else F.col("point_count")
        )

        def is_breach(rule: AlarmRule) -> Column:
            # Compare the exact total, so that a mean equal to the threshold never breaches.
            limit = divisor * F.lit(rule.threshold).cast("decimal(17,4)")
            return F.col("total") < limit if rule.below else F.col("total") > limit

        def in_alarm(rule: AlarmRule) -> Column:
            frame = window_spec.rowsBetween(1 - rule.periods, Window.currentRow)
            elapsed = F.col("window_start") - F.min("window_start").over(frame)
            is_consecutive = elapsed == F.lit(
                timedelta(minutes=(rule.periods - 1) * rule.minutes)
            )
            return is_consecutive & (
                F.count_if("is_breach").over(frame) == rule.periods
            )

        return (
            windows_df.withColumn("metric_value", safe_divide("total", divisor))
            .withColumn("is_breach", self._of_rule(is_breach))
            .withColumn("in_alarm", self._of_rule(in_alarm))
        )


RESOURCE_ALARMS = AlarmSet(
    "resource",
    (
        AlarmRule("cpu_utilization", 80, periods=3),
        AlarmRule("disk_used_pct", 85, periods=2),
        AlarmRule("quality_pass_rate", 95, below=True),
    ),
)
FAILURE_ALARMS = AlarmSet(
    "failure",
    (
        AlarmRule("QUERY_FAILURE_RATE", 5, periods=2, minutes=15),
        AlarmRule("QUERY_LATENCY", 5000, periods=2),
        AlarmRule("JOB_FAILURE", 0, summed=True),
    ),
)


def _points(
    df: DataFrame, alarm_name: Column, subject: Column, time_col: str, value: Column
) -> DataFrame:
    return df.select(
        alarm_name.alias("alarm_name"),
        subject.alias("subject"),
        F.col(time_col).alias("observed_at"),
        value.cast("decimal(24,4)").alias("value"),
        row_digest(df.columns).alias("point_id"),
    )


def resource_points(metrics_df: DataFrame) -> DataFrame:
    """Build ``RESOURCE_ALARMS`` points, with the metric as alarm name and the resource as subject."""
    metric_name = F.col("metric_name")
    resource = F.col("resource_name")
    return _points(
        metrics_df, metric_name, resource, "observed_at", F.col("metric_value")
    )


def failure_points(query_log_df: DataFrame, load_stages_df: DataFrame) -> DataFrame:
    """Build ``FAILURE_ALARMS`` points from the query log and the load stage log."""
    queries_df = query_log_df.select(
        "query_id", "query_timestamp", "query_status", "execution_time_ms"
    )
    global_subject = F.lit("ALL")
    job_name = F.col("job_name")
    time_col = "query_timestamp"
    aborted_pct = F.when(is_aborted(), 100).otherwise(0)
    failure_flag = (F.col("status") == "FAILED").cast("int")
    return union_all(
        [
            _points(
                queries_df,
                F.lit("QUERY_FAILURE_RATE"),
                global_subject,
                time_col,
                aborted_pct,
            ),
            _points(
                queries_df,
                F.lit("QUERY_LATENCY"),
                global_subject,
                time_col,
                F.col("execution_time_ms"),
            ),
            _points(
                load_stages_df,
                F.lit("JOB_FAILURE"),
                job_name,
                "start_time",
                failure_flag,
            ),
        ]
    )
