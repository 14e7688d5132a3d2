"""A price load that records the input count, output count and duration of each stage."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from equitide.market import records
from equitide.operators.keys import union_all
from equitide.sources.literals import single_row_df, utc_now
from equitide.sources.store import Store, Table
from equitide.sources.tables import OHLC_COLUMNS, PRICE_KEY

JOB_NAME = "metered_price_load"
LOADED_PRICES = Table("integration.loaded_prices", "price_date")
STAGE_METRICS = Table("control.etl_stage_metrics")
METRICS_SCHEMA = """
    stage_number int, stage_name string, input_records bigint, output_records bigint,
    dropped_records bigint, duration_seconds double, records_per_second double, job_name string,
    job_run_id string, start_time timestamp_ntz, status string, error_message string"""


class StageMetricsRecorder:
    """Context manager that records a run's stage metrics and saves them on exit, even on error."""

    def __init__(self, store: Store, job_name: str):
        self.store = store
        self.job_name = job_name
        self.run_id = uuid.uuid4().hex
        self.stages: list[dict] = []

    def __enter__(self) -> StageMetricsRecorder:
        return self

    def __exit__(self, *_: object) -> None:
        if self.stages:
            metrics_df = union_all(
                single_row_df(self.store.spark, METRICS_SCHEMA, **row)
                for row in self.stages
            )
            with self.store.transaction(self.job_name) as txn:
                txn.append(STAGE_METRICS, metrics_df.coalesce(1))

    def measure(
        self, name: str, stage_fn: Callable[[], tuple[DataFrame, int]]
    ) -> DataFrame:
        """Run a stage, record its metrics and return its output.

        ``stage_fn`` returns a DataFrame and its row count. The stage's input count is the previous
        stage's output count.
        """
        input_count = self.stages[-1]["output_records"] if self.stages else None
        metrics = {
            "stage_number": len(self.stages) + 1,
            "stage_name": name,
            "input_records": input_count,
            "job_name": self.job_name,
            "job_run_id": self.run_id,
            "start_time": utc_now(),
            "status": "FAILED",
        }
        self.stages.append(metrics)
        start_time = time.perf_counter()
        try:
            output_df, output_count = stage_fn()
        except Exception as error:
            metrics["error_message"] = f"{type(error).__name__}: {error}"
            raise
        finally:
            seconds = metrics["duration_seconds"] = time.perf_counter() - start_time
        input_count = output_count if input_count is None else input_count
        metrics.update(
            status="SUCCESS",
            input_records=input_count,
            output_records=output_count,
            dropped_records=input_count - output_count,
            records_per_second=input_count / seconds if seconds else None,
        )
        return output_df


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    return df, df.count()


def load_prices_with_metrics(
    store: Store, raw_prices_df: DataFrame, master_df: DataFrame
) -> str:
    """Extract, validate, transform and load prices; return the run ID used in ``STAGE_METRICS``.

    Intermediate results are not persisted. The first three stages are each timed on a row count,
    which reads only the columns needed to determine the output rows.
    """
    bars_df = raw_prices_df.select(
        "row_id", *PRICE_KEY, *OHLC_COLUMNS, "volume", "turnover"
    )

    def load(prices_df: DataFrame) -> tuple[DataFrame, int]:
        matched_df = records.filter_known_securities(prices_df, master_df)
        with store.transaction(JOB_NAME) as txn:
            return matched_df, txn.replace(LOADED_PRICES, matched_df)

    with StageMetricsRecorder(store, JOB_NAME) as recorder:
        extracted_df = recorder.measure(
            "EXTRACT", lambda: _materialize_and_count(bars_df)
        )
        valid_df = recorder.measure(
            "VALIDATE",
            lambda: _materialize_and_count(records.filter_valid_prices(extracted_df)),
        )
        latest_df = recorder.measure(
            "TRANSFORM",
            lambda: _materialize_and_count(records.get_latest_prices(valid_df)),
        )
        recorder.measure("LOAD", lambda: load(latest_df))
    return recorder.run_id
