"""Table-level audits that detect issues not visible in any single file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitide.functions.calendar import global_date_window, is_trading_day
from equitide.functions.logic import any_null, first_matching_label, null_as_false
from equitide.functions.numeric import exceeds_pct_difference, percent, percent_change
from equitide.operators.keys import union_all
from equitide.quality import conditions
from equitide.quality.rules import FAIL, PASS
from equitide.sources.csv_feeds import CsvFeed, Field
from equitide.sources.literals import date_range
from equitide.sources.tables import PRICE_KEY


def _status(has_failed: Column) -> Column:
    return F.when(has_failed, FAIL).otherwise(PASS)


def price_profile(raw_prices: DataFrame, as_of: date) -> DataFrame:
    """Return a single-row completeness and validity profile of the raw prices."""
    price_date = F.col("price_date")
    close = F.col("close_price")
    checks = {
        "null_prices": close.isNull(),
        "non_positive_prices": close <= 0,
        "extreme_prices": conditions.extreme_price(),
        "negative_volume": F.col("volume") < 0,
        "high_below_low": conditions.high_below_low(),
        "close_outside_range": conditions.close_outside_range(),
        "future_dates": price_date > as_of,
        "old_dates": price_date < conditions.EARLIEST_PRICE_DATE,
    }
    # Two distinct counts in one aggregation would make Spark expand every row into three.
    security_count = raw_prices.agg(F.count_distinct("security_id")).scalar()
    daily_counts = raw_prices.groupBy(price_date).agg(
        F.count("*").alias("records"),
        *[F.count_if(c).alias(name) for name, c in checks.items()],
    )
    totals = daily_counts.agg(
        F.zeroifnull(F.sum("records")).alias("total_records"),
        F.count(price_date).alias("trading_days"),
        F.min(price_date).alias("earliest_date"),
        F.max(price_date).alias("latest_date"),
        *[F.zeroifnull(F.sum(name)).alias(name) for name in checks],
    )
    return totals.select(
        "total_records", security_count.alias("securities"), *totals.columns[1:]
    )


def approximate_coverage(raw_prices: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimate distinct securities and security-days per year and overall (about 0.5% error).

    Only fixed-size HyperLogLog sketches are shuffled for each task and year. The overall estimate
    merges the yearly sketches.
    """
    yearly = (
        raw_prices.filter(~any_null(PRICE_KEY))
        .groupBy(F.year("price_date").alias("year"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("security_id"), lg_config_k).alias(
                "securities"
            ),
            F.hll_sketch_agg(F.xxhash64(*PRICE_KEY), lg_config_k).alias(
                "security_days"
            ),
        )
    )
    # Ensure the 'ALL' row exists even when the input is empty.
    empty_total = raw_prices.sparkSession.sql("SELECT 'ALL' AS period, 0L AS rows")
    periods = yearly.withColumn("period", F.expr("explode(array(string(year), 'ALL'))"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(f"approx_{name}")
        for name in ("securities", "security_days")
    ]
    periods = periods.unionByName(empty_total, allowMissingColumns=True)
    return periods.groupBy("period").agg(F.sum("rows").alias("row_count"), *estimates)


def orphan_counts(df: DataFrame, master: DataFrame) -> DataFrame:
    """Count rows for each security ID missing from the security master, including null."""
    counts = df.groupBy("security_id").agg(F.count("*").alias("failed_count"))
    orphans = counts.join(
        master.select("security_id").distinct(), "security_id", "left_anti"
    )
    return orphans.withColumn("total_count", df.agg(F.count("*")).scalar())


def unexplained_price_jumps(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Find close-to-close moves above 50% with no corporate action between the two prices."""
    window = Window.partitionBy("security_id").orderBy("price_date")
    jumps = prices.select(
        "row_id",
        *PRICE_KEY,
        F.lag("price_date").over(window).alias("previous_date"),
        "close_price",
        F.lag("close_price").over(window).alias("previous_close"),
    ).filter(conditions.price_jump(F.col("close_price"), F.col("previous_close")))
    ex_dates = actions.select(
        F.col("security_id").alias("issuer"), "ex_date"
    ).distinct()
    join_expr = F.expr(
        "issuer = security_id AND ex_date > previous_date AND ex_date <= price_date"
    )
    unexplained = jumps.join(ex_dates, join_expr, "left_anti")
    return unexplained.withColumn(
        "change_pct", percent_change("close_price", "previous_close")
    )


def date_gaps(
    df: DataFrame, date_col: str, max_days: int = conditions.MAX_GAP_DAYS
) -> DataFrame:
    """Find gaps of more than ``max_days`` between consecutive dates for each security."""
    window = Window.partitionBy("security_id").orderBy(date_col)
    return (
        df.select("security_id", date_col)
        .filter(~any_null(["security_id", date_col]))
        .distinct()
        .select(
            "security_id",
            F.lag(date_col).over(window).alias("previous_date"),
            F.col(date_col).alias("next_date"),
        )
        .withColumn("gap_days", F.datediff("next_date", "previous_date"))
        .filter(F.col("gap_days") > max_days)
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Find duplicate keys, flagging a conflict when their rows differ in ``value_col``."""
    row_count = F.count("*")
    partly_null = F.count(value_col).between(1, row_count - 1)
    return (
        df.groupBy(*keys)
        .agg(
            row_count.alias("row_count"),
            (row_count - 1).alias("extra_rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            (null_as_false(F.min(value_col) < F.max(value_col)) | partly_null).alias(
                "is_conflict"
            ),
        )
        .filter(F.col("row_count") > 1)
    )


def text_column_profile(df: DataFrame, length_limits: Mapping[str, int]) -> DataFrame:
    """Profile nulls and length violations for each string column in a single scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(limit).alias("length_limit"),
            F.count("*").alias("total_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.zeroifnull(percent(F.count_if(F.isnull(name)), F.count("*"))).alias(
                "null_pct"
            ),
            F.count_if(F.length(name) > limit).alias("too_long_count"),
            F.max(F.length(name)).alias("longest"),
        )
        for name, limit in length_limits.items()
    ]
    statuses = {
        "null_status": _status(F.col("null_count") > 0),
        "length_status": _status(F.col("too_long_count") > 0),
    }
    return (
        df.agg(F.array(*profiles).alias("all"))
        .select(F.inline("all"))
        .withColumns(statuses)
    )


def column_type_report(files: DataFrame, feed: CsvFeed) -> DataFrame:
    """Report missing columns and counts of empty or unparsable values per file and feed column."""

    def profile_field(field: Field) -> Column:
        in_header = F.col("in_header")[field.name]
        text = F.col("text")[field.name]
        mismatches = F.count(text) - F.count(field.name)
        status = first_matching_label(
            {"MISSING": ~F.bool_or(in_header), FAIL: mismatches > 0}, PASS
        )
        return F.struct(
            F.lit(field.header_names[0]).alias("column_name"),
            F.count("line_number").alias("total_count"),
            (F.count(F.when(in_header, F.col("line_number"))) - F.count(text)).alias(
                "empty_count"
            ),
            mismatches.alias("mismatch_count"),
            status.alias("status"),
        )

    reports = F.array(*map(profile_field, feed.fields)).alias("reports")
    by_file = feed.records(files).groupBy("file_path").agg(reports)
    return by_file.select("file_path", F.inline("reports"))


def daily_record_counts(
    raw_prices: DataFrame,
    master: DataFrame,
    start: date,
    end: date,
    tolerance_pct: float = 10,
) -> DataFrame:
    """Check that priced and listed security counts match within tolerance on each trading day.

    The listed count is a running sum of listings and delistings, which avoids joining dates to
    securities.
    """
    day = F.col("price_date")
    listed = master.filter(
        F.col("listing_date") < F.coalesce("delisting_date", F.lit(date.max))
    )
    priced = raw_prices.filter(
        day.between(start, end) & F.col("security_id").isNotNull()
    )

    def to_events(
        df: DataFrame, date_col: str, listings: int = 0, prices: int = 0
    ) -> DataFrame:
        filtered_df = df.filter(F.col(date_col) <= end)
        events_df = filtered_df.select(date_col, F.lit(listings), F.lit(prices))
        return events_df.toDF("price_date", "listings", "prices")

    timeline = union_all(
        [
            to_events(date_range(raw_prices.sparkSession, start, end), "date_key"),
            to_events(listed, "listing_date", listings=1),
            to_events(listed, "delisting_date", listings=-1),
            to_events(priced.select(*PRICE_KEY).distinct(), "price_date", prices=1),
        ]
    )
    expected = F.col("expected_count")
    actual = F.col("actual_count")
    return (
        timeline.groupBy(day)
        .agg(
            F.sum("listings").alias("expected_count"),
            F.sum("prices").alias("actual_count"),
        )
        .withColumn("expected_count", F.sum(expected).over(global_date_window(day)))
        .filter((day >= start) & is_trading_day(day))
        .withColumn("diff_pct", percent(F.abs(actual - expected), expected))
        .withColumn(
            "status", _status(exceeds_pct_difference(actual, expected, tolerance_pct))
        )
    )
