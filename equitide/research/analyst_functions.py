"""Parameterised analyst queries, callable from Python and from SQL.

From Python::

    stock_screen(market, date(2024, 6, 30), min_roe=15, sectors=["Technology"])

From SQL, after ``register_all(market)``::

    SELECT * FROM stock_screen(DATE '2024-06-30', min_roe => 15, sectors => array('Technology'))

Functions prefixed with ``all_`` cover every security or index; their unprefixed variants filter
to a single one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.functions.numeric import EPSILON
from equitide.functions.table_function import Parameter, TableFunction, register
from equitide.market import Market
from equitide.operators.quantiles import RANK_ERROR_MARGIN, SKETCH_ACCURACY
from equitide.research import indices, macro, returns, sectors
from equitide.sources.tables import STATEMENT_AMOUNTS


def _price_momentum(market: Market) -> DataFrame:
    next_date = F.lead("price_date").over(returns.price_history())
    prices_with_next_date = market.adjusted.withColumn("next_price_date", next_date)
    return returns.with_returns(prices_with_next_date, ["return_6m_pct"])


VIEWS = {
    "v_securities": lambda market: market.master,
    "v_prices": lambda market: market.prices,
    "v_adjusted_prices": lambda market: market.adjusted,
    "v_price_momentum": _price_momentum,
    "v_sector_changes": lambda market: sectors.with_daily_change_and_sector(
        market.adjusted, market.master
    ),
    "v_flows": lambda market: market.flows,
    "v_statement_deliveries": lambda market: market["quarterly_financials"],
    "v_master_deliveries": lambda market: market["security_master"],
    "v_rolling_returns": lambda market: market.known(
        returns.rolling_returns(market.adjusted)
    ),
    "v_index_spells": lambda market: market["index_constituents"],
    "v_index_membership": lambda market: indices.membership(
        market["index_constituents"], market.snapshots
    ),
    "v_known_indicators": lambda market: macro.point_in_time_values(
        market["macro_indicators"]
    ),
}

all_index_constituents_as_of = TableFunction(
    "all_index_constituents_as_of",
    [Parameter("as_of", "DATE")],
    """
    -- The members of each index on a date, as they were described then. Securities that were
    -- delisted later are included.
    SELECT index_name, security_id, security_name, sector, min(effective_date) AS effective_date
    FROM {v_index_membership}
    WHERE valid_from <= :as_of AND (valid_to IS NULL OR valid_to > :as_of)
    GROUP BY index_name, security_id, security_name, sector
    """,
    VIEWS,
)

all_financials_as_of = TableFunction(
    "all_financials_as_of",
    [Parameter("as_of", "DATE")],
    """
    -- The statement vault as it stood at the start of a day. Filings loaded later are absent,
    -- even if they were public, and later corrections do not show.
    SELECT security_id, reporting_period_end, publication_date,
           revenue, ebitda, net_income, total_assets, total_equity
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY security_id, reporting_period_end, publication_date
            ORDER BY load_timestamp DESC, row_id DESC) AS recency
        FROM {v_statement_deliveries}
        WHERE publication_date <= :as_of AND load_timestamp <= CAST(:as_of AS TIMESTAMP_NTZ))
    WHERE recency = 1
    """,
    VIEWS,
)

# Constant folding removes the branches for unrequested metrics, so their columns are pruned.
_METRIC_BRANCHES = " ".join(
    f"WHEN find_in_set('{column}', :metrics) > 0 AND metric_name = '{column}' THEN {column}"
    for column in STATEMENT_AMOUNTS
)

all_financial_metric_series = TableFunction(
    "all_financial_metric_series",
    [
        Parameter("metrics", "STRING", choices=STATEMENT_AMOUNTS),
        Parameter("start_date", "DATE"),
        Parameter("end_date", "DATE"),
        Parameter("as_of", "DATE"),
        Parameter("latest_only", "BOOLEAN", True),
    ],
    f"""
    -- One value per period and metric, from the latest version published by the as-of date.
    -- Unless latest_only, a restated period appears once per publication.
    WITH known AS (
        SELECT *, if(:latest_only, NULL, publication_date) AS shown_version
        FROM {{v_statement_deliveries}}
        WHERE reporting_period_end BETWEEN :start_date AND :end_date
          AND publication_date <= :as_of),
    versions AS (
        SELECT *, row_number() OVER (
            PARTITION BY security_id, reporting_period_end, shown_version
            ORDER BY publication_date DESC, row_id DESC) AS recency
        FROM known)
    SELECT security_id, metric_name, reporting_period_end, publication_date,
           CASE {_METRIC_BRANCHES} END AS metric_value
    FROM versions JOIN (SELECT security_id FROM {{v_securities}}) USING (security_id)
    LATERAL VIEW explode(array_distinct(split(:metrics, ','))) AS metric_name
    WHERE recency = 1
    """,
    VIEWS,
)

all_revenue_cagr = TableFunction(
    "all_revenue_cagr",
    [
        Parameter("years", "INT"),
        Parameter("as_of", "DATE"),
        Parameter("index", "STRING", None),
    ],
    """
    -- Compound revenue growth as known on a date. The exponent uses the years asked for, even
    -- if the history is shorter. in_index marks the members of an index on that date.
    WITH versions AS (
        SELECT security_id, reporting_period_end, revenue,
               CASE WHEN reporting_period_end >= date_sub(:as_of, 365 * :years)
                    THEN reporting_period_end END AS period_in_span,
               row_number() OVER (
                   PARTITION BY security_id, reporting_period_end
                   ORDER BY publication_date DESC, row_id DESC) AS recency
        FROM {v_statement_deliveries}
        WHERE reporting_period_end <= :as_of AND publication_date <= :as_of),
    spans AS (
        SELECT security_id,
               min(period_in_span) AS start_period,
               min_by(revenue, period_in_span) AS start_revenue,
               max(reporting_period_end) AS end_period,
               max_by(revenue, reporting_period_end) AS end_revenue
        FROM versions
        WHERE recency = 1
        GROUP BY security_id),
    members AS (
        SELECT DISTINCT security_id, true AS in_index
        FROM {v_index_spells}
        WHERE index_name = :index
          AND effective_date <= :as_of AND (exit_date IS NULL OR exit_date > :as_of))
    SELECT security_id, start_period, start_revenue, end_period, end_revenue,
           CASE WHEN start_revenue > 0 AND end_revenue > 0 AND :years > 0
                THEN 100 * (pow(double(end_revenue) / double(start_revenue), 1 / :years) - 1)
           END AS cagr_pct,
           coalesce(in_index, false) AS in_index
    FROM {v_securities} LEFT JOIN spans USING (security_id) LEFT JOIN members USING (security_id)
    """,
    VIEWS,
)

all_price_series = TableFunction(
    "all_price_series",
    [
        Parameter("start_date", "DATE"),
        Parameter("end_date", "DATE"),
        Parameter("bases", "STRING", "ADJUSTED", choices=("ADJUSTED", "UNADJUSTED")),
    ],
    """
    -- Daily bars, adjusted for all corporate actions, as traded, or both.
    WITH bars AS (
        SELECT *, if(basis = 'ADJUSTED', cumulative_factor, 1D) AS factor
        FROM {v_adjusted_prices} JOIN (SELECT security_id FROM {v_securities}) USING (security_id)
        LATERAL VIEW explode(array_distinct(split(:bases, ','))) AS basis
        WHERE price_date BETWEEN :start_date AND :end_date)
    SELECT security_id, basis, price_date,
           open_price * factor AS open_price, high_price * factor AS high_price,
           low_price * factor AS low_price, close_price * factor AS close_price,
           try_divide(volume, factor) AS volume
    FROM bars
    """,
    VIEWS,
)

stock_screen = TableFunction(
    "stock_screen",
    [
        Parameter("prices_through", "DATE"),
        Parameter("min_market_cap", "DOUBLE", None),
        Parameter("max_market_cap", "DOUBLE", None),
        Parameter("min_roe", "DOUBLE", None),
        Parameter("min_revenue_growth", "DOUBLE", None),
        Parameter("min_return_6m", "DOUBLE", None),
        Parameter("sectors", "ARRAY<STRING>", None),
        Parameter("known_on", "DATE", None),
    ],
    """
    -- The hundred best six-month returns among the securities that meet every criterion given.
    -- Each security is measured on its own latest statement, so late reporters stay in. Statements
    -- and master rows count up to known_on, which by default is prices_through.
    WITH listed AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (
                PARTITION BY security_id ORDER BY snapshot_date DESC, row_id DESC) AS recency
            FROM {v_master_deliveries} WHERE snapshot_date <= nvl(:known_on, :prices_through))
        WHERE recency = 1),
    versions AS (
        SELECT *, row_number() OVER (
            PARTITION BY security_id, reporting_period_end
            ORDER BY publication_date DESC, row_id DESC) AS recency
        FROM {v_statement_deliveries} WHERE publication_date <= nvl(:known_on, :prices_through)),
    trends AS (
        SELECT *, lag(revenue, 4) OVER history AS old_revenue,
               lead(reporting_period_end) OVER history AS next_period
        FROM versions WHERE recency = 1
        WINDOW history AS (PARTITION BY security_id ORDER BY reporting_period_end)),
    fundamentals AS (
        SELECT security_id, total_equity,
               if(total_equity > 0, double(10000 * net_income) / double(100 * total_equity), NULL)
                   AS roe_pct,
               if(old_revenue > 0,
                  double(10000 * (revenue - old_revenue)) / double(100 * old_revenue), NULL)
                   AS revenue_growth_pct
        FROM trends WHERE next_period IS NULL),
    latest_day AS (
        SELECT max(last_date) AS market_date
        FROM (SELECT security_id, max(price_date) AS last_date
              FROM {v_prices} WHERE price_date <= :prices_through GROUP BY security_id)
        JOIN listed USING (security_id)),
    last_prices AS (
        SELECT security_id, close_price,
               if(market_date IS NULL, NULL, return_6m_pct) AS return_6m_pct
        FROM {v_price_momentum} LEFT JOIN latest_day ON price_date = market_date
        WHERE price_date <= :prices_through
          AND (next_price_date IS NULL OR next_price_date > :prices_through)),
    measures AS (
        SELECT security_id, security_name, sector,
               if(delisting_date IS NULL, double(close_price * total_equity), NULL) AS market_cap,
               roe_pct, revenue_growth_pct, return_6m_pct
        FROM listed
        LEFT JOIN fundamentals USING (security_id)
        LEFT JOIN last_prices USING (security_id))
    SELECT *
    FROM measures
    WHERE (:min_market_cap IS NULL OR market_cap >= :min_market_cap)
      AND (:max_market_cap IS NULL OR market_cap <= :max_market_cap)
      AND (:min_roe IS NULL OR roe_pct >= :min_roe)
      AND (:min_revenue_growth IS NULL OR revenue_growth_pct >= :min_revenue_growth)
      AND (:min_return_6m IS NULL OR return_6m_pct >= :min_return_6m)
      AND (:sectors IS NULL OR array_contains(:sectors, sector))
    ORDER BY return_6m_pct DESC NULLS LAST, security_id
    LIMIT 100
    """,
    VIEWS,
)

fii_flow_during_drawdowns = TableFunction(
    "fii_flow_during_drawdowns",
    [
        Parameter("index", "STRING"),
        Parameter("as_of", "DATE"),
        Parameter("threshold_pct", "DOUBLE", -10.0),
        Parameter("lookback_days", "INT", 1825),
    ],
    """
    -- Market-wide foreign flows, by month, over the days on which an index stood at least the
    -- threshold below its peak. The level is the mean adjusted close of the current members.
    WITH members AS (
        SELECT DISTINCT security_id FROM {v_index_spells}
        WHERE index_name = :index AND is_current),
    levels AS (
        SELECT price_date, avg(adjusted_close) AS level
        FROM {v_adjusted_prices} LEFT SEMI JOIN members USING (security_id)
        WHERE price_date BETWEEN date_sub(:as_of, :lookback_days) AND :as_of
        GROUP BY price_date),
    -- One row per date is left, so an unpartitioned window is small.
    peaks AS (SELECT *, max(level) OVER (ORDER BY price_date) AS peak FROM levels),
    drawdowns AS (SELECT price_date, 100 * (level - peak) / peak AS drawdown FROM peaks),
    daily_flows AS (
        SELECT flow_date, sum(fii_buy_value - fii_sell_value) AS net_flow,
               count(fii_buy_value - fii_sell_value) AS flow_count
        FROM {v_flows}
        WHERE flow_date BETWEEN date_sub(:as_of, :lookback_days) AND :as_of
        GROUP BY flow_date)
    SELECT min(price_date) AS drawdown_start_date, max(price_date) AS drawdown_end_date,
           min(drawdown) AS drawdown_pct,
           CAST(sum(net_flow) AS DECIMAL(28, 2)) AS total_fii_flow,
           try_divide(double(sum(net_flow)), sum(flow_count)) AS avg_daily_fii_flow
    FROM drawdowns JOIN daily_flows ON flow_date = price_date
    WHERE drawdown <= :threshold_pct
    GROUP BY trunc(price_date, 'month')
    """,
    VIEWS,
)

sector_performance_when = TableFunction(
    "sector_performance_when",
    [
        Parameter("indicator", "STRING"),
        Parameter("comparison", "STRING", choices=("<", "<=", "=", ">=", ">")),
        Parameter("threshold", "DECIMAL(18, 4)"),
        Parameter("as_of", "DATE"),
        Parameter("lookback_days", "INT", 1825),
    ],
    f"""
    -- Daily returns per sector, as ratios, on the days when the last published value of an
    -- indicator met a condition. The median is exact. As in exact_quantiles, the values of a large
    -- sector are first squeezed onto a sketched bracket, so no task sees a whole sector.
    WITH spells AS (
        SELECT greatest(known_from, date_sub(:as_of, :lookback_days)) AS first_day,
               least(known_through, :as_of) AS last_day
        FROM {{v_known_indicators}}
        WHERE indicator_name = :indicator
          AND contains(:comparison, CASE WHEN indicator_value < :threshold THEN '<'
                                         WHEN indicator_value > :threshold THEN '>' ELSE '=' END)),
    days AS (
        SELECT explode(sequence(first_day, last_day)) AS price_date
        FROM spells WHERE first_day <= last_day),
    kept AS (
        SELECT /*+ BROADCAST(days) */ sector, daily_change
        FROM {{v_sector_changes}} JOIN days USING (price_date)),
    brackets AS (
        SELECT sector AS large_sector,
               percentile_approx(daily_change, array({0.5 - RANK_ERROR_MARGIN / SKETCH_ACCURACY}D,
                   {0.5 + RANK_ERROR_MARGIN / SKETCH_ACCURACY}D), {SKETCH_ACCURACY}) AS ends
        FROM kept GROUP BY sector HAVING count(daily_change) > {SKETCH_ACCURACY}),
    squeezed AS (
        SELECT sector,
               nvl2(daily_change, least(greatest(daily_change, ends[0]), ends[1]), NULL) AS value,
               count(*) AS prices, count(daily_change) AS changes, sum(daily_change) AS total,
               count_if(daily_change > 1e-12) AS rises
        FROM kept LEFT JOIN brackets ON sector <=> large_sector
        GROUP BY 1, 2),
    ranked AS (
        SELECT *, 2 * sum(changes) OVER (PARTITION BY sector ORDER BY value)
                  - sum(changes) OVER (PARTITION BY sector) AS past_middle
        FROM squeezed),
    results AS (
        SELECT sector, try_divide(sum(total), sum(changes)) AS mean,
               (min(value) FILTER (WHERE past_middle >= 0)
                + min(value) FILTER (WHERE past_middle > 0)) / 2 AS median,
               sum(rises) AS outperformance_days, sum(prices) AS total_days
        FROM ranked GROUP BY sector)
    SELECT sector, if(abs(mean) <= {EPSILON}, 0, mean) AS avg_return_pct,
           if(abs(median) <= {EPSILON}, 0, median) AS median_return_pct,
           outperformance_days, total_days
    FROM results
    """,
    VIEWS,
)

recent_returns = TableFunction(
    "recent_returns",
    [
        Parameter("security", "STRING"),
        Parameter("as_of", "DATE"),
        Parameter("days", "INT", 30),
    ],
    """
    -- One security's closes and returns over the last days, newest first.
    SELECT * FROM {v_rolling_returns}
    WHERE security_id = :security AND price_date BETWEEN date_sub(:as_of, :days) AND :as_of
    ORDER BY price_date DESC
    """,
    VIEWS,
)

_SECURITY_PARAMETER = ("security", "security_id")
financials_as_of = all_financials_as_of.for_one(
    "financials_as_of", *_SECURITY_PARAMETER
)
financial_metric_series = all_financial_metric_series.for_one(
    "financial_metric_series", *_SECURITY_PARAMETER
)
revenue_cagr = all_revenue_cagr.for_one("revenue_cagr", *_SECURITY_PARAMETER)
price_series = all_price_series.for_one("price_series", *_SECURITY_PARAMETER)
index_constituents_as_of = all_index_constituents_as_of.for_one(
    "index_constituents_as_of", "index", "index_name"
)

ALL = (
    all_index_constituents_as_of,
    all_financials_as_of,
    all_financial_metric_series,
    all_revenue_cagr,
    all_price_series,
    recent_returns,
    index_constituents_as_of,
    financials_as_of,
    financial_metric_series,
    revenue_cagr,
    price_series,
    stock_screen,
    fii_flow_during_drawdowns,
    sector_performance_when,
)


def register_all(market: Market) -> None:
    """Register all analyst functions, and the ``v_`` views they read, for use in SQL."""
    register(ALL, market)
