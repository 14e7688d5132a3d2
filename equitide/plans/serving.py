"""Analyst lookups that read only the published tables, callable from Python or SQL.

From Python::

    member_factsheet(store.snapshot(), "APEX_LEADERS", date(2024, 6, 30))

From SQL, after ``register_all(store.snapshot())``::

    SELECT * FROM returns_extract('ZORVANTEX', DATE '2024-06-30', 30)
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from equitide.functions.table_function import Parameter, TableFunction, register
from equitide.market import Market
from equitide.plans import views
from equitide.research.returns import rolling_returns
from equitide.sources.store import Snapshot, Store
from equitide.warehouse.dimensions import DIM_SECURITY, build_security_dimension

PUBLISHED_VIEWS = {
    "p_members": lambda snapshot: snapshot.read(views.CURRENT_CONSTITUENTS),
    "p_ratios": lambda snapshot: snapshot.read(views.FINANCIAL_RATIOS),
    "p_returns": lambda snapshot: snapshot.read(views.ROLLING_RETURNS),
    "p_rankings": lambda snapshot: snapshot.read(views.MARKET_CAP_RANKINGS),
    "p_sector_days": lambda snapshot: snapshot.read(views.SECTOR_AGGREGATES),
    "p_securities": lambda snapshot: snapshot.read(DIM_SECURITY).filter("is_current"),
}

all_member_factsheets = TableFunction(
    "all_member_factsheets",
    [Parameter("as_of", "DATE")],
    """
    -- Each current index member with its newest ratios, its last returns up to the date, its size
    -- and its sector's move on that day. What is missing is null and never taken from older rows.
    SELECT m.index_name, m.security_id, m.security_name, m.sector, f.latest.*, r.latest.*,
           c.market_cap_percentile, 100 * s.avg_price_change_pct AS sector_return_1d_pct
    FROM {p_members} m
    LEFT JOIN (
        SELECT security_id, max(struct(
            reporting_period_end, roe_pct, ebitda_margin_pct, revenue_yoy_growth_pct)) AS latest
        FROM {p_ratios} GROUP BY security_id) f ON f.security_id = m.security_id
    LEFT JOIN (
        SELECT security_id, max(struct(
            price_date, close_price, return_1d_pct, return_6m_pct, volatility_20d)) AS latest
        FROM {p_returns} WHERE price_date <= :as_of
        GROUP BY security_id) r ON r.security_id = m.security_id
    LEFT JOIN {p_rankings} c ON c.security_id = m.security_id
    LEFT JOIN {p_sector_days} s ON s.price_date = r.latest.price_date AND s.sector <=> m.sector
    """,
    PUBLISHED_VIEWS,
)

all_returns_extracts = TableFunction(
    "all_returns_extracts",
    [Parameter("as_of", "DATE"), Parameter("days", "INT", 90)],
    """
    -- Each security's closes, returns and volatility over the last days, numbered from the newest.
    SELECT r.security_id, s.security_name, r.price_date,
           row_number() OVER (PARTITION BY r.security_id ORDER BY r.price_date DESC) AS recency,
           r.close_price, r.return_1m_pct, r.return_6m_pct, r.return_1y_pct, r.volatility_20d
    FROM {p_returns} r JOIN {p_securities} s ON s.security_id = r.security_id
    WHERE r.price_date BETWEEN date_sub(:as_of, :days) AND :as_of
    """,
    PUBLISHED_VIEWS,
)

member_factsheet = all_member_factsheets.for_one(
    "member_factsheet", "index", "index_name"
)
_unordered_returns_extract = all_returns_extracts.for_one(
    "returns_extract", "security", "security_id"
)
returns_extract = replace(
    _unordered_returns_extract,
    body=f"{_unordered_returns_extract.body} ORDER BY recency",
)

EXTRACT_TABLES = (views.ROLLING_RETURNS, DIM_SECURITY)


def ensure_analyst_tables(store: Store, market: Market, as_of: date) -> Snapshot:
    """Publish the five analyst tables if any are missing, then return a snapshot."""
    if not all(map(store.snapshot().has, views.ANALYST_TABLES)):
        views.refresh_views(store, market, as_of)
    return store.snapshot()


def ensure_returns_table(store: Store, market: Market) -> Snapshot:
    """Publish the returns table and security dimension if missing, then return a snapshot."""
    if not all(map(store.snapshot().has, EXTRACT_TABLES)):
        with store.job("publish_returns") as txn:
            if not txn.has(DIM_SECURITY):
                build_security_dimension(txn, market["security_master"])
            if not txn.has(views.ROLLING_RETURNS):
                txn.replace(
                    views.ROLLING_RETURNS,
                    market.known(rolling_returns(market.adjusted)),
                )
    return store.snapshot()


def register_all(snapshot: Snapshot) -> None:
    """Register each lookup for use in SQL if its source tables have been published."""
    if all(map(snapshot.has, views.ANALYST_TABLES)):
        register((all_member_factsheets, member_factsheet), snapshot)
    if all(map(snapshot.has, EXTRACT_TABLES)):
        register((all_returns_extracts, returns_extract), snapshot)
