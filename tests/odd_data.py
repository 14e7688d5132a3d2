"""Generate a small synthetic dataset with frequent nulls, duplicates, ties and malformed values."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from equitide.sources.tables import FILING_KEY, FLOW_AMOUNTS, STATEMENT_AMOUNTS
from tests.building import PRICE_HEADER, STATEMENT_HEADER

KNOWN_SECURITY_IDS = ["AAA", "BBB", "CCC", "DDD", "E&E", "ÜBER", "O'NEIL"]
INVALID_SECURITY_IDS = ["aaa", " AAA", "", "NOBODY"]
SECTORS = ["Technology", "Financial Services", "Media & Telecom", "", None]
INDEXES = ["APEX_LEADERS", "APEX_BROAD", "APEX_MID"]
PERIODS = [
    date(y, m, 1) - timedelta(1) for y in range(2021, 2025) for m in (1, 4, 7, 10)
][:14]

# Fragments of synthetic SQL queries and natural-language requests, including malformed ones.
SQL_FRAGMENTS = """SELECT *|FROM fact_daily_prices|JOIN presentation.fact_quarterly_financials f|where
|from\tdim_security|join\nDIM_INDEX_CONSTITUENTS|from staging.corporate_actions|from nowhere.thing|
from integration.vault_financials|from mv_rolling_returns|from select|cross join|and|and|and and|
publication_date <= p.price_date|valid_from|exit_date >|LEAD (|rows between 1|following|now()|
'2024-02-30'|'2023-05-05'|'2031-01-01'|'it''s'|'|between|date|1 year|36 month|security_key =|limit|
index_name = 'APEX_BROAD'|sector = 'Télécom'|margin|lag(|-- roe|from ñandú|from a.b.c""".split(
    "|"
)
REQUEST_FRAGMENTS = """show me|members of|APEX_MID|apex|constituents of apex_broad|revenue for|aaa|e&e|
revenue of|technology|stocks with|Companies With|high roe|positive momentum|improving margins|
midcap|total|vs|over time|takings|Last  Price|📈|o'neil""".replace(
    "\n", ""
).split(
    "|"
)


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        tables = {
            "daily_prices": self.prices(),
            "institutional_flows": self.many(300, self.flow),
            "quarterly_financials": self.many(400, self.statement),
            "corporate_actions": self.many(60, self.action),
            "security_master": self.many(60, self.listing),
            "index_constituents": self.many(40, self.spell),
            "macro_indicators": self.many(400, self.release),
            "landing_files": self.many(150, self.upload),
            "query_audit_log": self.many(500, self.query),
            "etl_job_metrics": self.many(120, self.stage),
            "platform_metrics": self.many(600, self.point),
            "metadata_registry": self.many(20, self.registered_table),
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def many(self, count: int, factory) -> list[dict]:
        rows = [factory() for _ in range(count)]
        return rows + self.random.sample(rows, count // 10)

    def one_of(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases, share: float = 0.1):
        return (
            self.one_of(*(edge_cases or [None]))
            if self.random.random() < share
            else default
        )

    def some(self, factory, most: int = 4) -> list | None:
        return self.mostly(
            [self.mostly(factory()) for _ in range(self.random.randint(0, most))]
        )

    def day(self, start: date = date(2023, 9, 1), num_days: int = 310) -> date:
        return start + timedelta(self.random.randrange(num_days))

    def loaded(self) -> datetime:
        """Return a load timestamp that is often tied, on a batch boundary or in a DST gap."""
        edge_cases = [
            "2022-01-01",
            "2023-01-01",
            "2024-01-01",
            "2024-01-15",
            "2024-03-10 02:30",
        ]
        return datetime.fromisoformat(
            self.one_of(*edge_cases, f"{self.day()} 13:00", f"{self.day()}")
        )

    def moment(self) -> datetime:
        days = [
            "2016-05-05",
            "2024-03-10",
            "2024-05-31",
            "2024-06-22",
            "2024-06-23",
            "2024-06-24",
        ]
        minutes = self.one_of(
            0, -1, -5, 5, 10, 14, 125, 130, 24 * 60, self.random.random() * 20
        )
        return datetime.fromisoformat(self.one_of(*days)) + timedelta(minutes=minutes)

    def security(self) -> str:
        return self.mostly(self.one_of(*KNOWN_SECURITY_IDS), *INVALID_SECURITY_IDS)

    def prices(self) -> list[dict]:
        rows = []
        for security_id in [*KNOWN_SECURITY_IDS, "NOBODY"]:
            close = 100.0
            for offset in range(self.mostly(306, 40, 290, share=0.3)):
                close = round(
                    close * self.mostly(self.random.uniform(0.95, 1.055), 1, 1.5, 0.7),
                    2,
                )
                day = date(2023, 9, 1) + timedelta(offset)
                rows += [
                    self.bar(security_id, day, close)
                    for _ in range(self.mostly(1, 0, 2, 3))
                ]
        return rows + [
            self.bar("AAA", date(2024, 1, 2), self.one_of(90, 91)) for _ in range(300)
        ]

    def bar(self, security_id: str, day: date, close: float) -> dict:
        return {
            "security_id": self.mostly(
                security_id, None, *INVALID_SECURITY_IDS, share=0.02
            ),
            "price_date": self.mostly(
                day, None, date(1996, 2, 29), date(2040, 1, 1), share=0.02
            ),
            "open_price": self.mostly(close, None, 0, 2_000_000),
            "high_price": self.mostly(close + 1, None, close - 2),
            "low_price": self.mostly(close - 1),
            "close_price": self.mostly(close, None, 0, -1, close * 2, share=0.03),
            "volume": self.mostly(500, None, 0, -5, 700, share=0.3),
            "turnover": self.mostly(1000),
            "data_source": self.mostly("MAINBOARD", None, "𝕏" * 50, "x" * 51),
            "source_file": self.mostly(f"{day:%Y-%m}.csv", "", "backfill.csv"),
            "load_timestamp": self.loaded(),
        }

    def amounts(self, columns: tuple[str, ...]) -> dict:
        return {
            column: self.mostly(self.random.randint(1, 9000) / 7, None, 0, -3)
            for column in columns
        }

    def flow(self) -> dict:
        keys = {
            "security_id": self.mostly(self.security()),
            "flow_date": self.mostly(self.day()),
        }
        return {**keys, **self.amounts(FLOW_AMOUNTS), "load_timestamp": self.loaded()}

    def statement(self) -> dict:
        period_end = self.mostly(
            self.one_of(*PERIODS), date(1984, 3, 31), date(2013, 12, 31)
        )
        balance_sheet = {
            "total_assets": 100,
            "total_liabilities": self.one_of(59, 60, 62),
            "total_equity": 40,
        }
        amounts = self.one_of(
            self.amounts(STATEMENT_AMOUNTS),
            self.amounts(STATEMENT_AMOUNTS),
            balance_sheet,
        )
        return {
            "security_id": self.security(),
            "reporting_period_end": period_end,
            "publication_date": period_end
            + timedelta(self.mostly(30, -2, 15, 400, share=0.4)),
            **self.mostly(amounts, {"revenue": 2e12}, {}, share=0.05),
            "load_timestamp": self.loaded(),
        }

    def action(self) -> dict:
        action_types = ("split", "bonus", "rights")
        sides = ("from", "to")
        return {
            "security_id": self.security(),
            "action_type": self.one_of(
                "DIVIDEND", "SPLIT", "BONUS", "RIGHTS", "MERGER", "split"
            ),
            "ex_date": self.one_of(
                self.day(), date(2024, 2, 4), date(2010, 1, 1), date(2025, 1, 1)
            ),
            **{
                f"{action_type}_ratio_{side}": self.one_of(1, 2, 5, 0, None)
                for action_type in action_types
                for side in sides
            },
            "dividend_amount": self.mostly(2.5, None, 0, 5000),
            "rights_price": self.mostly(40),
            "adjustment_factor": self.one_of(0.5, 0.99, 0.97, 1.25, 1, 0, -1, None),
            "details": self.mostly("Approved"),
            "load_timestamp": self.loaded(),
        }

    def listing(self) -> dict:
        return {
            "security_id": self.one_of(*KNOWN_SECURITY_IDS, "UNTRADED"),
            "snapshot_date": self.one_of(
                "2019-01-01", "2023-04-01", "2023-07-01", "2024-03-31"
            ),
            "security_name": self.mostly("Some Ltd", None, "some ltd", "名" * 201),
            "sector": self.mostly("Technology", *SECTORS, share=0.5),
            "industry": self.mostly("Software"),
            "market_cap_category": self.mostly("MIDCAP", "LARGECAP", None, share=0.3),
            "listing_date": self.mostly(
                "2020-01-01", None, "2010-05-05", "2024-02-02", share=0.4
            ),
            "delisting_date": self.mostly(
                None, "2019-06-01", "2023-01-01", "2024-05-05", share=0.25
            ),
        }

    def spell(self) -> dict:
        dates = ["2019-03-31", "2022-01-01", "2023-12-31", "2024-03-31", "2024-04-30"]
        return {
            "index_name": self.one_of(*INDEXES),
            "security_id": self.security(),
            "effective_date": self.one_of(*dates),
            "exit_date": self.one_of(None, None, None, *dates),
            "is_current": self.one_of(True, True, False, None),
            "weight": self.one_of(0.1, 0.2, None),
        }

    def release(self) -> dict:
        day = self.one_of(
            self.day(date(2022, 6, 1), 760).replace(day=1), self.one_of(*PERIODS)
        )
        return {
            "indicator_name": self.one_of(
                "REPO_RATE", "CPI", "USD_INR", "BOND_10Y_YIELD"
            ),
            "indicator_date": day,
            "indicator_value": self.one_of(6, 6.5, 6.25, 7, 0, -1, None),
            "frequency": self.mostly("MONTHLY", "DAILY", None),
            "publication_date": self.mostly(
                day + timedelta(self.one_of(0, 12, 12, 100))
            ),
        }

    def upload(self) -> dict:
        headers = {
            "prices": PRICE_HEADER,
            "financials": STATEMENT_HEADER,
            "financials_long": ",".join([*FILING_KEY, "metric_name", "metric_value"]),
            "flows": "security_id,flow_date,fii_buy,fii_buy_value,fii_sell,dii_buy_value,dii_sell",
            "corporate_actions": "security_id,action_type,ex_date,adjustment_factor,details",
            "index_constituents": "index_name,security_id,effective_date,exit_date,is_current",
            "macro": "indicator_name,indicator_date,value,source",
        }
        feed = self.one_of(
            *headers, "prices", "prices", "financials", "quotes", "category_flows"
        )
        is_csv = feed in headers and (feed != "macro" or self.one_of(True, False))
        file_name = f"{self.random.getrandbits(40):x} ü%.{'csv' if is_csv else 'json'}"
        zone = self.mostly("raw", "processed", "quarantine")
        return {
            "file_path": f"{zone}/{feed}/2024/07/01/{file_name}",
            "received_at": self.one_of(
                "2024-02-02", "2024-07-01 23:59", "2024-07-15", "2024-07-20"
            ),
            "body": self.mostly(
                self.csv_body(headers[feed]) if is_csv else self.json_body(feed), ""
            ),
        }

    def csv_body(self, header: str) -> str:
        columns = [*header.split(","), "remark"]
        self.random.shuffle(columns)
        columns = self.mostly(columns, columns[1:], [columns[0].upper(), *columns[1:]])
        error_rate = self.one_of(0, 0, 0.15)
        rows = [
            [self.field(column, error_rate) for column in columns]
            for _ in range(self.random.randint(0, 6))
        ]
        rows = [
            self.mostly(row, row[:2], [*row, "surplus"], [], share=error_rate)
            for row in rows
        ]
        buffer = io.StringIO()
        quoting = self.one_of(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        csv.writer(
            buffer, quoting=quoting, lineterminator=self.one_of("\n", "\r\n")
        ).writerows([columns, *rows])
        return (
            self.mostly("", "\N{ZERO WIDTH NO-BREAK SPACE}", "\n") + buffer.getvalue()
        )

    def field(self, column: str, error_rate: float) -> str:
        sample_values = {
            "security_id": ["AAA", "BBB", "a,b"],
            "metric_name": ["revenue", " EBITDA ", "headcount"],
            "is_current": ["true", "FALSE", "yes", " true"],
            "remark": ['say "so", twice\r\n\nover', ""],
            "details": ['"', " padded ", "two\nlines", "₹ 5"],
            "reporting_period_end": ["2024-03-31", "2024-06-30"],
            "high": ["200"],
            "low": ["0.00005"],
            "volume": ["007", "-5"],
        }
        if column.endswith(("_date", "_end")):
            default = self.one_of(
                *sample_values.get(column, ["2024-06-28", "2024-07-01", "2024-07-31"])
            )
            edge_cases = [
                "",
                "2024-02-30",
                "01-07-2024",
                "2024-7-1",
                "2024-08-01",
                "1989-12-31",
                "2024-07-01 ",
            ]
        else:
            default = self.one_of(
                *sample_values.get(
                    column, ["100", "150", "150.00005", "10.005", "99.5"]
                )
            )
            edge_cases = [
                "",
                "1,000",
                "1e3",
                " 5",
                "+5",
                ".5",
                "5.",
                "-0.004",
                "1000000.0001",
                "9" * 20,
            ]
        return self.mostly(default, *edge_cases, share=error_rate)

    def json_body(self, feed: str) -> str:
        def make_record() -> dict:
            numeric_fields = [
                "open",
                "dayHigh",
                "lastPrice",
                "totalTradedVolume",
                "totalTradedValue",
            ]
            numeric_fields += ["buyValue", "sellValue", "netValue", "value"]
            fields = {
                **{
                    n: self.one_of(5, 2.5, 1.005, -7.99995, "12", None, True, [1])
                    for n in numeric_fields
                },
                "symbol": self.one_of("AAA", "BBB", "", None),
                "category": self.one_of("FII", " dii ", "Retail", None),
                "indicator": self.mostly(
                    {"value": self.one_of("100", "150", None)}, "flat"
                ),
                "date": self.one_of("2021", "2024", "2021Q1", None),
            }
            return {
                self.mostly(name, name.upper()): value for name, value in fields.items()
            }

        records = self.mostly(self.some(make_record), {"not": "a list"})
        payload = [{"page": 1}, records] if feed == "macro" else {"data": records}
        text = json.dumps(payload, indent=self.one_of(None, 1))
        return self.mostly(
            text, text[:-1], text + text, f"[{text}]", "<html>Busy</html>", share=0.25
        )

    def words(self, fragments: list[str], most: int) -> str:
        return " ".join(self.random.choices(fragments, k=self.random.randint(0, most)))

    def query(self) -> dict:
        return {
            "user_name": self.mostly(self.one_of("ana", "Ana", "")),
            "query_timestamp": self.moment(),
            "query_text": self.one_of(
                None, "SELECT 1", "select 1", *[self.words(SQL_FRAGMENTS, 14)] * 4
            ),
            "nl_query": self.mostly(self.words(REQUEST_FRAGMENTS, 5), share=0.4),
            "intent_label": self.one_of("COMPARE", "TREND", "trend", None),
            "as_of_date": self.one_of(None, "2023-05-05", "2024-03-31", "2024-06-23"),
            "execution_time_ms": self.one_of(
                None, 0, 5000, 30_000, 60_000, 60_001, 90_000
            ),
            "queue_time_ms": self.one_of(None, 0, 40, 900),
            "service_class": self.one_of(None, "adhoc", "ADHOC"),
            "charged_seconds": self.one_of(None, 0, -5, 120),
            "rows_returned": self.mostly(10),
            "rows_scanned": self.mostly(1000),
            "query_status": self.mostly(
                "SUCCESS", "FAILED", "TIMEOUT", "success", None, share=0.4
            ),
            "source_application": self.one_of(None, "notebook"),
        }

    def stage(self) -> dict:
        def make_dataset_name() -> str:
            return f"{self.one_of('raw', 'vault', 'views')}/{self.random.randrange(25)}"

        def make_check_result() -> dict:
            return {
                "rule_name": self.one_of("NullCheck", "DateGap", "ärger", None),
                "status": self.mostly(
                    "PASS", "FAIL", "WARNING", "ERROR", "fail", None, share=0.4
                ),
                "total_records": self.one_of(100, 0, None),
                "failed_records": self.one_of(0, 7, None),
            }

        start_time = self.moment()
        return {
            "job_run_id": self.mostly(f"run{self.random.randrange(40)}"),
            "job_name": self.one_of("load_prices", "load_flows"),
            "data_source": self.mostly("prices"),
            "stage_name": self.mostly("vault", share=0.3),
            "start_time": start_time,
            "end_time": self.mostly(
                start_time + timedelta(seconds=self.one_of(0.25, 4000, -1))
            ),
            "input_records": self.one_of(1000, 0, None),
            "output_records": self.one_of(1000, 1000, 990, 100, 99, 0, None),
            "failed_records": self.mostly(1),
            "status": self.mostly("SUCCESS", "FAILED", "RUNNING", share=0.3),
            "input_datasets": self.some(make_dataset_name, most=3),
            "output_dataset": self.mostly(make_dataset_name()),
            "checks": self.some(make_check_result),
        }

    def point(self) -> dict:
        metric_names = [
            "cpu_utilization",
            "disk_used_pct",
            "quality_pass_rate",
            "bucket_size_bytes",
        ]
        metric_name = self.one_of(
            *metric_names, "cost_usd", "cost_usd", "CPU_UTILIZATION"
        )
        billing_date = str(self.day(date(2024, 5, 25), 38))
        return {
            "metric_name": metric_name,
            "resource_name": self.mostly("main", "", "Main", share=0.3),
            "observed_at": billing_date if metric_name == "cost_usd" else self.moment(),
            "metric_value": self.one_of(80, 85, 95, 99.5, 90, 1000, 0, -4, None),
            "received_at": self.one_of(
                "2024-06-01", "2024-06-25", "2024-06-29", "2024-07-01"
            ),
        }

    def registered_table(self) -> dict:
        table_names = [
            "fact_daily_prices",
            "fact_quarterly_financials",
            "dim_security",
            "corporate_actions",
        ]
        table_names += ["dim_index_constituents", "mv_rolling_returns"]

        def make_column() -> dict:
            return {
                "column_name": self.one_of("revenue", "close_price", None),
                "business_term": self.one_of("Revenue", " Last Price ", "", None),
                "synonyms": self.one_of("Takings, ROE,,", "📈,vs", "(of", None),
            }

        def make_relationship() -> dict:
            return {
                "child_table": self.one_of(*table_names, "gone", None),
                "join_condition": self.mostly("a = b"),
                "temporal_constraint": self.one_of("a <= b", None),
                "is_valid": self.one_of(True, True, False, None),
            }

        return {
            "schema_name": self.one_of("presentation", "staging"),
            "table_name": self.one_of(*table_names),
            "table_type": "FACT",
            "is_queryable": self.mostly(True, False, None, share=0.3),
            "row_count_estimate": self.one_of(20_000_000, 100_000_000, 123_457, None),
            "column_list": self.some(make_column),
            "relationships": self.some(make_relationship),
        }
