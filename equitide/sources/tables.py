"""Input tables in a data directory. Schemas are explicit, so opening a table runs no Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRICE_KEY = ("security_id", "price_date")
FLOW_KEY = ("security_id", "flow_date")
PERIOD_KEY = ("security_id", "reporting_period_end")
FILING_KEY = (*PERIOD_KEY, "publication_date")
ACTION_KEY = ("security_id", "action_type", "ex_date")

OHLC_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
INSTITUTIONAL_AMOUNTS = (
    "fii_buy_value",
    "fii_sell_value",
    "dii_buy_value",
    "dii_sell_value",
)
FLOW_AMOUNTS = (*INSTITUTIONAL_AMOUNTS, "retail_buy_value", "retail_sell_value")

# All amount columns of a quarterly statement, in millions.
STATEMENT_AMOUNTS = (
    "revenue",
    "cost_of_revenue",
    "gross_profit",
    "operating_expenses",
    "ebitda",
    "ebit",
    "interest_expense",
    "tax_expense",
    "net_income",
    "total_assets",
    "current_assets",
    "non_current_assets",
    "total_liabilities",
    "current_liabilities",
    "non_current_liabilities",
    "total_equity",
    "operating_cash_flow",
    "investing_cash_flow",
    "financing_cash_flow",
    "capital_expenditure",
    "total_debt",
    "cash_balance",
    "shares_outstanding",
)

# The amount columns included in uploads. A change in any of them is a correction of the filing.
CORE_AMOUNTS = (
    "revenue",
    "ebitda",
    "net_income",
    "total_assets",
    "total_liabilities",
    "total_equity",
)

SECURITY_ATTRIBUTES = (
    "security_name",
    "isin",
    "exchange_code",
    "sector",
    "industry",
    "market_cap_category",
    "listing_date",
    "delisting_date",
    "delisting_reason",
)

PRICE_TYPE = "decimal(18,4)"
AMOUNT_TYPE = "decimal(18,2)"


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


SCHEMAS = {
    "daily_prices": f"""
        row_id bigint, security_id string, price_date date, {_columns_ddl(OHLC_COLUMNS, PRICE_TYPE)},
        volume bigint, turnover {AMOUNT_TYPE}, data_source string, source_file string,
        load_timestamp timestamp_ntz""",
    "institutional_flows": f"""
        row_id bigint, security_id string, flow_date date, {_columns_ddl(FLOW_AMOUNTS, AMOUNT_TYPE)},
        source_file string, load_timestamp timestamp_ntz""",
    "quarterly_financials": f"""
        row_id bigint, security_id string, reporting_period_end date, publication_date date,
        {_columns_ddl(STATEMENT_AMOUNTS, AMOUNT_TYPE)}, source_file string, load_timestamp timestamp_ntz""",
    "corporate_actions": f"""
        action_id bigint, security_id string, action_type string, ex_date date, record_date date,
        payment_date date, split_ratio_from int, split_ratio_to int, bonus_ratio_from int,
        bonus_ratio_to int, rights_ratio_from int, rights_ratio_to int, dividend_amount {PRICE_TYPE},
        rights_price {PRICE_TYPE}, adjustment_factor decimal(18,10), details string,
        load_timestamp timestamp_ntz""",
    "security_master": """
        row_id bigint, snapshot_date date, security_id string, security_name string, isin string,
        exchange_code string, sector string, industry string, market_cap_category string,
        listing_date date, delisting_date date, delisting_reason string,
        load_timestamp timestamp_ntz""",
    "index_constituents": """
        index_name string, security_id string, effective_date date, exit_date date,
        is_current boolean, weight decimal(10,6)""",
    "macro_indicators": """
        indicator_name string, indicator_date date, indicator_value decimal(18,4), unit string,
        frequency string, data_source string, publication_date date""",
    "landing_files": "file_path string, received_at timestamp_ntz, body string",
    "query_audit_log": """
        query_id bigint, user_name string, query_timestamp timestamp_ntz, query_text string,
        nl_query string, intent_label string, as_of_date date, execution_time_ms bigint,
        queue_time_ms bigint, service_class string, charged_seconds bigint, rows_returned bigint,
        rows_scanned bigint, query_status string, error_message string,
        source_application string""",
    "etl_job_metrics": """
        job_run_id string, job_name string, data_source string, stage_name string,
        start_time timestamp_ntz, end_time timestamp_ntz, input_records bigint,
        output_records bigint, failed_records bigint, status string, error_message string,
        input_datasets array<string>, output_dataset string,
        checks array<struct<
            rule_name: string, status: string, total_records: bigint, failed_records: bigint>>""",
    "platform_metrics": """
        metric_name string, resource_name string, observed_at timestamp_ntz,
        metric_value decimal(18,4), received_at timestamp_ntz""",
    "metadata_registry": """
        table_id bigint, schema_name string, table_name string, table_type string,
        is_queryable boolean, row_count_estimate bigint, source_table string,
        column_list array<struct<column_name: string, business_term: string, synonyms: string>>,
        relationships array<struct<
            child_table: string, join_condition: string, temporal_constraint: string,
            is_valid: boolean>>""",
}


class InputTables:
    """Input tables stored as ``<name>.parquet`` and accessed by name: ``tables["daily_prices"]``.

    A table's files are listed only once, so every read of it sees the same rows.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def location(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))
            self._opened.setdefault(name, df)
        return self._opened[name]
