"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "aa": "ka ki ku ma mo na no ra ri ta to wa".split(),
    "bb": "sch ei ung ver ach ten lich ü ö keit pf".split(),
    "cc": "eau oi é è que ment eux ai tre ç ou".split(),
}
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """row_hash id_hash document count data spans home group fingerprint shard label copy
    length partition shingle digest message position level wave terms license""".split()


def generate_text(seed: object, words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(sql: str, **tables: DataFrame) -> list[tuple]:
    """Run SQL in DuckDB against the given DataFrames and return the rows."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.execute(sql).fetchall()
