"""Parse CSV uploads against a feed's schema.

Spark's CSV source maps a schema to columns by position, but uploads may reorder or omit columns,
so columns are resolved from each file's header. Large files in a directory are grouped by header
and read with Spark's CSV reader. Small files, and file contents stored in a table, are parsed with
column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.functions.fields import parse_field
from equitide.operators.keys import union_all
from equitide.sources.large_csv import read_cells, splittable_files

# Quoted fields escape quotes by doubling them and may contain commas and line breaks. Quantifiers
# are possessive so that long fields cannot overflow the regex engine's stack.
QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf"(?:{QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
FILE_KEY = ("file_path", "received_at")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@dataclass(frozen=True)
class Field:
    """A feed column. ``headers`` lists its header names by priority and defaults to ``name``."""

    name: str
    data_type: str = "string"
    headers: tuple[str, ...] = ()

    @property
    def header_names(self) -> tuple[str, ...]:
        return self.headers or (self.name,)


@dataclass(frozen=True)
class CsvFeed:
    """A CSV feed, defined by its directory name in the landing area and its columns."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def rows(self, files: DataFrame) -> DataFrame:
        """Parse the files into typed data rows. Empty, missing and unparsable fields are null."""
        return (
            self.records(files).dropna(subset="line_number").drop("in_header", "text")
        )

    def records(self, files: DataFrame) -> DataFrame:
        """Parse the files like ``rows``, keeping the metadata needed for file validation.

        For each field, the ``in_header`` struct flags whether it is in the header and the ``text``
        struct holds its raw value. A file with no data rows yields one row with a null
        ``line_number``.
        """
        paths_by_header = splittable_files(files)
        large_dfs = [
            self._read_lines(files, header, paths)
            for header, paths in paths_by_header.items()
        ]
        if large_paths := [
            path for paths in paths_by_header.values() for path in paths
        ]:
            files = files.filter(~F.col("location").isin(large_paths))
        lines = union_all([self._split_lines(files), *large_dfs])
        positions = {
            name: f"places[{index}]" for index, name in enumerate(self.columns)
        }
        raw_values = {
            name: F.expr(f"nullif(get(cells, {pos}), '')")
            for name, pos in positions.items()
        }
        in_header = [
            F.expr(f"{pos} IS NOT NULL").alias(name) for name, pos in positions.items()
        ]
        return lines.select(
            *FILE_KEY,
            (F.col("index") + 1).alias("line_number"),
            F.struct(*in_header).alias("in_header"),
            F.struct(*[value.alias(name) for name, value in raw_values.items()]).alias(
                "text"
            ),
            *[
                parse_field(raw_values[f.name], f.data_type).alias(f.name)
                for f in self.fields
            ],
        )

    def _split_lines(self, files: DataFrame) -> DataFrame:
        """Split file bodies into rows of ``index``, ``cells`` and field positions (``places``)."""
        body = F.col("body")
        text = F.when(
            body.startswith(BYTE_ORDER_MARK), F.substr(body, F.lit(2))
        ).otherwise(body)
        data_lines = F.slice("lines", 2, F.size("lines"))
        return (
            files.select(
                *FILE_KEY,
                F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0).alias("lines"),
            )
            .withColumn("header", _split_cells(F.get("lines", 0)))
            .withColumn("places", F.array(*map(self._place, self.fields)))
            .select(
                *FILE_KEY,
                "places",
                F.posexplode_outer(data_lines).alias("index", "line"),
            )
            # Wrap the split in a generator so that downstream filters do not re-evaluate it.
            .withColumn("cells", F.explode(F.array(_split_cells(F.col("line")))))
            .drop("line")
        )

    def _read_lines(
        self, files: DataFrame, header: tuple[str, ...], paths: list[str]
    ) -> DataFrame:
        """Read large files that share a header into the same schema as ``_split_lines``."""
        field_matches = [
            [header.index(n) for n in f.header_names if n in header]
            for f in self.fields
        ]
        column_indices = [matches[0] if matches else None for matches in field_matches]
        positions = F.array(
            [
                F.lit(pos if matches else None).cast("int")
                for pos, matches in enumerate(field_matches)
            ]
        )
        cells = read_cells(files.sparkSession, paths, len(header), column_indices)
        with_file_key = cells.join(files.select(*FILE_KEY, "location"), "location")
        return with_file_key.select(
            *FILE_KEY, positions.alias("places"), "index", "cells"
        )

    @staticmethod
    def _place(field: Field) -> Column:
        """Return the field's zero-based index in ``header``, or null if it is missing."""
        matches = [
            F.nullifzero(F.array_position("header", name))
            for name in field.header_names
        ]
        return (F.coalesce(*matches) - 1).cast("int")


def _split_cells(line: Column) -> Column:
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(cell)
