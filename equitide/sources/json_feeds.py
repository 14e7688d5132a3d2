"""Parse JSON payloads against a feed's schema.

Payloads are parsed as variants. Unlike with ``from_json``, truncated payloads never yield partial
results, a malformed field does not affect other fields, and numbers keep their full precision.
For duplicate keys, the last value is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.functions.fields import parse_member

# This can only be set per session. Without it, one duplicate key makes a payload unparsable.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


@dataclass(frozen=True)
class JsonField:
    """A feed column, extracted from ``path`` in each element of the payload's array."""

    name: str
    data_type: str
    path: str


@dataclass(frozen=True)
class JsonFeed:
    """A JSON feed. ``list_path`` locates its array from the root, e.g. ``.data`` or ``[1]``."""

    name: str
    list_path: str
    members: tuple[JsonField, ...]

    def records(self, files: DataFrame) -> DataFrame:
        """Return one typed row per array element of each valid payload; unparsable fields are null.

        A payload with an empty array yields one row with a null ``position``.
        """
        values = [
            parse_member(
                F.try_variant_get("element", f"$.{m.path}", "variant"), m.data_type
            )
            for m in self.members
        ]
        file_key = ["file_path", "received_at"]
        return (
            self._payloads(files)
            .dropna(subset="elements")
            .select(
                *file_key, F.posexplode_outer("elements").alias("position", "element")
            )
            .select(
                *file_key,
                "position",
                *[v.alias(m.name) for v, m in zip(values, self.members)],
            )
        )

    def unreadable(self, files: DataFrame) -> DataFrame:
        """Return files that are not one valid JSON value or lack the feed's array, with a reason."""
        reason = F.when(F.col("is_whole"), "NO_LIST").otherwise("BROKEN_JSON")
        invalid_files = self._payloads(files).filter(F.col("elements").isNull())
        return invalid_files.select("file_path", "received_at", reason.alias("reason"))

    def _payloads(self, files: DataFrame) -> DataFrame:
        files.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
        # The parser ignores trailing content, so wrap the body in an array with a sentinel to detect it.
        wrapped = F.try_parse_json(
            F.concat(F.lit("["), F.col("body"), F.lit(',"end"]'))
        )
        is_valid_json = F.try_variant_get("wrapped", "$[1]", "string") == "end"
        elements = F.try_variant_get(
            "wrapped", f"$[0]{self.list_path}", "array<variant>"
        )
        return files.withColumn("wrapped", wrapped).withColumns(
            {"is_whole": is_valid_json, "elements": F.when(is_valid_json, elements)}
        )
