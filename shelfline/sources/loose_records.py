"""Conform caller-supplied JSON records to the catalog schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json

from shelfline.schemas import CATALOG_COLUMNS

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RECORD_ARRAY_TYPE = (
    f"ARRAY<STRUCT<{', '.join(f'{name}: STRING' for name in CATALOG_COLUMNS)}>>"
)


def conform_records(records_df: DataFrame) -> DataFrame:
    """Parse ``payload`` into the 16 catalog columns as strings and add an ``is_object`` flag.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect this, the
    payload is wrapped in an array followed by a sentinel holding the payload's hash. The sentinel
    is parsed as the second element only if the payload is exactly one JSON value.
    """
    sentinel = "string(xxhash64(payload))"
    wrapped_json = expr(f"""concat('[', payload, ',{{"code":"', {sentinel}, '"}}]')""")
    return records_df.withColumn(
        "items", from_json(wrapped_json, _RECORD_ARRAY_TYPE, _STRICT_JSON)
    ).selectExpr(
        "* EXCEPT (items)",
        f"get(items, 0) IS NOT NULL AND get(items, 1).code <=> {sentinel} AS is_object",
        *[f"coalesce(get(items, 0).{name}, '') AS {name}" for name in CATALOG_COLUMNS],
    )
