"""Strict parsing of JSON values.

``from_json`` coerces numbers and nested values to strings for string fields, and ignores text
after the first value. Messages are parsed as variants instead, so that malformed ones can be detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from runwatch.functions import ColumnOrName

# Maps Spark's inferred variant types to JSON type names. Unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def with_json_object(df: DataFrame, text_column: str, output_column: str) -> DataFrame:
    """Parse the text into a variant column, which is null unless the text is exactly one complete JSON object."""
    text = F.col(text_column)
    # In the array [text, checksum] the checksum comes second only if the text is a single value.
    checksum = F.xxhash64(text).cast("string")
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]'))
    )
    is_single_value = F.try_variant_get(output_column, "$[1]", "string") == checksum
    value = F.when(
        is_single_value & text.rlike(r"\A\s*\{"),
        F.try_variant_get(output_column, "$[0]", "variant"),
    )
    return df.withColumn(output_column, _evaluate_once(parsed_array)).withColumn(
        output_column, _evaluate_once(value)
    )


def _evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row. Spark would otherwise inline the expression into each filter."""
    return F.explode(F.array(expr))


def json_type(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    type_map = F.create_map(
        *[F.lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair]
    )
    outer_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_map, outer_type), F.lit("number"))


def typed_field(document: ColumnOrName, field: StructField) -> Column:
    """Extract a top-level string or string array as declared by ``field``. Return null on a type mismatch."""
    value = F.try_variant_get(document, f"$.{field.name}", "variant")
    actual_type = F.schema_of_variant(value)
    decoded = value.try_cast(field.dataType)
    if isinstance(field.dataType, ArrayType):
        has_no_nulls = F.size(F.array_compact(decoded)) == F.size(decoded)
        return F.when(
            actual_type.isin("ARRAY<STRING>", "ARRAY<VOID>") & has_no_nulls, decoded
        )
    return F.when(actual_type == "STRING", decoded)
