"""Strict parsing of CSV and JSON fields.

Spark's built-in readers and casts are permissive: they trim whitespace, accept stray quotes and ignore
trailing text after a JSON value. Source files and messages are validated strictly, so malformed
records are rejected rather than loaded with coerced values.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    schema_of_variant,
    split,
    substr,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Possessive quantifiers keep matching linear and non-recursive for fields of any length.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "date": _YEAR_PATTERN + r"-[0-9]{1,2}-[0-9]{1,2}",
    "timestamp": _YEAR_PATTERN
    + r"-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC",
}


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown cannot duplicate it.

    Spark pushes filters below a plain projection, inlining the expression at every reference.
    Generator output is never inlined this way.
    """
    return explode(array(expr))


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast `text` to `data_type`, returning null unless it exactly matches the type's format."""
    if data_type == "string":
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into raw fields, or return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    has_valid_quoting = terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)*+\z")
    raw_fields = regexp_extract_all(
        terminated_line, lit(rf"({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, raw_fields
    )


def cell_text(cell: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes. Empty values become null."""
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return nullif(when(cell.startswith('"'), unquoted).otherwise(cell), lit(""))


def parse_json_with_sentinel(text: Column) -> Column:
    """Parse `text` wrapped in the JSON array `[text, sentinel]`, returning null if that is invalid JSON.

    Spark's parser stops after the first value and ignores trailing content. The sentinel is the second
    element only if nothing else follows that value. It is a hash of the text, so the input cannot
    spoof it.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def is_single_json_object(text: Column, parsed_json: Column) -> Column:
    """Check whether `text` is exactly one JSON object, given its `parse_json_with_sentinel` result."""
    return text.rlike(r"\A\s*\{") & (
        try_variant_get(parsed_json, "$[1]", "bigint") == xxhash64(text)
    )


def json_object(parsed_json: Column) -> Column:
    """Extract the full object from a `parse_json_with_sentinel` result as a variant."""
    return try_variant_get(parsed_json, "$[0]", "variant")


def json_fields(parsed_json: Column, field_names: Iterable[str]) -> Column:
    """Extract top-level fields from a `parse_json_with_sentinel` result as a struct of variants, null where missing."""
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    return try_variant_get(parsed_json, "$[0]", f"struct<{fields_ddl}>")


def json_value(field: Column, data_type: str) -> Column:
    """Return a field's value if it has the requested type (string or 64-bit integer), otherwise null."""
    # Casting a number from its string form is faster than casting the variant.
    value = field if data_type == "string" else to_json(field)
    return when(has_json_type(field, data_type), value.try_cast(data_type))


def has_json_type(field: Column, data_type: str) -> Column:
    return schema_of_variant(field) == data_type.upper()


def json_type(field: Column) -> Column:
    """Return the standard JSON type name of a field."""
    spark_type = substring_index(schema_of_variant(field), "<", 1)
    return (
        when(spark_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(spark_type))
        .when(spark_type == "VOID", "null")
        .otherwise("number")
    )
