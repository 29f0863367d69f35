"""Parse door messages into typed fields and assign a rejection reason to invalid ones."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from gatehouse.functions.parsing import (
    prevent_pushdown,
    is_single_json_object,
    json_fields,
    json_value,
    parse_json_with_sentinel,
    strict_cast,
)
from gatehouse.schemas import MESSAGE_FIELDS


def with_document(messages: DataFrame) -> DataFrame:
    """Add `document` using `parse_json_with_sentinel`; null unless the payload is a single strict JSON object."""
    payload = col("payload")
    document = col("document")
    parsed = messages.withColumn(
        "document", prevent_pushdown(parse_json_with_sentinel(payload))
    )
    return parsed.withColumn(
        "document", when(is_single_json_object(payload, document), document)
    )


def with_declared_fields(messages: DataFrame) -> DataFrame:
    """Add `fields`, the raw values of the six declared fields; null if the payload is not a JSON object."""
    fields = prevent_pushdown(json_fields(col("document"), MESSAGE_FIELDS))
    return with_document(messages).withColumn("fields", fields).drop("document")


def parse_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse messages into passage columns and add a rejection `reason`, which is null for valid messages.

    Fields of the wrong JSON type are treated as missing and unknown fields are ignored. A message
    requires a non-empty ID and non-zero gate and card keys. Other missing values are handled by the
    fact load, which has access to the dimensions. With `strict`, all six declared fields are required,
    as with broker-side schema validation, and a message missing one is rejected as 'schema'.
    """
    values = {
        name: json_value(col("fields")[name], data_type)
        for name, data_type in MESSAGE_FIELDS.items()
    }
    reason = (
        when(isnull("fields"), "malformed")
        .when(coalesce("id", lit("")) == "", "id")
        .when(coalesce("dm_gate_key", lit(0)) == 0, "gate")
        .when(coalesce("dm_passcard_key", lit(0)) == 0, "passcard")
    )
    if strict:
        reason = reason.when(reduce(or_, map(isnull, MESSAGE_FIELDS)), "schema")
    return (
        with_declared_fields(messages)
        .withColumns(values)
        .withColumns(
            {"event_ts": strict_cast(col("timestamp"), "timestamp"), "reason": reason}
        )
        .drop("fields", "timestamp")
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(isnull("reason"))


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(isnotnull("reason"))
