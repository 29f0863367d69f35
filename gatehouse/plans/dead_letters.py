"""Store rejected door messages as dead letters and repair those with unambiguous formatting errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    isnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    transform_values,
    when,
    xxhash64,
)

from gatehouse.functions.parsing import prevent_pushdown, strict_cast
from gatehouse.operators.messages import parse_messages
from gatehouse.schemas import DEAD_LETTERS, MESSAGE_FIELDS, ddl
from gatehouse.sources.tables import InputTables
from gatehouse.store.warehouse import Warehouse
from gatehouse.streaming.landing import land_messages

_LENIENT_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "columnNameOfCorruptRecord": "damaged",
}


def with_repaired_payload(dead_letters: DataFrame) -> DataFrame:
    """Add `repaired_payload`: the message as strict JSON, or null if it would still fail landing validation.

    Only formatting is repaired: single or missing quotes, a numeric id, and an integer written as a
    string or with a zero fractional part. All other fields keep their values, including those not in
    the schema. Missing or truncated data is never inferred.
    """
    parsed = col("read")
    typed_values = {
        name: (
            parsed[name]
            if data_type == "string"
            else strict_cast(regexp_replace(parsed[name], r"\.0+\z", ""), data_type)
        )
        for name, data_type in MESSAGE_FIELDS.items()
        if name != "timestamp"
    }

    def repair_field(field: Column, original_value: Column) -> Column:
        return coalesce(
            *(
                when(field == name, value.cast("variant"))
                for name, value in typed_values.items()
            ),
            original_value,
        )

    # Once parsed as a string, an array, object or boolean id would otherwise look valid.
    has_valid_id = ~parsed["id"].rlike(r"\A([\[{]|(true|false)\z)")
    string_fields = _parse_lenient_json(
        f"struct<{ddl(dict.fromkeys(MESSAGE_FIELDS, 'string'))}>"
    )
    original_fields = _parse_lenient_json("variant").try_cast("map<string, variant>")
    normalized_payload = when(
        has_valid_id, to_json(transform_values(original_fields, repair_field))
    )
    repair_candidates = dead_letters.select(
        struct(*dead_letters.columns).alias("letter"),
        prevent_pushdown(string_fields).alias("read"),
        "payload",
    ).select("letter", prevent_pushdown(normalized_payload).alias("payload"))
    repaired_payload = when(isnull("reason"), col("payload"))
    return parse_messages(repair_candidates).select(
        "letter.*", repaired_payload.alias("repaired_payload")
    )


def passage_dead_letters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each rejected door message with its raw payload and rejection reason, for repair and replay.

    The landing stream is the table's only writer, so this lands pending messages and then reads the table.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    land_messages(warehouse, InputTables(spark, data_dir).stream("passage_messages"))
    return warehouse.read(DEAD_LETTERS)


def dead_letter_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return deduplicated dead letters, with a payload to replay for those with only formatting errors."""
    return with_repaired_payload(
        passage_dead_letters(spark, data_dir, warehouse_dir)
        .drop("id")
        .dropDuplicates(["message_id"])
    )


def _parse_lenient_json(data_type: str) -> Column:
    """Parse the payload leniently, using a trailing sentinel to verify that all of it was consumed."""
    sentinel = xxhash64("payload").cast("string")
    wrapped_payload = concat(
        lit('{"message":'), "payload", lit(',"seal":'), sentinel, lit("}")
    )
    parsed = from_json(
        wrapped_payload,
        f"message {data_type}, seal string, damaged string",
        _LENIENT_JSON_OPTIONS,
    )
    return when(
        isnull(parsed["damaged"]) & (parsed["seal"] == sentinel), parsed["message"]
    )
