"""Schema validation and schema drift reports for messages published to the topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    is_variant_null,
    isnull,
    map_entries,
    transform_values,
    when,
)

from gatehouse.functions.parsing import (
    prevent_pushdown,
    has_json_type,
    json_object,
    json_type,
)
from gatehouse.functions.times import utc_date
from gatehouse.operators.messages import with_declared_fields, with_document
from gatehouse.operators.skew import ensure_min_parallelism
from gatehouse.schemas import MESSAGE_FIELDS
from gatehouse.sources.tables import InputTables

_VALIDATION_RESULTS = ("unreadable", "missing", "wrong_type", "valid")


def message_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by validation result for each publish date and declared field.

    Only types are checked, so zeros, empty strings and impossible timestamps all count as valid.
    """
    validation_results = (
        with_declared_fields(
            ensure_min_parallelism(
                InputTables(spark, data_dir).read("passage_messages")
            )
        )
        .select(
            "message_id",
            utc_date("published_at").alias("publish_date"),
            *(
                _validate_field(name, data_type).alias(name)
                for name, data_type in MESSAGE_FIELDS.items()
            ),
        )
        .distinct()
    )
    return (
        validation_results.unpivot(
            "publish_date", list(MESSAGE_FIELDS), "field_name", "finding"
        )
        .groupBy("publish_date", "field_name")
        .agg(
            *(
                count_if(col("finding") == result).alias(result)
                for result in _VALIDATION_RESULTS
            )
        )
    )


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and first and last publish times for each observed top-level field and JSON type."""
    documents = with_document(
        ensure_min_parallelism(InputTables(spark, data_dir).read("passage_messages"))
    )
    fields = json_object(col("document")).try_cast("map<string, variant>")
    field_types = map_entries(
        transform_values(fields, lambda _, value: json_type(value))
    )
    return (
        documents.select(
            "message_id", "published_at", prevent_pushdown(field_types).alias("types")
        )
        .distinct()
        .select("published_at", inline("types").alias("field_name", "json_type"))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*MESSAGE_FIELDS))
    )


def _validate_field(name: str, data_type: str) -> Column:
    field = col("fields")[name]
    return (
        when(isnull("fields"), "unreadable")
        .when(isnull(field) | is_variant_null(field), "missing")
        .when(~has_json_type(field, data_type), "wrong_type")
        .otherwise("valid")
    )
