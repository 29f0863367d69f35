"""Load audits: row counts per dimension load, and passage processing status per gate."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    when,
)

from gatehouse.entities import ENTITIES, GATE, Entity
from gatehouse.functions.keys import row_hash
from gatehouse.operators.history import START, load_order
from gatehouse.plans.marts import gate_analysis_mart, throughput_mart
from gatehouse.schemas import FACT_ERRORS, FACTS, TableLayout, dimension_of
from gatehouse.sources.tables import InputTables
from gatehouse.store.warehouse import Warehouse

DIMENSION_RUNS = TableLayout(
    "audit",
    "dimension_runs",
    {
        "entity": "string",
        "loaded_at": "timestamp",
        "rows_read": "bigint",
        "keyless_rows": "bigint",
        "superseded_rows": "bigint",
        "new_keys": "bigint",
        "changed_keys": "bigint",
        "same_keys": "bigint",
    },
)


def dimension_run_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify the rows of every dimension load and write the counts to the audit table.

    A row has a null key, is superseded by a later row in the same load, or represents a new, changed or
    unchanged key. A delivery that was loaded twice appears as a load in which every key is unchanged.
    """
    inputs = InputTables(spark, data_dir)

    def read_row_hashes(entity: Entity) -> DataFrame:
        return inputs.landed(entity).select(
            lit(entity.folder).alias("entity"),
            col(entity.key).cast("string").alias("key"),
            "loaded_at",
            load_order().alias("load_order"),
            row_hash(entity.attributes).alias("hash_key"),
        )

    has_key = isnotnull("key")
    counts = (
        reduce(DataFrame.union, map(read_row_hashes, ENTITIES))
        .groupBy("entity", "key", "loaded_at")
        .agg(
            count("*").alias("rows"), max_by("hash_key", "load_order").alias("hash_key")
        )
        .withColumn(
            "before",
            lag("hash_key").over(
                Window.partitionBy("entity", "key").orderBy("loaded_at")
            ),
        )
        .groupBy("entity", "loaded_at")
        .agg(
            F.sum("rows").alias("rows_read"),
            F.sum(when(has_key, 0).otherwise(col("rows"))).alias("keyless_rows"),
            F.sum(when(has_key, col("rows") - 1).otherwise(0)).alias("superseded_rows"),
            count_if(has_key & isnull("before")).alias("new_keys"),
            count_if(has_key & (col("before") != col("hash_key"))).alias(
                "changed_keys"
            ),
            count_if(has_key & (col("before") == col("hash_key"))).alias("same_keys"),
        )
    )
    audit_table = Warehouse.at(spark, warehouse_dir).table(DIMENSION_RUNS)
    audit_table.overwrite(counts)
    return audit_table.read()


def gate_status(warehouse: Warehouse) -> DataFrame:
    """Return `facts` and `errors` counts and metrics from both marts for each gate with a loaded passage.

    `minutes` and `peak_throughput` come from the throughput mart, and `gate_since` is the start of the gate version it
    references. `card_days` and `rated_throughput` come from the analysis mart. Each is null until its mart has the gate.
    """

    def count_by_gate(layout: TableLayout, output_column: str) -> DataFrame:
        return (
            warehouse.read(layout)
            .groupBy(col("dm_gate_key").alias("gate_key"))
            .agg(count("*").alias(output_column))
        )

    version_starts = warehouse.read(dimension_of(GATE)).select(
        "dm_gate_id", col(START).alias("gate_since")
    )
    throughput_metrics = (
        throughput_mart(warehouse)
        .groupBy("gate_key", "dm_gate_id")
        .agg(count("*").alias("minutes"), F.max("throughput").alias("peak_throughput"))
        .join(version_starts, "dm_gate_id", "left")
        .drop("dm_gate_id")
    )
    analysis_metrics = (
        gate_analysis_mart(warehouse)
        .groupBy("gate_key", "rated_throughput")
        .agg(F.sum("cards").alias("card_days"))
    )
    return (
        count_by_gate(FACTS, "facts")
        .join(count_by_gate(FACT_ERRORS, "errors"), "gate_key", "full")
        .fillna(0, ["facts", "errors"])
        .join(throughput_metrics, "gate_key", "left")
        .join(analysis_metrics, "gate_key", "left")
    )
