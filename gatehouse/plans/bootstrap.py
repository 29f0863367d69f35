"""Bootstrap a warehouse: create its layers and empty tables, and seed the static tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, struct

from gatehouse import schemas
from gatehouse.session import run_concurrently
from gatehouse.sources import static
from gatehouse.sources.tables import InputTables
from gatehouse.store.catalog import database_name, register_tables, registered_tables
from gatehouse.store.tables import ONE_TIME_IMPORT_OFFSET
from gatehouse.store.warehouse import Warehouse

LAYERS = ("landing", "staging", "target", "datamart")

# Each static table and the function that loads its seed data.
_SEED_TABLES = (
    (schemas.BUILDINGS, lambda inputs: inputs.read("buildings")),
    (schemas.POSITIONS, lambda inputs: inputs.read("job_positions")),
    (schemas.SECURITY_LEVELS, lambda inputs: inputs.read("security_levels")),
    (schemas.STATUSES, lambda inputs: static.status_dimension(inputs.spark)),
    (schemas.DIRECTIONS, lambda inputs: static.direction_dimension(inputs.spark)),
    (schemas.DATES, lambda inputs: static.date_dimension(inputs.spark)),
    (schemas.TIMES, lambda inputs: static.time_dimension(inputs.spark)),
)


def seed_static_tables(
    warehouse: Warehouse, inputs: InputTables, *only: schemas.TableLayout
) -> None:
    """Seed the given static tables (all by default), skipping any that are already seeded."""
    writes = [
        partial(
            warehouse.table(layout).append,
            load_seed_data(inputs),
            ONE_TIME_IMPORT_OFFSET,
        )
        for layout, load_seed_data in _SEED_TABLES
        if layout in only or not only
    ]
    run_concurrently(warehouse.spark, *writes)


def set_up(warehouse: Warehouse, inputs: InputTables) -> None:
    """Create any missing layers and tables without replacing existing ones."""
    seed_static_tables(warehouse, inputs)
    register_tables(warehouse, schemas.WAREHOUSE_TABLES)


def catalog_row_counts(warehouse: Warehouse) -> DataFrame:
    """Every table that the catalog lists for the warehouse, with its layer and number of rows."""
    spark = warehouse.spark
    labels = {
        f"{database_name(warehouse, layer)}.{name}": struct(
            lit(layer).alias("layer"), lit(name).alias("table_name")
        )
        for layer in LAYERS
        for name in registered_tables(warehouse, layer)
    }
    # Add one placeholder row per table so that empty tables appear in the result.
    placeholder_rows = spark.range(1).select(
        explode(array(*labels.values())).alias("label")
    )
    table_dfs = (
        spark.table(table).select(label.alias("label"))
        for table, label in labels.items()
    )
    counts_df = (
        reduce(DataFrame.union, table_dfs, placeholder_rows).groupBy("label").count()
    )
    return counts_df.select("label.*", (col("count") - 1).alias("row_count"))


def warehouse_bootstrap(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run warehouse setup twice to simulate repeated deployments, and return each table's row count."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    inputs = InputTables(spark, data_dir)
    set_up(warehouse, inputs)
    set_up(warehouse, inputs)
    return catalog_row_counts(warehouse)
