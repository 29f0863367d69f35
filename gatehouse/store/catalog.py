"""Register warehouse tables in the Spark catalog so they can be queried with SQL."""

from collections.abc import Iterable
from functools import partial

from gatehouse.schemas import AUDIT_TABLES, WAREHOUSE_TABLES, TableLayout, ddl
from gatehouse.session import run_concurrently
from gatehouse.store.files import sql_literal
from gatehouse.store.tables import StoredTable
from gatehouse.store.warehouse import Warehouse


def database_name(warehouse: Warehouse, layer: str) -> str:
    return f"`{warehouse.name}_{layer}`"


def register_tables(warehouse: Warehouse, layouts: Iterable[TableLayout]) -> None:
    """Create each layer's database and tables if they do not exist.

    The tables are external and partitioned by write batch. Each call syncs the catalog with the live
    partitions; data files are never modified.
    """
    spark = warehouse.spark
    layouts = list(layouts)
    existing_tables = {}
    for layer in dict.fromkeys(layout.layer for layout in layouts):
        location = sql_literal((warehouse.folder / layer).address())
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database_name(warehouse, layer)} LOCATION {location}"
        )
        existing_tables[layer] = registered_tables(warehouse, layer)

    def register_table(layout: TableLayout) -> None:
        qualified_name = f"{database_name(warehouse, layout.layer)}.{layout.name}"
        if layout.name not in existing_tables[layout.layer]:
            _create_table(qualified_name, warehouse.table(layout))
        _sync_partitions(qualified_name, warehouse.table(layout))

    run_concurrently(spark, *(partial(register_table, layout) for layout in layouts))


def registered_tables(warehouse: Warehouse, layer: str) -> list[str]:
    """Return the names of a layer's tables in the catalog, excluding temporary views."""
    tables = warehouse.spark.sql(
        f"SHOW TABLES IN {database_name(warehouse, layer)}"
    ).collect()
    return [table.tableName for table in tables if not table.isTemporary]


def create_views(warehouse: Warehouse) -> None:
    """Create temporary views for the current snapshot of each table and for the run log.

    Landing and staging views are prefixed with their layer to avoid name collisions with the target layer.
    """
    for layout in (*WAREHOUSE_TABLES, *AUDIT_TABLES):
        prefix = f"{layout.layer}_" if layout.layer in ("landing", "staging") else ""
        warehouse.read(layout).createOrReplaceTempView(prefix + layout.name)
    warehouse.log.read().createOrReplaceTempView("run_log")


def _create_table(qualified_name: str, table: StoredTable) -> None:
    partition_columns = ", ".join(filter(None, ["batch", table.partition_by]))
    table.folder.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({ddl(table.columns)}, batch string) USING parquet "
        f"PARTITIONED BY ({partition_columns}) LOCATION {sql_literal(table.folder.address())}"
    )


def _sync_partitions(qualified_name: str, table: StoredTable) -> None:
    if not table.version():
        return
    spark = table.folder.spark
    live_paths = set(table.live_paths())
    catalog_paths = {
        row.partition
        for row in spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
    }
    if live_paths - catalog_paths:
        spark.sql(
            f"ALTER TABLE {qualified_name} ADD {' '.join(map(_partition_spec, live_paths - catalog_paths))}"
        )
    if catalog_paths - live_paths:
        spark.sql(
            f"ALTER TABLE {qualified_name} DROP {', '.join(map(_partition_spec, catalog_paths - live_paths))}"
        )


def _partition_spec(path: str) -> str:
    pairs = (segment.split("=") for segment in path.split("/"))
    return (
        "PARTITION ("
        + ", ".join(f"{column} = {sql_literal(value)}" for column, value in pairs)
        + ")"
    )
