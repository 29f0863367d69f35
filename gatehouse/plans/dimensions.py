"""Load the five SCD Type 2 dimensions: inbox, landing, staging, target, archive.

Each step processes any pending output of the previous step, so an interrupted run is completed by
the next one and no file is loaded twice.
"""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.entities import DEPARTMENT, GATE, LOCATION, PASSCARD, PERSON, Entity
from gatehouse.operators.facts import Dimensions
from gatehouse.operators.history import (
    END,
    START,
    find_invalid_history_keys,
    merge_versions,
    versions,
    with_hash,
    with_surrogate_key,
)
from gatehouse.operators.lookups import lookup
from gatehouse.plans.bootstrap import seed_static_tables
from gatehouse.plans.dimension_links import (
    DIMENSION_FOREIGN_KEYS,
    STATIC_FOREIGN_KEYS,
    find_keys_with_stale_references,
    referenced_tables,
    with_foreign_keys,
)
from gatehouse.plans.intake import land_files, open_inbox
from gatehouse.schemas import dimension_of, landing_of, ledger_of, staging_of
from gatehouse.session import run_concurrently
from gatehouse.sources.imports import import_table
from gatehouse.sources.inbox import Inbox
from gatehouse.sources.tables import InputTables
from gatehouse.store.run_log import Run
from gatehouse.store.scratch import materialize, temporary_table
from gatehouse.store.tables import SourceOffset, empty_dataframe
from gatehouse.store.warehouse import Warehouse

_VERSION_COLUMNS = (START, END, "current_flag", "hash_key")


def load_dimension(
    warehouse: Warehouse, entity: Entity, inbox: Inbox, max_files: int | None = None
) -> None:
    """Load an entity's pending files into its dimension and archive them.

    Files are applied oldest first, but merged in a single pass. A file with an invalid record is
    logged and left in the inbox without blocking later files.
    """
    land_deliveries(warehouse, entity, inbox, max_files)
    merge_and_archive(warehouse, entity, inbox)


def land_deliveries(
    warehouse: Warehouse, entity: Entity, inbox: Inbox, max_files: int | None = None
) -> None:
    """Ingest pending files into the landing table. This first load phase depends on no other table."""
    with warehouse.log.new_run(f"land_{entity.folder}").step("land") as metrics:
        metrics.update(land_files(warehouse, entity, inbox, max_files))


def merge_and_archive(warehouse: Warehouse, entity: Entity, inbox: Inbox) -> None:
    """Merge landed rows and archive their files. This second load phase requires the referenced tables."""
    run = warehouse.log.new_run(f"merge_{entity.folder}")
    merge_landed_rows(warehouse, entity, run)
    with run.step("archive"):
        inbox.archive(entity, warehouse.table(ledger_of(entity)))


def merge_landed_rows(warehouse: Warehouse, entity: Entity, run: Run) -> None:
    """Stage the rows landed since the last merge and merge them into the dimension.

    Only staged keys and keys with stale references to other tables are merged. All other versions
    are copied unchanged. Late-arriving rows may split an existing version, so if there are any, the
    affected keys are rebuilt from their landed rows.
    """
    landing = warehouse.table(landing_of(entity))
    staging = warehouse.table(staging_of(entity))
    dimension = warehouse.table(dimension_of(entity))
    offset = SourceOffset("landing", landing.version())
    foreign_key_marker = _foreign_key_marker_name(warehouse, entity)
    dimension_exists = dimension.version() > 0
    has_new_rows = landing.has_grown(dimension.mark(offset.source))
    existing_df = dimension.read()
    staged_df = empty_dataframe(warehouse.spark, staging.columns)
    if has_new_rows:
        with run.step("stage") as metrics:
            new_rows = landing.read_written(dimension.mark("landing"), offset.position)
            metrics["rows"] = staging.overwrite(with_hash(new_rows, entity))
        staged_df = staging.read()

    affected_keys = staged_df.select(entity.key)
    if (
        dimension_exists
        and referenced_tables(entity)
        and not dimension.folder.has(foreign_key_marker)
    ):
        affected_keys = affected_keys.union(
            find_keys_with_stale_references(existing_df, entity, warehouse)
        )
    if has_new_rows or not affected_keys.isEmpty():
        with run.step("merge") as metrics, ExitStack() as stack:
            affected_df = unaffected_df = existing_df
            if dimension_exists:
                # With a known table size, Spark can broadcast a small key set and avoid shuffling the dimension.
                affected_keys = stack.enter_context(
                    temporary_table(affected_keys.distinct(), f"keys-{entity.name}")
                )
                affected_df, unaffected_df = (
                    existing_df.join(affected_keys, entity.key, how)
                    for how in ("left_semi", "left_anti")
                )
            metrics["out_of_order"] = dimension_exists and _has_late_rows(
                staged_df, affected_df
            )
            if metrics["out_of_order"]:
                landed_df = lookup(
                    landing.read(version=offset.position),
                    affected_keys,
                    entity.key,
                    "left_semi",
                )
                affected_df, staged_df = affected_df.limit(0), with_hash(
                    landed_df, entity
                )
            merged_df = with_foreign_keys(
                merge_versions(affected_df, staged_df, entity), entity, warehouse
            )
            updated_df = merged_df.select(*dimension.columns).unionByName(unaffected_df)
            metrics["versions"] = dimension.overwrite(
                updated_df, offset if has_new_rows else None
            )
    dimension.folder.note(foreign_key_marker)


def rebuild_dimension(warehouse: Warehouse, entity: Entity) -> None:
    """Fully rebuild a dimension from all landed rows.

    Versions and surrogate keys match those produced by incremental loads. Readers see the old
    dimension until the new one is complete and validated.
    """
    landing = warehouse.table(landing_of(entity))
    dimension = warehouse.table(dimension_of(entity))
    offset = SourceOffset("landing", landing.version())
    staged_df = with_hash(landing.read(version=offset.position), entity)
    rebuilt_df = with_foreign_keys(
        merge_versions(dimension.read().limit(0), staged_df, entity), entity, warehouse
    )
    with temporary_table(rebuilt_df, f"rebuild-{entity.name}") as candidate_df:
        if invalid_row := find_invalid_history_keys(candidate_df, entity.key).first():
            raise ValueError(
                f"the rebuilt history of {entity.name} {invalid_row[0]} is not sound"
            )
        dimension.overwrite(candidate_df, None if dimension.has(offset) else offset)


def import_landed_rows(
    warehouse: Warehouse, inputs: InputTables, entity: Entity
) -> None:
    """Take over the input's landed rows that the warehouse does not have yet."""
    import_table(warehouse, inputs, entity.input_table, landing_of(entity))


def import_and_land(
    warehouse: Warehouse, inputs: InputTables, entity: Entity, inbox: Inbox
) -> None:
    """Update an entity's landing table from the input's landed rows and the pending files."""
    import_landed_rows(warehouse, inputs, entity)
    land_deliveries(warehouse, entity, inbox)


def import_dimension(warehouse: Warehouse, inputs: InputTables, entity: Entity) -> None:
    """Update a dimension from the input's landed rows without processing the inbox."""
    import_landed_rows(warehouse, inputs, entity)
    merge_landed_rows(
        warehouse, entity, warehouse.log.new_run(f"merge_{entity.folder}")
    )


def stored_dimensions(warehouse: Warehouse) -> Dimensions:
    """Return a function that reads the current state of an entity's dimension on each call."""
    return lambda entity: warehouse.read(dimension_of(entity))


def build_dimensions_from_landing(
    inputs: InputTables, *reused_entities: Entity
) -> Dimensions:
    """Build dimensions from the input's landed rows, with the same surrogate keys as a regular load.

    Dimensions in `reused_entities` are materialized so that they are computed only once.
    """

    def build_history(entity: Entity) -> DataFrame:
        return with_surrogate_key(versions(inputs.landed(entity), entity), entity)

    materialized_dfs = run_concurrently(
        inputs.spark,
        *(partial(materialize, build_history(entity)) for entity in reused_entities),
    )
    cache = dict(zip(reused_entities, materialized_dfs, strict=True))
    return lambda entity: cache[entity] if entity in cache else build_history(entity)


def person_dimension_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Load pending person files and return every version, with the previous department."""
    return _import_and_load_dimension(
        PERSON, spark, data_dir, warehouse_dir, inbox_dir, archive_dir
    ).select(
        "dm_person_id",
        "person_key",
        "department_id",
        "prev_department_id",
        "department_since",
        "position_id",
        "name",
        "surname",
        "salary",
        "phone",
        "start_date",
        "start_date_id",
        "end_date",
        "end_date_id",
        *_VERSION_COLUMNS,
    )


def department_dimension_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Load pending department files and return every version, with its building if known."""
    return _import_and_load_dimension(
        DEPARTMENT, spark, data_dir, warehouse_dir, inbox_dir, archive_dir
    ).select(
        "dm_department_id",
        "department_key",
        "dm_building_id",
        "name",
        "description",
        "parent_id",
        *_VERSION_COLUMNS,
    )


def gate_dimension_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Load pending gate files and return every version."""
    gates = _import_and_load_dimension(
        GATE, spark, data_dir, warehouse_dir, inbox_dir, archive_dir
    )
    return gates.select("dm_gate_id", *GATE.cells, *_VERSION_COLUMNS)


def location_dimension_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Load pending location files and return every version, with its building, security level and gate."""
    return _import_and_load_dimension(
        LOCATION, spark, data_dir, warehouse_dir, inbox_dir, archive_dir
    ).select(
        "dm_location_id",
        "location_key",
        "dm_building_id",
        "dm_security_id",
        "gate_id",
        "gate_since",
        "room_number",
        "floor_number",
        "description",
        *_VERSION_COLUMNS,
    )


def passcard_dimension_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Load all pending passcard files in one run and return every version, with the cardholder's version."""
    return _import_and_load_dimension(
        PASSCARD, spark, data_dir, warehouse_dir, inbox_dir, archive_dir
    ).select(
        "dm_passcard_id",
        "passcard_key",
        "person_id",
        "person_since",
        "security_id",
        "start_date",
        "expires_at",
        *_VERSION_COLUMNS,
    )


def person_staging_hash(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite person staging with all landed rows and return the hash of each row's attributes."""
    staging = Warehouse.at(spark, warehouse_dir).table(staging_of(PERSON))
    staging.overwrite(with_hash(InputTables(spark, data_dir).landed(PERSON), PERSON))
    return staging.read().select("row_id", "person_key", "hash_key")


def person_history_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the person dimension from all landed runs, then validate, publish and return it."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    import_landed_rows(warehouse, InputTables(spark, data_dir), PERSON)
    rebuild_dimension(warehouse, PERSON)
    return warehouse.read(dimension_of(PERSON)).select(
        "dm_person_id",
        "person_key",
        "version_no",
        "run_id",
        *PERSON.attributes,
        START,
        END,
        "last_confirmed_at",
        "current_flag",
    )


def _import_and_load_dimension(
    entity: Entity,
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    inbox_dir: str | None,
    archive_dir: str | None,
) -> DataFrame:
    """Import a dimension's history and referenced tables, then load its pending files."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    inputs = InputTables(spark, data_dir)
    inbox = open_inbox(warehouse, inputs, inbox_dir, archive_dir)
    run_concurrently(
        spark,
        partial(import_and_land, warehouse, inputs, entity, inbox),
        *(
            partial(import_dimension, warehouse, inputs, referenced_entity)
            for referenced_entity in DIMENSION_FOREIGN_KEYS[entity].values()
        ),
        *(
            partial(seed_static_tables, warehouse, inputs, table)
            for table in STATIC_FOREIGN_KEYS[entity].values()
        ),
    )
    merge_and_archive(warehouse, entity, inbox)
    return warehouse.read(dimension_of(entity))


def _foreign_key_marker_name(warehouse: Warehouse, entity: Entity) -> str:
    """Return the marker name that records foreign keys as resolved against the current referenced table versions."""
    return "_linked" + "".join(
        f"-{warehouse.table(layout).version()}" for layout in referenced_tables(entity)
    )


def _has_late_rows(staged_df: DataFrame, existing_df: DataFrame) -> bool:
    """Return whether any staged row was loaded at or before the latest existing `last_confirmed_at`."""
    timestamps = staged_df.select("loaded_at").unionByName(
        existing_df.select("last_confirmed_at"), allowMissingColumns=True
    )
    return bool(
        timestamps.agg(F.min("loaded_at") <= F.max("last_confirmed_at")).first()[0]
    )
