"""Foreign key resolution for dimension versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from gatehouse import schemas
from gatehouse.entities import DEPARTMENT, GATE, LOCATION, PASSCARD, PERSON, Entity
from gatehouse.functions.codes import last_valid_day
from gatehouse.functions.keys import date_id
from gatehouse.operators.history import END, START, with_previous_values
from gatehouse.operators.lookups import lookup_as_of
from gatehouse.store.warehouse import Warehouse

# Attributes that reference a static table.
STATIC_FOREIGN_KEYS: dict[Entity, dict[str, schemas.TableLayout]] = {
    DEPARTMENT: {"building_id": schemas.BUILDINGS},
    GATE: {},
    PERSON: {"position_id": schemas.POSITIONS},
    LOCATION: {
        "building_id": schemas.BUILDINGS,
        "security_id": schemas.SECURITY_LEVELS,
    },
    PASSCARD: {"security_id": schemas.SECURITY_LEVELS},
}

# Attributes that reference another dimension's business key.
DIMENSION_FOREIGN_KEYS: dict[Entity, dict[str, Entity]] = {
    DEPARTMENT: {},
    GATE: {},
    PERSON: {"department_id": DEPARTMENT},
    LOCATION: {"gate_id": GATE},
    PASSCARD: {"person_id": PERSON},
}


def referenced_tables(entity: Entity) -> list[schemas.TableLayout]:
    return [
        *STATIC_FOREIGN_KEYS[entity].values(),
        *map(schemas.dimension_of, DIMENSION_FOREIGN_KEYS[entity].values()),
    ]


def find_keys_with_stale_references(
    existing_df: DataFrame, entity: Entity, warehouse: Warehouse
) -> DataFrame:
    """Return the business keys of versions with stale foreign keys, e.g. after referenced rows arrive late."""
    foreign_keys = struct(
        *(f"dm_{column}" for column in STATIC_FOREIGN_KEYS[entity]),
        *(
            referenced_entity.surrogate_key
            for referenced_entity in DIMENSION_FOREIGN_KEYS[entity].values()
        ),
    )
    references_df = existing_df.select(
        entity.key,
        START,
        *STATIC_FOREIGN_KEYS[entity],
        *DIMENSION_FOREIGN_KEYS[entity],
        foreign_keys.alias("stored"),
    )
    return (
        _resolve_foreign_keys(references_df, entity, warehouse)
        .where(foreign_keys != col("stored"))
        .select(entity.key)
    )


def with_foreign_keys(
    history: DataFrame, entity: Entity, warehouse: Warehouse
) -> DataFrame:
    """Add the dimension's foreign keys and derived columns to an entity's versions.

    References to other dimensions are resolved as of each version's start time. An unmatched
    reference produces a null foreign key and never drops the row.
    """
    history = _resolve_foreign_keys(history, entity, warehouse)
    if entity is PERSON:
        previous_columns = {
            "department_id": "prev_department_id",
            "dm_department_id": "prev_dm_department_id",
        }
        return with_previous_values(
            history, PERSON.key, "department_id", previous_columns
        ).withColumns(
            {"start_date_id": date_id("start_date"), "end_date_id": date_id("end_date")}
        )
    if entity is PASSCARD:
        return history.withColumn("expires_at", last_valid_day())
    return history


def _resolve_foreign_keys(
    history: DataFrame, entity: Entity, warehouse: Warehouse
) -> DataFrame:
    for column, layout in STATIC_FOREIGN_KEYS[entity].items():
        lookup_df = warehouse.read(layout).select(
            column, col(column).alias(f"dm_{column}")
        )
        history = history.join(lookup_df, column, "left")
    for column, referenced_entity in DIMENSION_FOREIGN_KEYS[entity].items():
        referenced_versions = warehouse.read(
            schemas.dimension_of(referenced_entity)
        ).select(
            col(referenced_entity.key).alias(column),
            referenced_entity.surrogate_key,
            col(START).alias(referenced_entity.since),
            START,
            END,
        )
        history = lookup_as_of(history, referenced_versions, column, at=START)
    return history
