"""Schema definitions for the input tables and all warehouse tables."""

from dataclasses import dataclass, replace

from gatehouse.entities import (
    DEPARTMENT,
    ENTITIES,
    GATE,
    LOCATION,
    PASSCARD,
    PERSON,
    Entity,
)

Columns = dict[str, str]


def ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableLayout:
    """A stored table's layer, name, columns with their Spark types, and optional partition column."""

    layer: str
    name: str
    columns: Columns
    partition_by: str | None = None


# The six fields of a passage message payload.
MESSAGE_FIELDS: Columns = {
    "id": "string",
    "dm_gate_key": "bigint",
    "dm_passcard_key": "bigint",
    "dm_status_id": "bigint",
    "dm_direction_id": "bigint",
    "timestamp": "string",
}

PASSAGE: Columns = {
    "id": "string",
    "dm_gate_key": "bigint",
    "dm_passcard_key": "bigint",
    "dm_status_id": "bigint",
    "dm_direction_id": "bigint",
    "event_ts": "timestamp",
}

_PUBLISHED: Columns = {"published_at": "timestamp"}
_MESSAGE: Columns = {"message_id": "bigint"} | _PUBLISHED
_LOAD_METADATA: Columns = {
    "row_id": "bigint",
    "run_id": "string",
    "loaded_at": "timestamp",
}

# Source file of a landed row, in which case row_id is its line number. Both columns are null for imported rows.
FILE_LINEAGE: Columns = {"arrived_at": "timestamp", "file_path": "string"}

INPUT_TABLES: dict[str, Columns] = {
    "passages": PASSAGE
    | {"dm_status_id": "int", "dm_direction_id": "int"}
    | _PUBLISHED,
    "passage_messages": _MESSAGE | {"payload": "string"},
    "inbox_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "arrived_at": "timestamp",
        "line_text": "string",
    },
    "buildings": {
        "building_id": "bigint",
        "storey": "bigint",
        "country": "string",
        "state": "string",
        "city": "string",
        "street": "string",
        "apartment_number": "string",
    },
    "job_positions": {"position_id": "bigint", "name": "string"},
    "security_levels": {
        "security_id": "bigint",
        "parent_id": "bigint",
        "name": "string",
        "description": "string",
        "biometric_verification": "string",
    },
    **{entity.input_table: _LOAD_METADATA | entity.cells for entity in ENTITIES},
}

_SCD_COLUMNS: Columns = {
    "run_id": "string",
    "version_no": "int",
    "effective_start_date": "timestamp",
    "effective_end_date": "timestamp",
    "last_confirmed_at": "timestamp",
    "current_flag": "string",
    "hash_key": "string",
}

# Derived columns that each dimension adds to the source attributes.
_DERIVED_COLUMNS: dict[Entity, Columns] = {
    DEPARTMENT: {"dm_building_id": "bigint"},
    GATE: {},
    PERSON: {
        "dm_department_id": "string",
        "department_since": "timestamp",
        "prev_department_id": "string",
        "prev_dm_department_id": "string",
        "dm_position_id": "bigint",
        "start_date_id": "int",
        "end_date_id": "int",
    },
    LOCATION: {
        "dm_building_id": "bigint",
        "dm_security_id": "bigint",
        "dm_gate_id": "string",
        "gate_since": "timestamp",
    },
    PASSCARD: {
        "dm_person_id": "string",
        "person_since": "timestamp",
        "dm_security_id": "bigint",
    },
}


def landing_of(entity: Entity) -> TableLayout:
    return TableLayout(
        "landing", entity.dimension, _LOAD_METADATA | entity.cells | FILE_LINEAGE
    )


def run_table_of(entity: Entity) -> TableLayout:
    return TableLayout("landing", f"{entity.dimension}_run", landing_of(entity).columns)


def staging_of(entity: Entity) -> TableLayout:
    columns = landing_of(entity).columns | {"hash_key": "string"}
    return TableLayout("staging", entity.dimension, columns)


def dimension_of(entity: Entity) -> TableLayout:
    columns = (
        {entity.surrogate_key: "string"}
        | entity.cells
        | _DERIVED_COLUMNS[entity]
        | _SCD_COLUMNS
    )
    return TableLayout("target", entity.dimension, columns)


LANDED_PASSAGES = TableLayout("landing", "fk_passage", _MESSAGE | PASSAGE)

FACTS = TableLayout(
    "target",
    "fk_passage",
    {
        "id": "string",
        "dm_gate_key": "bigint",
        "dm_gate_id": "string",
        "gate_since": "timestamp",
        "dm_passcard_key": "bigint",
        "dm_passcard_id": "string",
        "passcard_since": "timestamp",
        "dm_status_id": "bigint",
        "dm_direction_id": "bigint",
        "event_ts": "timestamp",
        "dm_date_id": "int",
        "dm_time_id": "string",
    },
    partition_by="dm_date_id",
)

FACT_ERRORS = TableLayout(
    "target", "error_fk_passage", PASSAGE | _PUBLISHED | {"reasons": "string"}
)

# Staged rows reference dimension versions by start timestamp. The string keys are derived from the row on publish.
_TEXT_KEYS = ("dm_gate_id", "dm_passcard_id", "dm_time_id")
_STAGED_COLUMNS = {
    name: data_type
    for name, data_type in FACTS.columns.items()
    if name not in _TEXT_KEYS
}
STAGED_PASSAGES = TableLayout(
    "staging", "fk_passage", _STAGED_COLUMNS | FACT_ERRORS.columns
)

BUILDINGS = TableLayout("target", "dm_building", INPUT_TABLES["buildings"])
POSITIONS = TableLayout("target", "dm_position", INPUT_TABLES["job_positions"])
SECURITY_LEVELS = TableLayout("target", "dm_security", INPUT_TABLES["security_levels"])

STATUSES = TableLayout(
    "target", "cl_status", {"id": "int", "status_code": "int", "description": "string"}
)

DIRECTIONS = TableLayout("target", "cl_direction", {"id": "int", "value": "string"})

DATES = TableLayout(
    "target",
    "dm_date",
    {
        "id": "int",
        "year": "int",
        "month": "int",
        "day": "int",
        "quarter": "int",
        "month_name": "string",
        "week_day": "int",
        "day_name": "string",
        "day_is_weekday": "int",
    },
)

TIMES = TableLayout(
    "target",
    "dm_time",
    {"id": "string", "hours": "int", "minutes": "int", "seconds": "int"},
)

# Data marts are stored by business key. Attributes of the gate's current version are joined at read time.
THROUGHPUT_MART = TableLayout(
    "datamart",
    "throughput_datamart",
    {
        "gate_key": "bigint",
        "minute_start": "timestamp",
        "throughput": "bigint",
        "dm_date_id": "int",
    },
    partition_by="dm_date_id",
)

GATE_ANALYSIS_MART = TableLayout(
    "datamart",
    "gate_analysis_datamart",
    {
        "gate_key": "bigint",
        "dm_date_id": "int",
        "passages": "bigint",
        "entries": "bigint",
        "exits": "bigint",
        "granted": "bigint",
        "denied": "bigint",
        "cards": "bigint",
        "denied_share": "double",
    },
    partition_by="dm_date_id",
)

# Tables in the landing, staging, target and datamart layers. The audit tables below are created on first write.
WAREHOUSE_TABLES = (
    *(
        layout_of(entity)
        for layout_of in (landing_of, staging_of, dimension_of)
        for entity in ENTITIES
    ),
    LANDED_PASSAGES,
    STAGED_PASSAGES,
    FACTS,
    FACT_ERRORS,
    BUILDINGS,
    POSITIONS,
    SECURITY_LEVELS,
    STATUSES,
    DIRECTIONS,
    DATES,
    TIMES,
    THROUGHPUT_MART,
    GATE_ANALYSIS_MART,
)

DEAD_LETTERS = TableLayout(
    "audit",
    "dead_letters",
    _MESSAGE | {"id": "string", "reason": "string", "payload": "string"},
)


def ledger_of(entity: Entity) -> TableLayout:
    """Return the layout of the audit table that records every processed file, whether or not it loaded."""
    columns = {
        "file_path": "string",
        "arrived_at": "timestamp",
        "completed_at": "timestamp",
        "records": "bigint",
        "bad_records": "bigint",
        "first_bad_line": "bigint",
        "outcome": "string",
    }
    return TableLayout("audit", f"{entity.name}_files", columns)


def lenient_layout_of(layout: TableLayout) -> TableLayout:
    """Return the lenient variant of a landing table or ledger layout.

    It also accepts valid records from failed files and has no downstream consumers.
    """
    return replace(layout, name=f"{layout.name}_lenient")


def quarantine_of(entity: Entity) -> TableLayout:
    """Return the layout of the quarantine table that stores an entity's invalid records as raw lines."""
    columns = INPUT_TABLES["inbox_lines"] | {"reason": "string"}
    return TableLayout("audit", f"{entity.name}_quarantine", columns)


AUDIT_TABLES = (DEAD_LETTERS, *map(ledger_of, ENTITIES), *map(quarantine_of, ENTITIES))
