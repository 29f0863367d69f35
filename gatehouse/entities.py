"""The five master data entities, ingested from CSV files and stored as dimensions."""

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Entity:
    """The source schema of a master data entity and its derived table and column names.

    `cells` maps column names to Spark types in CSV field order; the first column is the natural key.
    If `loads_as_one_run` is set, all pending files take effect together at the last file's arrival time;
    otherwise each file takes effect at its own arrival time. If `has_run_table` is set, rows are written
    to a separate table, overwritten on each run, before being appended to the landing history.
    """

    name: str
    cells: dict[str, str]
    required_attributes: tuple[str, ...] = ()
    file_prefix: str = ""
    file_suffix: str = ""
    loads_as_one_run: bool = False
    has_run_table: bool = False

    @property
    def key(self) -> str:
        return next(iter(self.cells))

    @property
    def attributes(self) -> list[str]:
        return list(self.cells)[1:]

    @property
    def required(self) -> list[str]:
        return [self.key, *self.required_attributes]

    @property
    def folder(self) -> str:
        """The inbox subdirectory for the entity's files, also used as its name in audits."""
        return f"{self.name}s"

    @property
    def input_table(self) -> str:
        return f"{self.name}_landing"

    @property
    def dimension(self) -> str:
        return f"dm_{self.name}"

    @property
    def surrogate_key(self) -> str:
        return f"dm_{self.name}_id"

    @property
    def since(self) -> str:
        """The column where other tables store the start time of the referenced dimension version."""
        return f"{self.name}_since"


PERSON = Entity(
    "person",
    {
        "person_key": "string",
        "department_id": "string",
        "position_id": "bigint",
        "name": "string",
        "surname": "string",
        "salary": "bigint",
        "phone": "string",
        "start_date": "date",
        "end_date": "date",
    },
)

DEPARTMENT = Entity(
    "department",
    {
        "department_key": "string",
        "building_id": "bigint",
        "name": "string",
        "description": "string",
        "parent_id": "string",
    },
)

GATE = Entity(
    "gate",
    {
        "gate_key": "bigint",
        "contact_information": "string",
        "state": "string",
        "throughput": "string",
    },
    has_run_table=True,
)

LOCATION = Entity(
    "location",
    {
        "location_key": "string",
        "building_id": "bigint",
        "security_id": "bigint",
        "gate_id": "bigint",
        "room_number": "bigint",
        "floor_number": "bigint",
        "description": "string",
    },
    has_run_table=True,
)

PASSCARD = Entity(
    "passcard",
    {
        "passcard_key": "bigint",
        "person_id": "string",
        "security_id": "bigint",
        "start_date": "bigint",
        "expires_at": "bigint",
    },
    required_attributes=("person_id", "security_id", "start_date"),
    file_prefix="passcards_",
    file_suffix=".csv",
    loads_as_one_run=True,
)

# In dependency order: each entity references only earlier entities or itself.
ENTITIES = (DEPARTMENT, GATE, PERSON, LOCATION, PASSCARD)
