"""The warehouse: a root folder containing one folder per layer, the run log and streaming checkpoints."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession

from gatehouse.schemas import Columns, TableLayout
from gatehouse.session import configure_session
from gatehouse.store.files import Folder
from gatehouse.store.key_index import KeyIndex
from gatehouse.store.run_log import RunLog
from gatehouse.store.scratch import new_scratch_folder
from gatehouse.store.tables import KeyedTable, StoredTable


class Warehouse:
    """Persistent state for all jobs. Reopening the same path lets them resume where they stopped.

    Each layer maps to the catalog database `<name>_<layer>`. The default name is derived from
    the path, so two warehouses never share a database by accident.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, path)
        self.name = (
            name
            or f"gatehouse_{sha256(self.folder.address().encode()).hexdigest()[:12]}"
        )
        self.log = RunLog(self.folder / "audit" / "run_log")
        self._own_writes: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "Warehouse":
        """Open the warehouse at `path`, or create an empty one in the shared scratch folder if no path is given."""
        return cls(spark, path or new_scratch_folder(spark, "warehouse").path)

    def table(self, layout: TableLayout) -> StoredTable:
        folder = self.folder / layout.layer / layout.name
        return StoredTable(
            folder, layout.columns, layout.partition_by, self._own_writes
        )

    def keyed_table(self, layout: TableLayout, key: list[str]) -> KeyedTable:
        return KeyedTable(
            self.folder / layout.layer / layout.name,
            layout.columns,
            key,
            layout.partition_by,
        )

    def index(
        self,
        name: str,
        columns: Columns,
        *tables: StoredTable,
        **derived_columns: Column,
    ) -> KeyIndex:
        return KeyIndex(
            self.folder / "indexes" / name, columns, tables, **derived_columns
        )

    def read(self, layout: TableLayout) -> DataFrame:
        return self.table(layout).read()
