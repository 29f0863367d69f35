"""Read input tables from a data folder using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_millis

from gatehouse import schemas
from gatehouse.entities import ENTITIES, Entity
from gatehouse.session import configure_session
from gatehouse.store.files import Folder, escape_glob
from gatehouse.store.tables import StoredTable
from gatehouse.store.warehouse import Warehouse

# Config key and default for the maximum input bytes per micro-batch. Remaining input is deferred to the next batch.
MAX_BATCH_BYTES_SETTING = "spark.gatehouse.maxBytesPerBatch"
DEFAULT_MAX_BATCH_BYTES = 2**40

# Maps each input table to the warehouse table it is loaded into.
_WAREHOUSE_TABLES = {
    "passages": schemas.LANDED_PASSAGES,
    "buildings": schemas.BUILDINGS,
    "job_positions": schemas.POSITIONS,
    "security_levels": schemas.SECURITY_LEVELS,
    **{entity.input_table: schemas.landing_of(entity) for entity in ENTITIES},
}


class InputTables:
    """Reader for a folder that stores each table as a Parquet file or folder named `<table>.parquet`.

    If the path points to a loaded warehouse, its landing layer is read instead. This lets every report
    run against either an export or the live warehouse.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, path)

    def read(self, table_name: str) -> DataFrame:
        if landing_table := self._landing_table(table_name):
            return landing_table.read()
        reader = self.spark.read.schema(schemas.ddl(schemas.INPUT_TABLES[table_name]))
        return reader.parquet(f"{self.folder.path}/{table_name}.parquet")

    def files(self, table_name: str) -> DataFrame:
        """List the `path`, `length` and `modified` time of a table's files without opening them."""
        if landing_table := self._landing_table(table_name):
            paths = [
                (landing_table.folder / path).path
                for path in landing_table.live_paths()
            ]
        else:
            paths = [f"{self.folder.path}/{table_name}.parquet"]
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        return files_df.select(
            "path", "length", unix_millis("modificationTime").alias("modified")
        )

    def passages(self) -> DataFrame:
        """Return the landed door events, including redeliveries."""
        return self.read("passages")

    def landed(self, entity: Entity) -> DataFrame:
        """Return all loaded records for an entity, using the landing layer schema."""
        df = self.read(entity.input_table)
        missing_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in schemas.FILE_LINEAGE.items()
            if name not in df.columns
        }
        return df.withColumns(missing_columns)

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a stream that processes each file once, including files added later."""
        if not self.folder.has(f"{table_name}.parquet"):
            raise FileNotFoundError(f"{self.folder.path} has no table {table_name}")
        # Use a glob so the path can match a single file; a plain path would have to be a folder.
        pattern = f"{escape_glob(self.folder.path)}/{{{table_name}.parquet}}"
        return (
            self.spark.readStream.schema(schemas.ddl(schemas.INPUT_TABLES[table_name]))
            .option(
                "maxBytesPerTrigger",
                self.spark.conf.get(
                    MAX_BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES)
                ),
            )
            .option("maxFileAge", "36500d")
            .parquet(pattern)
        )

    def _landing_table(self, table_name: str) -> StoredTable | None:
        if table_name in _WAREHOUSE_TABLES and self.folder.has("landing"):
            return Warehouse(self.spark, self.folder.path).table(
                _WAREHOUSE_TABLES[table_name]
            )
        return None
