"""Inbox for incoming CSV deliveries, backed by a folder of files or a table of their lines.

Both implementations expose a delivery as rows of `file_path`, `line_no`, `arrived_at` and `line_text`,
so a single large file can be validated and loaded in parallel.
"""

import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    url_decode,
    when,
)

from gatehouse.entities import Entity
from gatehouse.operators.deliveries import is_routed_to, filter_lines_by_files
from gatehouse.schemas import INPUT_TABLES, ledger_of
from gatehouse.store.files import Folder
from gatehouse.store.tables import SourceOffset, StoredTable, empty_dataframe

LINE_COLUMNS = INPUT_TABLES["inbox_lines"]

# Upload tools use these names for in-progress files, and Spark skips them.
_HIDDEN_FILE_PATTERN = r"/[_.]|\._COPYING_$"

_FILE_LISTING_TYPE = pa.struct(
    {
        "file_path": pa.string(),
        "size": pa.int64(),
        "arrived_at": pa.timestamp("ms", "UTC"),
    }
)

_MAX_CONCURRENT_MOVES = 16


class Inbox(Protocol):
    def lines(self, entity: Entity) -> DataFrame:
        """Return the lines of the entity's files. The ledger determines which files are still pending."""

    def files_without_lines(self, entity: Entity) -> DataFrame:
        """Return ledger rows for the entity's files that produce no rows in `lines`."""

    def archive(self, entity: Entity, ledger: StoredTable) -> None:
        """Archive files whose ledger outcome is 'loaded' or 'empty' under `processed_<folder>/`."""


class TableInbox:
    """Inbox backed by a table of delivery lines.

    The source table is never modified. Archiving copies a file's lines to a table under `archive_folder`.
    """

    def __init__(self, lines_df: DataFrame, archive_folder: Folder):
        self._lines = lines_df
        self._archive_folder = archive_folder

    def lines(self, entity: Entity) -> DataFrame:
        return self._lines.where(is_routed_to(entity))

    def files_without_lines(self, entity: Entity) -> DataFrame:
        return empty_dataframe(self._lines.sparkSession, ledger_of(entity).columns)

    def archive(self, entity: Entity, ledger: StoredTable) -> None:
        archive_table = self.archived(entity)
        offset = SourceOffset("ledger", ledger.version())
        if not archive_table.has(offset):
            processed_df = ledger.read_written(
                archive_table.mark(offset.source), offset.position
            ).where(_is_processed())
            archive_table.append(
                filter_lines_by_files(self.lines(entity), processed_df), offset
            )

    def archived(self, entity: Entity) -> StoredTable:
        return StoredTable(
            self._archive_folder / f"processed_{entity.folder}", LINE_COLUMNS
        )


class FolderInbox:
    """Inbox backed by one folder of UTF-8 files per entity. A file's modification time is its arrival time.

    The archive is the inbox itself or another folder on the same file system. A file whose name starts
    with `_` or `.` is treated as incomplete: it gets the outcome 'hidden' and is skipped until renamed.
    """

    def __init__(self, spark: SparkSession, path: str, archive_dir: str | None = None):
        self.folder = Folder(spark, path)
        self._archive_folder = Folder(spark, archive_dir or path)

    def lines(self, entity: Entity) -> DataFrame:
        if not self.folder.has(entity.folder):
            return empty_dataframe(self.folder.spark, LINE_COLUMNS)
        lines_df = self._read(entity).select(
            "file_path",
            "arrived_at",
            col("value").alias("line_text"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("read_order"),
        )
        return _with_line_numbers(lines_df).select(*LINE_COLUMNS)

    def files_without_lines(self, entity: Entity) -> DataFrame:
        outcome = when(_is_hidden(), "hidden").when(col("size") == 0, "empty")
        return (
            self._files(entity)
            .withColumns(
                {
                    "completed_at": col("arrived_at"),
                    "outcome": outcome,
                    "first_bad_line": lit(None),
                }
            )
            .withColumns(dict.fromkeys(["records", "bad_records"], lit(0)))
            .where(isnotnull("outcome"))
            .select(*ledger_of(entity).columns)
        )

    def archive(self, entity: Entity, ledger: StoredTable) -> None:
        processed_df = filter_lines_by_files(
            self._files(entity), ledger.read().where(_is_processed())
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    self._put_away, (file.file_path for file in processed_df.collect())
                )
            )

    def _put_away(self, file_path: str) -> None:
        archive_path = f"processed_{file_path}"
        if self._archive_folder.has(archive_path):
            archive_path += f".{uuid.uuid4().hex[:8]}"
        self.folder.move(file_path, archive_path, self._archive_folder)

    def _files(self, entity: Entity) -> DataFrame:
        """List the files currently in the inbox that are routed to the entity."""
        files = (
            list(self.folder.files_below(entity.folder))
            if self.folder.has(entity.folder)
            else []
        )
        file_listing = pa.Table.from_struct_array(pa.array(files, _FILE_LISTING_TYPE))
        return self.folder.spark.createDataFrame(file_listing).where(
            is_routed_to(entity)
        )

    def _read(self, entity: Entity) -> DataFrame:
        return (
            self.folder.spark.read.text(
                (self.folder / entity.folder).path, recursiveFileLookup=True
            )
            .withColumn("file_path", self._relative(col("_metadata.file_path")))
            .withColumn("arrived_at", col("_metadata.file_modification_time"))
            .where(is_routed_to(entity) & ~_is_hidden())
        )

    def _relative(self, uri: Column) -> Column:
        """Return the path relative to the inbox. Strip the prefix by depth, since URI formatting can vary."""
        prefix_depth = sum(
            bool(segment) for segment in self.folder.address().split("/")
        )
        encoded_path = regexp_replace(uri, rf"\A([^/]+/+){{{prefix_depth}}}", "")
        return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _is_hidden() -> Column:
    return col("file_path").rlike(_HIDDEN_FILE_PATTERN)


def _is_processed() -> Column:
    return col("outcome").isin("loaded", "empty")


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add per-file line numbers using block offsets, so no single task has to process a whole file."""
    file_window = Window.partitionBy("file_path").orderBy("block")
    offsets_df = (
        lines_df.groupBy("file_path", "block")
        .count()
        .withColumn("offset", F.sum("count").over(file_window) - col("count"))
    )
    block_window = Window.partitionBy("file_path", "block").orderBy("read_order")
    return (
        lines_df.withColumn("number", row_number().over(block_window))
        .join(offsets_df, ["file_path", "block"])
        .withColumn("line_no", col("offset") + col("number"))
    )
