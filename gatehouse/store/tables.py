"""Parquet tables with atomic, idempotent writes.

Plain Parquet has no transactions, and overwriting a folder in place loses the table if the job fails
midway. Each write therefore goes to a new versioned folder and is committed only once Spark writes
its `_SUCCESS` file. Readers never see partial writes, a job can read the table it is overwriting, and
a failed attempt leaves only an uncommitted folder that readers ignore.
"""

import json
from collections.abc import Iterable
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, substring_index

from gatehouse.schemas import Columns, ddl
from gatehouse.store.files import Folder

APPEND = "append"
OVERWRITE = "overwrite"
OVERWRITE_PARTITIONS = "partitions"


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


def distinct_days(rows: DataFrame, day: Column | str = "dm_date_id") -> list[int]:
    """Collect the distinct date ids in `rows` for partition pruning. At one per day, the result stays small."""
    return [row[0] for row in rows.select(day).dropna().distinct().collect()]


class SourceOffset(NamedTuple):
    """A write's position in its source, such as a micro-batch number or another table's version.

    The offset is committed atomically with the rows, and a write at an already committed offset is a no-op.
    Positions start at 1.
    """

    source: str
    position: int


# Offset for static tables, which are loaded only once regardless of how often the job runs.
ONE_TIME_IMPORT_OFFSET = SourceOffset("import", 1)

_DIRECT_WRITE_SOURCE = "direct"

# Write a summary file after this many writes, so readers do not have to list every batch folder.
_WRITES_PER_SUMMARY = 16

# Some clusters disable `_SUCCESS` files, which would leave every write uncommitted.
SUCCESS_FILE_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Ids and hashes make up most of the data, and Spark's default codec does not shrink them.
# Timestamps are the next largest share, and Parquet v2 delta-encodes them.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}


class Batch(NamedTuple):
    """Metadata for one write: the fields encoded in its folder name and the partitions it wrote."""

    version: int
    mode: str
    mark: SourceOffset
    partitions: tuple[int, ...] = ()

    @classmethod
    def of_folder(cls, name: str, partitions: Iterable[int] = ()) -> "Batch":
        version, mode, source, position = name.removeprefix("batch=").split(".")
        return cls(
            int(version), mode, SourceOffset(source, int(position)), tuple(partitions)
        )

    @property
    def folder(self) -> str:
        return f"batch={self.version:09d}.{self.mode}.{self.mark.source}.{self.mark.position}"


class StoredTable:
    """A single-writer table, optionally partitioned by an integer column such as a date id.

    The three write methods return the number of rows written and record their output folders in `own_writes`.
    They first rebalance the rows with `gather`, unless `gathered` is set.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Columns,
        partition_by: str | None = None,
        own_writes: set[str] | None = None,
    ):
        self.folder = folder
        self.columns = columns
        self.partition_by = partition_by
        self.own_writes = set() if own_writes is None else own_writes

    def append(
        self,
        rows: DataFrame,
        offset: SourceOffset | None = None,
        gathered: bool = False,
    ) -> int:
        return self._write(rows if gathered else self.gather(rows), APPEND, offset)

    def overwrite(
        self,
        rows: DataFrame,
        offset: SourceOffset | None = None,
        gathered: bool = False,
    ) -> int:
        return self._write(rows if gathered else self.gather(rows), OVERWRITE, offset)

    def overwrite_partitions(
        self,
        rows: DataFrame,
        offset: SourceOffset | None = None,
        gathered: bool = False,
    ) -> int:
        """Overwrite only the partitions present in `rows`."""
        return self._write(
            rows if gathered else self.gather(rows), OVERWRITE_PARTITIONS, offset
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files while splitting large partitions across tasks."""
        return rows.hint("rebalance", self.partition_by) if self.partition_by else rows

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        summary_file, recent_folders = self._listing()
        committed = (
            json.loads(self.folder.read_text(summary_file)) if summary_file else {}
        )
        if recent_folders:
            paths = self.folder.glob(f"{{{','.join(recent_folders)}}}/{{_SUCCESS,*=*}}")
            entries = [path.split("/") for path in paths]
            committed |= {name: [] for name, entry in entries if entry == "_SUCCESS"}
            for name, entry in entries:
                if name in committed and entry != "_SUCCESS":
                    committed[name].append(int(entry.rpartition("=")[2]))
        return [
            Batch.of_folder(name, partitions) for name, partitions in committed.items()
        ]

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((batch.version for batch in self.batches()), default=0)

    def version_before(self, offset: SourceOffset) -> int:
        """Return the version preceding the write at `offset`, whether or not that write is committed yet."""
        return max(
            (
                batch.version
                for batch in takewhile(lambda b: b.mark != offset, self.batches())
            ),
            default=0,
        )

    def end(self) -> SourceOffset:
        """Return the offset of a consumer that has read the entire table."""
        return SourceOffset("version", self.version())

    def has_grown(self, after: int) -> bool:
        """Return whether there are appends after the given version. Rewrites, such as erasures, do not count."""
        return any(
            batch.mode == APPEND and batch.version > after for batch in self.batches()
        )

    def marks(self) -> dict[str, int]:
        """Return the latest committed position for each source."""
        return dict(
            sorted(
                batch.mark
                for batch in self.batches()
                if batch.mark.source != _DIRECT_WRITE_SOURCE
            )
        )

    def mark(self, source: str) -> int:
        """Return the latest committed position for `source`, or 0 if there is none."""
        return self.marks().get(source, 0)

    def has(self, offset: SourceOffset) -> bool:
        return self.mark(offset.source) >= offset.position

    def read(
        self, partitions: Iterable[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to some partitions or as of a given version."""
        return self.scan(self.live_paths(partitions, version)).drop("batch")

    def read_written(self, after: int, through: int) -> DataFrame:
        """Read the rows added between two versions, for incremental loads."""
        if not after:
            return self.read(version=through)
        append_folders = [
            b.folder
            for b in self.batches()
            if b.mode == APPEND and after < b.version <= through
        ]
        return self.scan(append_folders).drop("batch")

    def read_marked(self, offset: SourceOffset) -> DataFrame:
        """Read the rows written at `offset`."""
        return self.scan([b.folder for b in self.batches() if b.mark == offset]).drop(
            "batch"
        )

    def partitions_written(self, after: int, through: int) -> set[int]:
        """Return the partitions written between two versions."""
        return {
            partition
            for b in self.batches()
            if after < b.version <= through
            for partition in b.partitions
        }

    def live_paths(
        self, partitions: Iterable[int] | None = None, version: int | None = None
    ) -> list[str]:
        """Return the folders not superseded by a later write, relative to the table root."""
        batches = [b for b in self.batches() if version is None or b.version <= version]
        start_index = max(
            (i for i, batch in enumerate(batches) if batch.mode == OVERWRITE), default=0
        )
        paths_by_partition: dict[int | None, list[str]] = {}
        for batch in batches[start_index:]:
            for partition, path in self._paths_of(batch).items():
                if batch.mode != APPEND:
                    paths_by_partition[partition] = []
                paths_by_partition.setdefault(partition, []).append(path)
        selected = paths_by_partition if partitions is None else set(partitions)
        return [
            path
            for partition, paths in paths_by_partition.items()
            if partition in selected
            for path in paths
        ]

    def scan(self, paths: list[str]) -> DataFrame:
        """Read the given folders of the table, adding a `batch` column that sorts in write order."""
        spark = self.folder.spark
        columns = self.columns | {"batch": "string"}
        if not paths:
            return empty_dataframe(spark, columns)
        reader = spark.read.schema(ddl(columns)).option("basePath", self.folder.path)
        return reader.parquet(
            *(f"{self.folder.path}/{path}" for path in paths)
        ).selectExpr(*_cast_expressions(columns))

    def drop_own_replaced_files(self) -> list[str]:
        """Delete superseded data files from the folders recorded in `own_writes`.

        Files written by other runs are never deleted. Return the folders that still contain superseded or
        uncommitted data from those runs.
        """
        live_paths = set(self.live_paths())
        file_pattern = (
            f"{self.partition_by}=*/part-*" if self.partition_by else "part-*"
        )
        remaining_dirs = set(self.folder.glob("batch=*/_temporary"))
        for file in self.folder.glob(f"batch=*/{file_pattern}"):
            if (directory := file.rpartition("/")[0]) in live_paths:
                continue
            if (self.folder / file.partition("/")[0]).path in self.own_writes:
                self.folder.remove_file(file)
            else:
                remaining_dirs.add(directory)
        return [(self.folder / directory).path for directory in sorted(remaining_dirs)]

    def _paths_of(self, batch: Batch) -> dict[int | None, str]:
        if not self.partition_by:
            return {None: batch.folder}
        return {
            partition: f"{batch.folder}/{self.partition_by}={partition}"
            for partition in batch.partitions
        }

    def _listing(self) -> tuple[str | None, list[str]]:
        """Return the latest summary file and the batch folders created after it, committed or not."""
        names = self.folder.glob("{_summary-*,batch=*}")
        summary_file = max(
            (name for name in names if name.startswith("_")), default=None
        )
        cutoff = int(summary_file.removeprefix("_summary-")) if summary_file else 0
        return summary_file, [
            name
            for name in names
            if name[0] != "_" and Batch.of_folder(name).version > cutoff
        ]

    def _next_version(self) -> int:
        summary, folders = self._listing()
        latest = (
            Batch.of_folder(folders[-1]).version
            if folders
            else int((summary or "0").removeprefix("_summary-"))
        )
        if len(folders) >= _WRITES_PER_SUMMARY:
            committed = {batch.folder: batch.partitions for batch in self.batches()}
            self.folder.write_text(f"_summary-{latest:09d}", json.dumps(committed))
        return latest + 1

    def _write(self, rows: DataFrame, mode: str, offset: SourceOffset | None) -> int:
        if offset and self.has(offset):
            return 0
        version = self._next_version()
        target = (
            self.folder
            / Batch(
                version, mode, offset or SourceOffset(_DIRECT_WRITE_SOURCE, version)
            ).folder
        )
        rows = rows.selectExpr(*_cast_expressions(self.columns))
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.option(
            SUCCESS_FILE_SETTING, True
        )
        writer.options(**COMPRESSION_OPTIONS).parquet(
            target.path, partitionBy=self.partition_by
        )
        self.own_writes.add(target.path)
        return observation.get["rows"]


class KeyedTable:
    """A merge-on-read table with one row per key, for streams that update few rows at a time.

    Upserts append only the changed rows, and reads return the latest row per key. A partition is
    compacted after `compact_every` changes, without rewriting the others. A table that grows over
    time should therefore be partitioned by a date derived from its key.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Columns,
        key: list[str],
        partition_by: str | None = None,
        compact_every: int = 64,
    ):
        self.columns = [name for name in columns if name != partition_by]
        self.key = key
        self.compact_every = compact_every
        self.changes = StoredTable(
            folder, columns | {"removed": "boolean"}, partition_by
        )

    def has(self, offset: SourceOffset) -> bool:
        return self.changes.has(offset)

    def upsert(
        self, rows: DataFrame, offset: SourceOffset, remove_if: Column | None = None
    ) -> int:
        """Upsert `rows`, which must be unique by key. Rows matching `remove_if` delete their key."""
        is_tombstone = lit(False) if remove_if is None else remove_if
        rows_written = self.changes.append(
            rows.withColumn("removed", is_tombstone), offset
        )
        path_groups = _group_paths_by_partition(self.changes.live_paths())
        if paths_to_compact := [
            path
            for group in path_groups
            if len(group) > self.compact_every
            for path in group
        ]:
            # Keep tombstones, because an empty partition would not overwrite the old one.
            self.changes.overwrite_partitions(
                self._newest(self.changes.scan(paths_to_compact))
            )
        return rows_written

    def read(
        self,
        partitions: Iterable[int] | None = None,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows without the partition column, applying filters before the deduplication shuffle.

        Once `where` is true for a key, it must stay true. `matching` holds a subset of the key columns to semi-join on.
        """
        paths = self.changes.live_paths(partitions)
        rows = self.changes.scan(paths)
        if where is not None:
            rows = rows.where(where)
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi")
        if any(len(group) > 1 for group in _group_paths_by_partition(paths)):
            rows = self._newest(rows)
        return rows.where(~col("removed")).select(*self.columns)

    def _newest(self, changes: DataFrame) -> DataFrame:
        version = substring_index("batch", ".", 1).cast("bigint")
        latest_values = (
            max_by(name, version).alias(name)
            for name in self.changes.columns
            if name not in self.key
        )
        return changes.groupBy(*self.key).agg(*latest_values)


def _group_paths_by_partition(paths: list[str]) -> list[list[str]]:
    paths_by_partition: dict[str, list[str]] = {}
    for path in paths:
        paths_by_partition.setdefault(path.partition("/")[2], []).append(path)
    return list(paths_by_partition.values())


def _cast_expressions(columns: Columns) -> list[str]:
    return [
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in columns.items()
    ]
