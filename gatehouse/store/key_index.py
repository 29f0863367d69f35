"""Bucketed index for looking up keys in a large table without shuffling the table."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gatehouse.schemas import Columns, ddl
from gatehouse.session import run_concurrently
from gatehouse.store.files import Folder, sql_literal
from gatehouse.store.tables import StoredTable, empty_dataframe

# Config key for the bucket count of a new index. Defaults to the number of shuffle partitions.
BUCKETS_SETTING = "spark.gatehouse.indexBuckets"


class KeyIndex:
    """A projection of all rows appended to the source tables, stored as a Spark table bucketed by its first column.

    The index is refreshed lazily on lookup. An interrupted refresh may leave duplicate entries, which are harmless,
    so appends need not be atomic. `derived` provides expressions for columns that are not in the source tables.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Columns,
        tables: Sequence[StoredTable],
        **derived: Column,
    ):
        self.folder = folder
        self.columns = columns
        self.tables = tables
        self.derived = derived
        self.spark = folder.spark
        self.key = next(iter(columns))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the index entries for the keys in `df`. Only those keys are shuffled, to align with the buckets."""
        if not self.catch_up():
            return empty_dataframe(self.spark, self.columns)
        table_name, num_buckets = self._declared
        keys_df = (
            df.select(self._column(self.key))
            .distinct()
            .repartition(num_buckets, self.key)
        )
        return self.spark.table(table_name).join(
            keys_df.hint("shuffle_hash"), self.key, "left_semi"
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key has never appeared in any source table."""
        return df.join(self.matching(df), self.key, "left_anti")

    def catch_up(self) -> bool:
        """Index rows appended since the last refresh. Return whether any source table has been written to."""
        current_versions = [table.version() for table in self.tables]
        markers = self.folder.glob("_through-*")
        indexed_versions = (
            [int(version) for version in markers[-1].split("-")[1:]]
            if markers
            else [0] * len(current_versions)
        )
        if current_versions != indexed_versions:
            appended_dfs = map(
                StoredTable.read_written,
                self.tables,
                indexed_versions,
                current_versions,
            )
            self._insert(reduce(DataFrame.union, map(self._entries, appended_dfs)))
            self._note(current_versions)
        return any(current_versions)

    def alongside(self, df: DataFrame, *writes: Callable[[], int]) -> list[int]:
        """Index `df` concurrently with `writes` and return their results.

        The writes must append exactly the rows of `df` to the source tables. An interrupted call may leave
        the index ahead of the tables, so it must be retried before the index is queried.
        """
        self.catch_up()
        *write_results, _ = run_concurrently(
            self.spark, *writes, partial(self._insert, self._entries(df))
        )
        self._note([table.version() for table in self.tables])
        return write_results

    def _column(self, name: str) -> Column:
        return self.derived[name].alias(name) if name in self.derived else col(name)

    def _entries(self, df: DataFrame) -> DataFrame:
        return df.select(*map(self._column, self.columns))

    def _insert(self, entries_df: DataFrame) -> None:
        table_name, num_buckets = self._declared
        entries_df.repartition(num_buckets, self.key).write.insertInto(table_name)

    def _note(self, versions: list[int]) -> None:
        self.folder.note(
            "_through-" + "-".join(f"{version:09d}" for version in versions)
        )

    @cached_property
    def _declared(self) -> tuple[str, int]:
        """Register the index table and return its name and bucket count. Bucketing requires a catalog table."""
        conf = self.spark.conf
        configured_buckets = conf.get(BUCKETS_SETTING, None) or conf.get(
            "spark.sql.shuffle.partitions"
        )
        subfolder = next(
            iter(self.folder.glob("buckets-*")), f"buckets-{configured_buckets}"
        )
        num_buckets = int(subfolder.removeprefix("buckets-"))
        location = (self.folder / subfolder).address()
        table_name = (
            f"default.gatehouse_index_{sha256(location.encode()).hexdigest()[:16]}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({ddl(self.columns)}) USING parquet "
            f"CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS LOCATION {sql_literal(location)}"
        )
        self.spark.catalog.refreshTable(table_name)
        return table_name, num_buckets
