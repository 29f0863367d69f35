"""Taking the rows of a growing input table into the warehouse, each of them once.

Progress goes by files and never by a time in the rows, so a row is picked up whatever times it carries. After an
import, a receipt lists the files that have come and gone. Normally the next import then reads just the new files.
If files were replaced, as by a fresh export, or an import stopped before its receipt, the rows of the new files
are first held against those that are stored.
"""

import json
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gatehouse.operators.lookups import lookup
from gatehouse.schemas import TableLayout
from gatehouse.sources.tables import InputTables
from gatehouse.store.files import escape_glob
from gatehouse.store.tables import SourceOffset, StoredTable
from gatehouse.store.warehouse import Warehouse

_IMPORT_SOURCE = "import"
_IMPORT_MANIFEST_SCHEMA = "path string, length bigint, modified bigint, change bigint"


def import_table(
    warehouse: Warehouse, inputs: InputTables, table_name: str, layout: TableLayout
) -> int:
    """Append an input table's new rows to a landing table and return the number appended."""
    return sum(import_in_parts(warehouse, inputs, table_name, layout, [lit(True)]))


def import_in_parts(
    warehouse: Warehouse,
    inputs: InputTables,
    table_name: str,
    layout: TableLayout,
    filters: Sequence[Column],
) -> Iterator[int]:
    """Like `import_table`, but append one batch per filter and yield its row count.

    Every row must match exactly one filter. Batches the caller does not consume are left for the next import.
    """
    table = warehouse.table(layout)
    manifest_folder = warehouse.folder / "audit" / "imports" / table_name
    manifest_offset = max(
        (int(file.removesuffix(".json")) for file in manifest_folder.glob("*.json")),
        default=0,
    )
    files_df = inputs.files(table_name).withColumn("change", lit(1))
    if manifest_offset:
        manifest_df = (
            warehouse.spark.read.schema(_IMPORT_MANIFEST_SCHEMA)
            .json(manifest_folder.path)
            .withColumn("change", -col("change"))
        )
        files_df = (
            files_df.union(manifest_df)
            .groupBy("path", "length", "modified")
            .agg(F.sum("change").alias("change"))
        )
    file_changes = files_df.where(col("change") != 0).collect()
    new_files = [escape_glob(file.path) for file in file_changes if file.change > 0]
    if not new_files:
        return

    df = warehouse.spark.read.schema(inputs.read(table_name).schema).parquet(*new_files)
    df = df.withColumns(
        {column: lit(None) for column in layout.columns if column not in df.columns}
    )
    if len(new_files) < len(file_changes):
        df = _exclude_stored_rows(df, table.read())
    elif table.mark(_IMPORT_SOURCE) > manifest_offset:
        df = _exclude_stored_rows(df, _read_imported_after(table, manifest_offset))
    for condition in filters:
        yield table.append(
            df.where(condition),
            SourceOffset(_IMPORT_SOURCE, table.mark(_IMPORT_SOURCE) + 1),
        )
    manifest_folder.write_text(
        f"{table.mark(_IMPORT_SOURCE):09d}.json",
        "\n".join(json.dumps(file.asDict()) for file in file_changes),
    )


def time_range_filters(time_column: str, cutoffs: Sequence[datetime]) -> list[Column]:
    """Return filters that split rows into disjoint ranges at the cutoffs. Null timestamps go in the last range."""
    timestamp = col(time_column)
    before_cutoffs = [
        lit(False),
        *(timestamp.isNotNull() & (timestamp < cutoff) for cutoff in sorted(cutoffs)),
        lit(True),
    ]
    return [
        ~before_start & before_end
        for before_start, before_end in pairwise(before_cutoffs)
    ]


def _read_imported_after(table: StoredTable, offset: int) -> DataFrame:
    return table.scan(
        [
            b.folder
            for b in table.batches()
            if b.mark.source == _IMPORT_SOURCE and b.mark.position > offset
        ]
    )


def _exclude_stored_rows(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Drop one incoming row per stored copy. Rows are matched on key columns, which data erasure does not modify."""
    key_columns = (
        ["id"] if "id" in incoming_df.columns else ["row_id", "run_id", "loaded_at"]
    )
    incoming_keys = incoming_df.select(*key_columns)
    remaining_keys = incoming_keys.exceptAll(
        stored_df.select(*key_columns).join(incoming_keys, key_columns, "left_semi")
    )
    return lookup(
        remaining_keys, incoming_df.dropDuplicates(key_columns), key_columns, "inner"
    )
