"""Route and validate the lines of incoming CSV files."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from gatehouse.entities import ENTITIES, Entity
from gatehouse.functions.parsing import (
    cell_text,
    split_csv_line,
    prevent_pushdown,
    strict_cast,
)
from gatehouse.operators.lookups import prepare_for_skew_join


def is_routed_to(entity: Entity) -> Column:
    path = col("file_path")
    matches_prefix = path.startswith(f"{entity.folder}/{entity.file_prefix}")
    return (
        matches_prefix & path.endswith(entity.file_suffix)
        if entity.file_suffix
        else matches_prefix
    )


def entity_for_file() -> Column:
    """Return the folder name of the entity a file is routed to, or null if none matches."""
    return coalesce(*(when(is_routed_to(entity), entity.folder) for entity in ENTITIES))


def is_record() -> Column:
    """Return whether a line is a data record, meaning neither the header nor empty."""
    return (col("line_no") != 1) & (col("line_text") != "")


def validate_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse lines as CSV records and validate them against the entity's schema.

    Cells are mapped by position to typed columns. `reason` holds the first failed check: 'quoting',
    'cell_count', 'required' or 'type'. It is null for valid records, headers and empty lines.
    """
    names = list(entity.cells)
    raw_struct = struct(
        *(cell_text(get("cells", i)).alias(name) for i, name in enumerate(names))
    )
    raw_values = col("texts")
    parsed = (
        lines.withColumn("cells", prevent_pushdown(split_csv_line(col("line_text"))))
        .withColumn("texts", prevent_pushdown(raw_struct))
        .withColumns(
            {
                name: strict_cast(raw_values[name], data_type)
                for name, data_type in entity.cells.items()
            }
        )
    )
    is_missing_required = reduce(
        or_, (isnull(raw_values[name]) for name in entity.required)
    )
    has_type_error = reduce(
        or_, (isnotnull(raw_values[name]) & isnull(name) for name in names)
    )
    reason = (
        when(~is_record(), None)
        .when(isnull("cells"), "quoting")
        .when(size("cells") != len(names), "cell_count")
        .when(is_missing_required, "required")
        .when(has_type_error, "type")
    )
    return parsed.withColumn("reason", reason).drop("cells", "texts")


def validate_inbox(lines: DataFrame) -> DataFrame:
    """Validate the lines of all routed files, adding `entity`, `reason` and the parsed key as a string."""
    entity_dfs = (
        validate_lines(lines.where(is_routed_to(entity)), entity).select(
            *lines.columns,
            lit(entity.folder).alias("entity"),
            col(entity.key).cast("string").alias("entity_key"),
            "reason",
        )
        for entity in ENTITIES
    )
    return reduce(DataFrame.unionByName, entity_dfs)


def summarize_files(validated_lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate validation results per file, including any `extra_aggs`.

    The outcome is 'empty' if a file has no records, 'failed' if any record is invalid, and otherwise 'loaded'.
    """
    outcome = (
        when(col("records") == 0, "empty")
        .when(col("bad_records") > 0, "failed")
        .otherwise("loaded")
    )
    return (
        validated_lines.groupBy("file_path")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.max("arrived_at").alias("completed_at"),
            count_if(is_record()).alias("records"),
            count("reason").alias("bad_records"),
            F.min(when(isnotnull("reason"), col("line_no"))).alias("first_bad_line"),
            *extra_aggs,
        )
        .withColumn("outcome", outcome)
    )


def filter_lines_by_files(
    lines: DataFrame, files: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the lines belonging to `files` (output of `summarize_files`), or exclude them with 'left_anti'.

    A file redelivered under the same name, for example after a fix, is treated as a separate file. An
    inner join adds the file's row as the struct `file`.
    """
    files = prepare_for_skew_join(files, "file_path").select(
        struct(*files.columns).alias("file")
    )
    matches_path = col("file_path") == col("file.file_path")
    in_arrival_window = col("arrived_at").between(
        col("file.arrived_at"), col("file.completed_at")
    )
    return lines.join(files, matches_path & in_arrival_window, how)
