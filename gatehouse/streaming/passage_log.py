"""Table-backed state for streams that aggregate passages by event time.

These streams must process every valid passage exactly once, regardless of arrival order. A watermark
would drop out-of-order passages, and without one Spark's state would grow unbounded. Passages are
therefore stored in a table partitioned by event date. Each batch reads only the partitions it touches,
normally the last three days, and updates only the affected results.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from gatehouse.functions.keys import utc_date_id
from gatehouse.functions.times import HOUR, micros, micros_between, shift_timestamp
from gatehouse.operators.lookups import filter_new_rows
from gatehouse.operators.passages import unique_passages
from gatehouse.schemas import INPUT_TABLES, Columns, TableLayout
from gatehouse.session import run_concurrently
from gatehouse.store.tables import SourceOffset
from gatehouse.store.warehouse import Warehouse
from gatehouse.streaming.runner import run_stream

MAX_LATENESS = 48 * HOUR


class PassageBatch(NamedTuple):
    """A micro-batch's new passages and the previously stored passages from the affected date partitions.

    `since` is a lower bound on the new passages' event times, and `days` lists every date they can affect.
    In the first batch, when nothing is stored yet, `since` is null and `days` is empty.
    """

    new: DataFrame
    earlier: DataFrame
    days: list[int]
    since: Column
    mark: SourceOffset

    def nearby(self) -> DataFrame:
        """Return the union of new and previously stored passages, with an `is_new` flag."""
        return self.new.withColumn("is_new", lit(True)).union(
            self.earlier.withColumn("is_new", lit(False))
        )


def side_output_layout(job: str) -> TableLayout:
    """Return the layout of a job's side output, for passages that have no event time or arrive too late."""
    return TableLayout("live", f"{job}_set_aside", INPUT_TABLES["passages"])


def daily_table_layout(name: str, columns: Columns) -> TableLayout:
    """Return a live table layout partitioned by `dm_date_id`, limiting reads and compaction to affected dates."""
    return TableLayout("live", name, columns | {"dm_date_id": "int"}, "dm_date_id")


def run_passage_stream(
    warehouse: Warehouse,
    job: str,
    passages: DataFrame,
    required_columns: Sequence[str],
    update: Callable[[PassageBatch], int],
    margin: timedelta = timedelta(),
    every: str | None = None,
) -> None:
    """Run a passage stream, calling `update` with each micro-batch's new passages to update the results.

    Only the id, the timestamps and `required_columns` are stored. `margin` is how far before and after a
    new passage `update` needs to look, and must be less than a day.
    """
    columns = ("id", "event_ts", "published_at", *required_columns)
    log = warehouse.table(
        daily_table_layout(
            f"{job}_passages",
            {name: INPUT_TABLES["passages"][name] for name in columns},
        )
    )
    side_output = warehouse.table(side_output_layout(job))

    def process_batch(batch: DataFrame, offset: SourceOffset) -> dict[str, int]:
        version = log.version_before(offset)
        days, *publish_bounds = (
            _get_batch_bounds(batch, margin) if version else ([], None, None)
        )
        min_ts, max_ts = (
            timestamp_micros(lit(bound).cast("bigint")) for bound in publish_bounds
        )

        def deduplicate(rows: DataFrame, stored: DataFrame) -> DataFrame:
            # Duplicates have the same publish time, so filtering on it lets the scan skip most stored files.
            return filter_new_rows(
                unique_passages(rows),
                stored.where(col("published_at").between(min_ts, max_ts)),
                ["id"],
            )

        history = log.read(days, version)
        on_time = batch.where(_is_on_time()).withColumn(
            "dm_date_id", utc_date_id("event_ts")
        )
        accepted_count, rejected_count = run_concurrently(
            warehouse.spark,
            partial(log.append, deduplicate(on_time, history), offset),
            partial(
                side_output.append,
                deduplicate(batch.where(~_is_on_time()), side_output.read()),
                offset,
            ),
        )
        updated_count = update(
            PassageBatch(
                log.read_marked(offset),
                history,
                days,
                shift_timestamp(min_ts, -MAX_LATENESS),
                offset,
            )
        )
        return {
            "admitted": accepted_count,
            "set_aside": rejected_count,
            "updated": updated_count,
        }

    run_stream(warehouse, job, passages, process_batch, every)


def _get_batch_bounds(
    batch: DataFrame, margin: timedelta
) -> tuple[list[int], int | None, int | None]:
    """Return the date ids within `margin` of the on-time passages, and the batch's min and max publish times."""
    signs = (-1, 0, 1) if margin else (0,)
    days = (
        collect_set(
            when(_is_on_time(), utc_date_id(shift_timestamp("event_ts", sign * margin)))
        )
        for sign in signs
    )
    publish_micros = unix_micros("published_at")
    return tuple(
        batch.agg(
            array_distinct(concat(*days)), F.min(publish_micros), F.max(publish_micros)
        ).first()
    )


def _is_on_time() -> Column:
    return isnotnull("event_ts") & (
        micros_between("event_ts", "published_at") <= micros(MAX_LATENESS)
    )
