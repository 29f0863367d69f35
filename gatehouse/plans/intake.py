"""Ingest CSV deliveries from the inbox into the landing layer: routing, validation, auditing and loading."""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count_distinct,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullif,
    sha2,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from gatehouse.entities import ENTITIES, PERSON, Entity
from gatehouse.functions.keys import surrogate_key
from gatehouse.operators.deliveries import (
    validate_inbox,
    validate_lines,
    summarize_files,
    is_record,
    is_routed_to,
    filter_lines_by_files,
    entity_for_file,
)
from gatehouse.operators.lookups import lookup
from gatehouse.operators.sequences import with_running_totals
from gatehouse.schemas import (
    TableLayout,
    landing_of,
    ledger_of,
    lenient_layout_of,
    quarantine_of,
    run_table_of,
)
from gatehouse.session import run_concurrently
from gatehouse.sources.inbox import FolderInbox, Inbox, TableInbox
from gatehouse.sources.tables import InputTables
from gatehouse.store.files import Folder
from gatehouse.store.scratch import materialize, temporary_table
from gatehouse.store.tables import SourceOffset, StoredTable
from gatehouse.store.warehouse import Warehouse

logger = logging.getLogger(__name__)

UNROUTED_FILES = TableLayout(
    "audit", "unrouted_files", {"file_path": "string", "arrived_at": "timestamp"}
)

DELIVERY_AUDIT = TableLayout(
    "audit",
    "deliveries",
    {
        "file_path": "string",
        "entity": "string",
        "records": "bigint",
        "bad_records": "bigint",
        "first_bad_line": "bigint",
        "distinct_keys": "bigint",
        "outcome": "string",
        "resent_from": "string",
        "fingerprint": "string",
    },
)


def open_inbox(
    warehouse: Warehouse,
    inputs: InputTables,
    inbox_dir: str | None = None,
    archive_dir: str | None = None,
) -> Inbox:
    """Open the CSV folder `inbox_dir` as the inbox, falling back to the `inbox_lines` input table.

    Without `archive_dir`, a folder inbox archives inside its own folder and a table inbox inside the warehouse.
    """
    if inbox_dir:
        return FolderInbox(warehouse.spark, inbox_dir, archive_dir)
    archive = (
        Folder(warehouse.spark, archive_dir)
        if archive_dir
        else warehouse.folder / "archive"
    )
    return TableInbox(inputs.read("inbox_lines"), archive)


def land_files(
    warehouse: Warehouse,
    entity: Entity,
    inbox: Inbox,
    max_files: int | None = None,
    keep_good_records: bool = False,
) -> dict[str, int]:
    """Append an entity's pending files, or the oldest `max_files` of them, to its landing table.

    The files are parsed once, into a temporary landing table that is dropped at the end. Bad records
    are quarantined. A file with any bad record is rejected entirely unless `keep_good_records` is set, in which
    case the lenient variants of the landing table and ledger are used. The ledger is written last and tells
    later runs which files have been processed.
    """
    layouts = [
        lenient_layout_of(layout) if keep_good_records else layout
        for layout in (ledger_of(entity), landing_of(entity))
    ]
    ledger, landing = map(warehouse.table, layouts)
    processed_files = ledger.read()
    pending_lines = filter_lines_by_files(
        inbox.lines(entity), processed_files, "left_anti"
    )
    files_without_lines = filter_lines_by_files(
        inbox.files_without_lines(entity), processed_files, "left_anti"
    )
    if max_files:
        pending_lines = filter_lines_by_files(
            pending_lines, _oldest_files(pending_lines, max_files)
        )
    if pending_lines.isEmpty() and files_without_lines.isEmpty():
        return {"files": 0}

    with temporary_table(
        validate_lines(pending_lines, entity), f"landing-{entity.name}"
    ) as lines:
        files = summarize_files(lines).unionByName(files_without_lines)
        if keep_good_records:
            files = files.replace("failed", "partly_loaded", "outcome")
        # Skip files already landed by a run that stopped before writing the ledger.
        already_landed = landing.read_written(
            ledger.mark("landing"), landing.version()
        ).select("file_path", "arrived_at")
        to_load = files.where(col("outcome") != "failed").join(
            already_landed.distinct(), already_landed.columns, "left_anti"
        )
        valid_records = filter_lines_by_files(
            lines.where(is_record() & isnull("reason")), to_load, "inner"
        )
        landed_count, quarantined_count, _ = run_concurrently(
            warehouse.spark,
            lambda: _append_to_landing(
                warehouse, entity, _with_run_metadata(valid_records, entity), landing
            ),
            lambda: quarantine_bad_records(warehouse, entity, lines),
            lambda: _log_file_warnings(files, _file_error(), layouts[0]),
        )
        file_count = ledger.append(files, SourceOffset("landing", landing.version()))
    return {
        "files": file_count,
        "landed": landed_count,
        "quarantined": quarantined_count,
    }


def quarantine_bad_records(
    warehouse: Warehouse, entity: Entity, validated_lines: DataFrame
) -> int:
    """Append records that failed validation to the quarantine table, skipping those already in it."""
    quarantine = warehouse.table(quarantine_of(entity))
    bad_records = validated_lines.where(isnotnull("reason"))
    return quarantine.append(
        bad_records.join(
            quarantine.read(), ["file_path", "arrived_at", "line_no"], "left_anti"
        )
    )


def inbox_file_routing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each inbox file's target entity and its position in that entity's load queue.

    Files are ordered by arrival time, ignoring any timestamp in their names. Unrouted files are logged and
    left in the inbox.
    """
    lines = InputTables(spark, data_dir).read("inbox_lines")
    files = materialize(
        lines.groupBy("file_path")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            count_if(is_record()).alias("records"),
        )
        .withColumn("entity", entity_for_file())
        .withColumn("queue", coalesce("entity", lit("")))
    )
    unrouted = files.where(isnull("entity"))
    Warehouse.at(spark, warehouse_dir).table(UNROUTED_FILES).overwrite(unrouted)
    _log_file_warnings(
        unrouted, lit("has no route and stays in the inbox"), UNROUTED_FILES
    )
    queued = with_running_totals(
        files, ["queue"], ["arrived_at", "file_path"], {"position": lit(1)}
    )
    position = when(isnotnull("entity"), col("position"))
    return queued.select(
        "file_path", "entity", "arrived_at", "records", position.alias("queue_position")
    )


def delivery_record_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate every pending record against its schema, quarantine the bad ones and return all quarantined records."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    lines = InputTables(spark, data_dir).read("inbox_lines")

    def validate_and_quarantine(entity: Entity) -> DataFrame:
        quarantine_bad_records(
            warehouse, entity, validate_lines(lines.where(is_routed_to(entity)), entity)
        )
        return warehouse.read(quarantine_of(entity)).select(
            "file_path",
            "line_no",
            lit(entity.folder).alias("entity"),
            "reason",
            "line_text",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(validate_and_quarantine, entity) for entity in ENTITIES)
        ),
    )


def delivery_load_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit each pending file: its record count, validation errors, outcome, and whether it duplicates another file.

    No data is loaded. Files audited by an earlier run are not read or recorded again, but
    new files can still be detected as duplicates of them.
    """
    audit = Warehouse.at(spark, warehouse_dir).table(DELIVERY_AUDIT)
    lines = (
        InputTables(spark, data_dir)
        .read("inbox_lines")
        .join(audit.read(), "file_path", "left_anti")
    )
    valid_key = when(is_record() & isnull("reason"), col("entity_key"))
    summary = summarize_files(
        validate_inbox(lines),
        count_distinct(valid_key).alias("distinct_keys"),
        _content_fingerprint().alias("fingerprint"),
    )
    with temporary_table(summary, "audit") as files:
        all_files = files.unionByName(audit.read(), allowMissingColumns=True)
        originals = all_files.groupBy("fingerprint").agg(
            F.min("file_path").alias("original")
        )
        audit_columns = {
            "entity": entity_for_file(),
            "resent_from": nullif("original", "file_path"),
        }
        audit.append(lookup(files, originals, "fingerprint").withColumns(audit_columns))
    return audit.read().drop("fingerprint")


def person_file_landing(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Land every valid record from the pending person files, even if its file contains bad records.

    The rows go to a separate landing table so that no part of a failed file reaches the dimension.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    inbox = open_inbox(warehouse, InputTables(spark, data_dir), inbox_dir)
    with warehouse.log.new_run("land_person_files").step("land") as metrics:
        metrics.update(land_files(warehouse, PERSON, inbox, keep_good_records=True))
    landed = warehouse.read(lenient_layout_of(landing_of(PERSON)))
    return landed.select(
        "file_path",
        col("row_id").alias("line_no"),
        "run_id",
        "loaded_at",
        *PERSON.cells,
    )


def _oldest_files(lines: DataFrame, max_files: int) -> DataFrame:
    files = lines.groupBy("file_path").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.max("arrived_at").alias("completed_at"),
    )
    return files.orderBy("arrived_at", "file_path").limit(max_files)


def _append_to_landing(
    warehouse: Warehouse, entity: Entity, records: DataFrame, landing: StoredTable
) -> int:
    if entity.has_run_table:
        warehouse.table(run_table_of(entity)).overwrite(records)
        records = warehouse.read(run_table_of(entity))
    return landing.append(records)


def _with_run_metadata(records: DataFrame, entity: Entity) -> DataFrame:
    """Add the timestamp and id of the run in which each record takes effect."""
    if entity.loads_as_one_run:
        last_arrival = records.agg(F.max(unix_micros("arrived_at"))).first()[0]
        loaded_at = timestamp_micros(lit(last_arrival).cast("bigint"))
        run_key = surrogate_key(lit(entity.folder), loaded_at)
    else:
        loaded_at = col("arrived_at")
        run_key = surrogate_key(col("file_path"), col("file.arrived_at"))
    return records.withColumns(
        {
            "row_id": col("line_no"),
            "loaded_at": loaded_at,
            "run_id": concat(lit("run-"), run_key),
        }
    )


def _file_error() -> Column:
    """Return the error message for a file in the ledger, or null if there is none."""
    message = format_string(
        "%s: %d bad records, the first on line %d",
        "outcome",
        "bad_records",
        "first_bad_line",
    )
    return when(col("bad_records") > 0, message).when(
        col("outcome") == "hidden", "is hidden and waits"
    )


def _log_file_warnings(
    files: DataFrame, message: Column, audit_layout: TableLayout
) -> None:
    """Log a warning for each file with a non-null `message`, fetching one partition at a time to the driver."""
    count = 0
    for count, row in enumerate(
        files.select("file_path", message).dropna().toLocalIterator(), start=1
    ):
        logger.warning("%s %s", *row)
    if count:
        logger.warning(
            "%d such files are listed in %s/%s",
            count,
            audit_layout.layer,
            audit_layout.name,
        )


def _content_fingerprint() -> Column:
    """Return a 120-bit fingerprint of a file's numbered lines that is independent of aggregation order."""
    digest = sha2(concat_ws(":", "line_no", "line_text"), 256)
    halves = (
        conv(substring(digest, start, 15), 16, 10).cast("bigint") for start in (1, 16)
    )
    return concat_ws("-", *(F.hex(bit_xor(half)) for half in halves))
