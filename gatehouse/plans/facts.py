"""Fact table load: every landed passage is written exactly once, to either the fact table or the error table."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    date_add,
    date_diff,
    greatest,
    isnotnull,
    isnull,
    lit,
    replace,
    when,
    xxhash64,
)

from gatehouse.entities import GATE, PASSCARD, Entity
from gatehouse.functions.codes import is_complete
from gatehouse.functions.keys import utc_date_id
from gatehouse.functions.times import utc, utc_date
from gatehouse.operators.facts import (
    Dimensions,
    derived_keys,
    deduplicate_by_id,
    keep_first_per_id,
    id_hash,
    is_valid_fact,
    reasons,
    find_duplicate_hashes,
    with_fact_keys,
)
from gatehouse.operators.history import END, START
from gatehouse.operators.lookups import lookup, filter_new_rows, split_by_hash_filter
from gatehouse.operators.passages import deduplicate_hot_keys
from gatehouse.plans.dimensions import (
    import_dimension,
    build_dimensions_from_landing,
    stored_dimensions,
)
from gatehouse.schemas import (
    FACT_ERRORS,
    FACTS,
    LANDED_PASSAGES,
    PASSAGE,
    STAGED_PASSAGES,
    dimension_of,
)
from gatehouse.session import run_concurrently
from gatehouse.sources.imports import import_in_parts, import_table, time_range_filters
from gatehouse.sources.tables import InputTables
from gatehouse.store.key_index import KeyIndex
from gatehouse.store.run_log import Run
from gatehouse.store.scratch import (
    materialize,
    materialize_and_measure,
    temporary_table,
)
from gatehouse.store.tables import SourceOffset, StoredTable, distinct_days
from gatehouse.store.warehouse import Warehouse

FIRST_LOAD_CUTOFF = utc("2024-03-18")

# Config key and default for the maximum number of gate or card keys that a load broadcasts.
MAX_BROADCAST_KEYS_SETTING = "spark.gatehouse.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 2_000_000

# A day is written without a shuffle if it makes up at least this share of a staged file, or about 1 MB of rows.
# The row threshold is needed because Spark packs more files from different days into one task as the input grows.
_LARGE_DAY_SHARE = 1 / 16
_LARGE_DAY_ROWS = 20_000


def import_passages(warehouse: Warehouse, inputs: InputTables) -> None:
    """Take over the input's landed passages that the warehouse does not have yet."""
    import_table(warehouse, inputs, "passages", LANDED_PASSAGES)


def loaded_id_index(warehouse: Warehouse) -> KeyIndex:
    """Return the index that maps the id hash of every fact and error to the day to search for the full id."""
    return warehouse.index(
        "passage_id_hashes",
        {"id_hash": "bigint", "dm_date_id": "int"},
        warehouse.table(FACTS),
        warehouse.table(FACT_ERRORS),
        id_hash=id_hash(),
        dm_date_id=utc_date_id("event_ts"),
    )


def load_facts(
    warehouse: Warehouse, ids_may_be_reused: bool = True, through: int | None = None
) -> None:
    """Replay errors, then load the rows landed since the last run into the fact table or the error table.

    The offset is a landing table version (the latest by default), so it does not depend on row timestamps.
    Duplicates are detected with the index of all ids. If producers never reuse an id for an event on a
    different day, disable `ids_may_be_reused` to search only the date partitions of the new passages.
    """
    landing = warehouse.table(LANDED_PASSAGES)
    staging = warehouse.table(STAGED_PASSAGES)
    run = warehouse.log.new_run("load_facts")

    # If the previous run stopped after staging, first publish exactly the rows that it staged.
    _publish_staged(warehouse, run)
    _replay_if_dimensions_changed(warehouse)
    with run.step("stage") as metrics:
        end_offset = SourceOffset("version", through) if through else landing.end()
        last_position = staging.mark(end_offset.source)
        metrics.update(old_mark=last_position, new_mark=end_offset.position)
        if end_offset.position > last_position and landing.has_grown(last_position):
            new_rows = _filter_new_passages(
                warehouse,
                landing.read_written(last_position, end_offset.position),
                ids_may_be_reused,
            )
            metrics["rows"] = staging.overwrite(
                with_fact_keys(new_rows, partial(_current_versions, warehouse)),
                end_offset,
            )
    _publish_staged(warehouse, run)


def load_facts_incrementally(
    warehouse: Warehouse,
    inputs: InputTables,
    cutoffs: Sequence[datetime] = (),
    after_load: Callable[[], None] = lambda: None,
) -> None:
    """Import the input's new gates, cards and passages, and load the facts.

    New passages are loaded in one run per `published_at` cutoff, plus a final run for the remainder.
    `after_load` is called after each run, concurrently with the next run's staging. At least one run happens
    even if the input has no new rows, to pick up rows landed by other jobs.
    """
    landing = warehouse.table(LANDED_PASSAGES)
    batches = import_in_parts(
        warehouse,
        inputs,
        "passages",
        LANDED_PASSAGES,
        time_range_filters("published_at", cutoffs),
    )
    versions, *_ = run_concurrently(
        warehouse.spark,
        lambda: [landing.version() for _ in batches],
        *(
            partial(import_dimension, warehouse, inputs, entity)
            for entity in (GATE, PASSCARD)
        ),
    )
    first_load, *remaining_loads = (
        partial(load_facts, warehouse, through=version)
        for version in (*versions[:-1], None)
    )
    first_load()
    for load in remaining_loads:
        run_concurrently(warehouse.spark, after_load, load)
    after_load()


def reconcile_fact_ids(warehouse: Warehouse) -> None:
    """Raise unless the fact and error tables together contain every landed id exactly once, and no other ids.

    Compares exact id counts and a 128-bit checksum of the ids. The tables are only compared id by id on a
    mismatch, to report an example passage.
    """
    landed = warehouse.read(LANDED_PASSAGES).select("id", lit(0).alias("is_loaded"))
    facts, errors = (
        warehouse.read(layout).select("id", lit(1)) for layout in (FACTS, FACT_ERRORS)
    )
    if _count_and_checksum(deduplicate_by_id(landed)) == _count_and_checksum(
        facts.union(errors)
    ):
        return
    is_reconciled = (F.sum("is_loaded") == 1) & (F.min("is_loaded") == 0)
    if (
        mismatch := landed.union(facts)
        .union(errors)
        .groupBy("id")
        .agg(is_reconciled.alias("sound"))
        .where("NOT sound")
        .first()
    ):
        raise ValueError(
            f"landing, facts and errors disagree, for example on passage {mismatch.id}"
        )


def replay_errors(warehouse: Warehouse) -> None:
    """Retry errors against the current dimensions: move resolved rows to the fact table and update the others' reasons."""
    facts = warehouse.table(FACTS)
    errors = warehouse.table(FACT_ERRORS)
    if not errors.version():
        return
    retried = with_fact_keys(
        errors.read().withColumnRenamed("reasons", "old_reasons"),
        stored_dimensions(warehouse),
    )
    with (
        warehouse.log.new_run("replay_errors").step("replay") as metrics,
        temporary_table(
            retried.where(col("reasons") != col("old_reasons")), "replay"
        ) as changed,
    ):
        resolved = changed.where(is_valid_fact())
        if days := distinct_days(resolved):
            # If the last replay stopped between these two writes, its facts are already stored.
            existing, _ = split_by_hash_filter(
                facts.read(days), id_hash(), resolved.select(id_hash().alias("id_hash"))
            )
            metrics["facts"] = facts.append(
                resolved.join(existing.select("id"), "id", "left_anti")
            )
        if days or not changed.isEmpty():
            metrics["errors"] = errors.overwrite(retried.where(~is_valid_fact()))


def fact_passage_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = (FIRST_LOAD_CUTOFF,),
) -> DataFrame:
    """Load the passages into the fact table with surrogate, date and time keys, and return it.

    Runs one incremental load per `published_at` cutoff, plus a final one for the remainder. Messages
    landed in the same warehouse are loaded too. Stored facts keep the dimension versions that were current
    at load time; the returned DataFrame uses the versions that are current now.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    load_facts_incrementally(warehouse, InputTables(spark, data_dir), cutoffs)
    facts = warehouse.read(FACTS)
    if any(
        warehouse.table(dimension_of(entity)).version() > 1
        for entity in (GATE, PASSCARD)
    ):
        facts = with_fact_keys(
            facts.select(*PASSAGE), stored_dimensions(warehouse)
        ).select(*FACTS.columns)
    return _cast_codes_to_int(facts)


def fact_error_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the facts and return the error table: every rejected passage with all of its rejection reasons."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    load_facts_incrementally(warehouse, InputTables(spark, data_dir))
    return _cast_codes_to_int(warehouse.read(FACT_ERRORS).drop("published_at"))


def fact_error_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report how long passages wait for a late-arriving gate or card when facts load daily at midnight UTC.

    A run sees only data published or loaded before it, so the run in which each passage first fails
    or resolves can be derived from three dates, and all runs are computed at once. Passages are stored
    with the outcome of their first run. The errors are then replayed, leaving only those whose gate
    or card never arrived in the error table.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    inputs = InputTables(spark, data_dir)
    facts = warehouse.table(FACTS)
    errors = warehouse.table(FACT_ERRORS)
    dimensions = build_dimensions_from_landing(inputs, GATE, PASSCARD)
    complete = inputs.passages().where(is_complete())
    failed = materialize(
        _resolve_first_attempts(deduplicate_hot_keys(complete), dimensions)
        .where(~is_valid_fact())
        .distinct()
    )

    _publish_staged(warehouse, warehouse.log.new_run("load_facts"))
    run_concurrently(
        spark,
        partial(
            facts.append,
            _resolve_first_attempts(
                _filter_new_passages(warehouse, complete), dimensions
            ).where(is_valid_fact()),
        ),
        partial(errors.append, _filter_new_passages(warehouse, failed)),
        *(
            partial(import_dimension, warehouse, inputs, entity)
            for entity in (GATE, PASSCARD)
        ),
    )
    replay_errors(warehouse)

    is_resolved = isnotnull("gate_run") & isnotnull("passcard_run")
    resolved_run = when(is_resolved, greatest("gate_run", "passcard_run"))
    return failed.select(
        "id",
        "dm_gate_key",
        "dm_passcard_key",
        replace("reasons", lit("gate,passcard"), lit("both")).alias("missing"),
        "first_run",
        resolved_run.alias("resolved_run"),
        date_diff(resolved_run, "first_run").alias("days_waited"),
    )


def _publish_staged(warehouse: Warehouse, run: Run) -> None:
    """Append the staged rows to the fact and error tables, unless they have already been published."""
    staging = warehouse.table(STAGED_PASSAGES)
    facts = warehouse.table(FACTS)
    errors = warehouse.table(FACT_ERRORS)
    offset = SourceOffset("version", staging.mark("version"))
    if facts.has(offset) and errors.has(offset):
        return
    with run.step("publish") as metrics:
        staged = staging.read()
        metrics["facts"], metrics["errors"] = loaded_id_index(warehouse).alongside(
            staged,
            partial(
                facts.append,
                _repartition_facts_by_day(staged, facts),
                offset,
                gathered=True,
            ),
            partial(errors.append, staged.where(~is_valid_fact()), offset),
        )


def _repartition_facts_by_day(staged: DataFrame, facts: StoredTable) -> DataFrame:
    """Repartition the staged facts for writing, shuffling only the days that have few rows per file."""
    file_day_hash = xxhash64("file", "dm_date_id")
    valid_facts = staged.withColumn("file", xxhash64("_metadata.file_name")).where(
        is_valid_fact()
    )
    file_share = col("count") / F.sum("count").over(Window.partitionBy("file"))
    is_large = (file_share >= _LARGE_DAY_SHARE) | (col("count") >= _LARGE_DAY_ROWS)
    days = (
        valid_facts.groupBy("file", "dm_date_id")
        .count()
        .select(file_day_hash.alias("place"), is_large.alias("is_large"))
    )
    large_day_rows, small_day_rows = split_by_hash_filter(
        valid_facts, file_day_hash, days.where("is_large").select("place")
    )
    key_exprs = derived_keys()
    base_columns = [name for name in facts.columns if name not in key_exprs]
    repartitioned = large_day_rows.select(*base_columns).union(
        facts.gather(small_day_rows.select(*base_columns))
    )
    # This sort order clusters equal surrogate keys, so they compress well regardless of gate and card cardinality.
    return repartitioned.sortWithinPartitions(
        "dm_date_id", "dm_gate_key", "dm_passcard_key"
    ).withColumns(key_exprs)


def _current_versions(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return the dimension's current rows, with a broadcast hint if their count is within the configured limit.

    A load needs only two numbers per row, so up to that limit broadcasting is cheaper than shuffling the passages.
    """
    current = warehouse.read(dimension_of(entity)).where(isnull(END))
    max_keys = int(
        warehouse.spark.conf.get(
            MAX_BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS)
        )
    )
    return broadcast(current) if current.count() <= max_keys else current


def _replay_if_dimensions_changed(warehouse: Warehouse) -> None:
    """Replay errors only if the gate or card dimension has changed since the last attempt; otherwise none can resolve."""
    folder = warehouse.table(FACT_ERRORS).folder
    marker = "_tried" + "".join(
        f"-{warehouse.table(dimension_of(entity)).version()}"
        for entity in (GATE, PASSCARD)
    )
    if not folder.has(marker):
        replay_errors(warehouse)
        folder.note(marker)


def _filter_new_passages(
    warehouse: Warehouse, landed: DataFrame, ids_may_be_reused: bool = True
) -> DataFrame:
    """Return the first row for each id that is not yet in the fact or error table.

    A row with a unique id hash is guaranteed to be new and skips the shuffle. The remaining rows are shuffled
    and compared by their full ids.
    """
    if not ids_may_be_reused:
        deduplicated = keep_first_per_id(landed)
        return filter_new_rows(
            deduplicated,
            _stored_ids(
                warehouse, distinct_days(deduplicated, utc_date_id("event_ts"))
            ),
            ["id"],
        )

    index = loaded_id_index(warehouse)
    duplicate_hashes = find_duplicate_hashes(landed)
    existing_ids = landed.select("id").limit(0)
    if index.catch_up():
        hits, metrics = materialize_and_measure(index.matching(landed), hits=count("*"))
        if metrics["hits"]:
            duplicate_hashes = duplicate_hashes.union(hits.select("id_hash"))
            existing_ids, _ = split_by_hash_filter(
                _stored_ids(warehouse, distinct_days(hits)),
                id_hash(),
                hits.select("id_hash"),
            )
    possible_duplicates, new_rows = split_by_hash_filter(
        landed, id_hash(), duplicate_hashes
    )
    return new_rows.unionByName(
        keep_first_per_id(possible_duplicates).join(existing_ids, "id", "left_anti")
    )


def _stored_ids(warehouse: Warehouse, days: Sequence[int]) -> DataFrame:
    """Return the fact ids in the given date partitions, plus all error ids."""
    return (
        warehouse.table(FACTS)
        .read(days)
        .select("id")
        .union(warehouse.read(FACT_ERRORS).select("id"))
    )


def _count_and_checksum(ids: DataFrame) -> tuple:
    return tuple(
        ids.agg(
            count("*"), *(bit_xor(xxhash64(lit(seed), "id")) for seed in (1, 2))
        ).first()
    )


def _resolve_first_attempts(passages: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Resolve each passage as of the first nightly run after its publication."""
    passages = with_fact_keys(passages, dimensions).withColumn(
        "first_run", date_add(utc_date("published_at"), 1)
    )
    for entity in (GATE, PASSCARD):
        passages = lookup(
            passages,
            _first_run_with_key(dimensions(entity), entity),
            f"dm_{entity.key}",
        )
    missing_flags = (
        isnull(run_col) | (col(run_col) > col("first_run"))
        for run_col in ("gate_run", "passcard_run")
    )
    return passages.withColumn("reasons", reasons(*missing_flags))


def _first_run_with_key(history: DataFrame, entity: Entity) -> DataFrame:
    first_run = date_add(utc_date(F.min(START)), 1)
    return history.groupBy(col(entity.key).alias(f"dm_{entity.key}")).agg(
        first_run.alias(f"{entity.name}_run")
    )


def _cast_codes_to_int(passages: DataFrame) -> DataFrame:
    """Cast the code columns to int to match the input schema. Out-of-range codes, which messages may contain, become null."""
    return passages.withColumns(
        {
            name: col(name).try_cast("int")
            for name in ("dm_status_id", "dm_direction_id")
        }
    )
