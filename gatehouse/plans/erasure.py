"""Erase former employees' PII from the warehouse, preserving their history rows and all traffic totals.

PII columns are set to null, and their passages are reassigned to an anonymous card. Each table is rewritten
atomically and only if it still contains data to erase, so the job is idempotent and a restart completes any
remaining work.

Raw text is out of scope: the quarantine, the delivery archive and the dead letters need their own retention
policy, as do the streaming tables and the tables of `late_delivery_restatement`.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    when,
    xxhash64,
    zeroifnull,
)

from gatehouse import schemas
from gatehouse.entities import PASSCARD, PERSON
from gatehouse.functions.keys import row_hash
from gatehouse.functions.times import EPOCH
from gatehouse.operators.history import END, START
from gatehouse.operators.lookups import lookup, lookup_as_of, split_by_hash_filter
from gatehouse.plans.dimensions import import_dimension, merge_landed_rows
from gatehouse.plans.facts import load_facts_incrementally, load_facts, loaded_id_index
from gatehouse.plans.marts import refresh_throughput_mart
from gatehouse.plans.restatement import HOLDER_FACTS, load_holder_facts
from gatehouse.schemas import TableLayout
from gatehouse.session import run_concurrently, with_settings
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import materialize, temporary_table
from gatehouse.store.tables import SourceOffset, StoredTable, distinct_days
from gatehouse.store.warehouse import Warehouse

logger = logging.getLogger(__name__)

PII_COLUMNS = ("name", "surname", "phone", "salary")

# The placeholder card that anonymized passages reference, and its only version.
ANONYMOUS_CARD = {
    "dm_passcard_key": 0,
    "dm_passcard_id": "0" * 32,
    "passcard_since": EPOCH,
}

_LANDED = schemas.landing_of(PERSON)
_VERSIONS = schemas.dimension_of(PERSON)
_PERSON_TABLES = (
    _LANDED,
    schemas.lenient_layout_of(_LANDED),
    schemas.staging_of(PERSON),
    _VERSIONS,
)
_PASSAGE_TABLES = (
    schemas.LANDED_PASSAGES,
    schemas.STAGED_PASSAGES,
    schemas.FACTS,
    schemas.FACT_ERRORS,
)

# Let a task that copies a few date partitions keep one writer open per partition, avoiding a sort and spill.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def erase_leavers(warehouse: Warehouse, left_before: date) -> list[str]:
    """Erase the PII of everyone whose current row has an employment end date before `left_before`.

    Superseded files written by this `Warehouse` instance are deleted. Files from earlier runs are not:
    their folders are logged and returned, and the erasure is only complete once their data files are deleted.
    """
    run = warehouse.log.new_run("erase_leavers")
    # Incremental consumers must process all pending appends before their source tables are rewritten.
    merge_landed_rows(warehouse, PERSON, run)
    load_facts(warehouse)
    loaded_id_index(warehouse).catch_up()
    if warehouse.table(schemas.THROUGHPUT_MART).version():
        refresh_throughput_mart(warehouse)
    if warehouse.table(HOLDER_FACTS).version():
        load_holder_facts(warehouse)

    leavers = materialize(_find_former_employees(warehouse, left_before))
    tenures = materialize(
        _card_holder_periods(warehouse).join(
            leavers.select(PERSON.key), PERSON.key, "left_semi"
        )
    )

    def erase(layout: TableLayout, rewrite: Callable[[], int]) -> list[str]:
        with run.step(f"{layout.layer}/{layout.name}") as metrics:
            metrics["rows"] = rewrite()
            metrics["folders_to_clear"] = warehouse.table(
                layout
            ).drop_own_replaced_files()
        return metrics["folders_to_clear"]

    steps = [
        partial(erase, table, partial(_erase_pii, warehouse.table(table), leavers))
        for table in _PERSON_TABLES
    ]
    steps += [
        partial(erase, table, partial(_anonymize_passages, warehouse, table, tenures))
        for table in _PASSAGE_TABLES
    ]
    with with_settings(warehouse.spark, _UNSORTED_WRITE_SETTINGS):
        stale_folders = reduce(add, run_concurrently(warehouse.spark, *steps))
    if stale_folders:
        logger.warning(
            "%d folders of earlier runs still hold replaced rows; run %s lists them",
            len(stale_folders),
            run.id,
        )
    return stale_folders


def leaver_data_erasure(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    left_before: date = date(2024, 3, 1),
) -> DataFrame:
    """Load persons and facts, erase employees who left before `left_before`, and return a per-person audit report."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    inputs = InputTables(spark, data_dir)
    import_dimension(warehouse, inputs, PERSON)
    load_facts_incrementally(warehouse, inputs)
    erase_leavers(warehouse, left_before)

    def read_anonymized_counts(layout: TableLayout) -> DataFrame:
        # Deduplicate: retrying an interrupted attempt records its counts again under the same erasure number.
        by_erasure = warehouse.read(_erasure_audit_layout(layout)).groupBy(
            PERSON.key, "erasure"
        )
        return by_erasure.agg(F.max("rows").alias("rows"))

    landed = warehouse.read(_LANDED)
    versions = warehouse.read(_VERSIONS)
    one = lit(1)
    measures = [
        ("landing_rows", landed, one),
        ("versions", versions, one),
        *(("details_left", df, _non_null_pii_count()) for df in (landed, versions)),
        (
            "detached_landed",
            read_anonymized_counts(schemas.LANDED_PASSAGES),
            col("rows"),
        ),
        ("detached_facts", read_anonymized_counts(schemas.FACTS), col("rows")),
        ("detached_errors", read_anonymized_counts(schemas.FACT_ERRORS), col("rows")),
        (
            "linked_facts",
            _with_holder(
                warehouse.read(schemas.FACTS), _card_holder_periods(warehouse)
            ),
            one,
        ),
    ]
    measure_dfs = (
        df.select(PERSON.key, expr.alias(name)) for name, df, expr in measures
    )
    sums = (
        zeroifnull(F.sum(name)).alias(name)
        for name in dict.fromkeys(name for name, *_ in measures)
    )
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            measure_dfs,
            _find_former_employees(warehouse, left_before),
        )
        .groupBy(PERSON.key)
        .agg((count("erased") > 0).alias("erased"), *sums)
        .where(col("landing_rows") > 0)
    )


def _find_former_employees(warehouse: Warehouse, left_before: date) -> DataFrame:
    leavers = warehouse.read(_VERSIONS).where(
        isnull(END) & (col("end_date") < left_before)
    )
    return leavers.select(PERSON.key, lit(True).alias("erased"))


def _card_holder_periods(warehouse: Warehouse) -> DataFrame:
    """Return each card's holder periods. The first is backdated so earlier events are attributed to the first holder."""
    valid_from = when(
        col("version_no") == 1, timestamp_micros(lit(-(2**62)))
    ).otherwise(col(START))
    cards = warehouse.read(schemas.dimension_of(PASSCARD)).where(
        col(PASSCARD.key) != ANONYMOUS_CARD["dm_passcard_key"]
    )
    return cards.select(PASSCARD.key, "person_id", valid_from, END).toDF(
        "dm_passcard_key", PERSON.key, START, END
    )


def _with_holder(passages: DataFrame, tenures: DataFrame) -> DataFrame:
    as_of_ts = coalesce(
        *(name for name in ("event_ts", "published_at") if name in passages.columns)
    )
    return lookup_as_of(
        passages.withColumn("moment", as_of_ts), tenures, "dm_passcard_key", at="moment"
    )


def _non_null_pii_count() -> Column:
    return reduce(add, (isnotnull(name).cast("int") for name in PII_COLUMNS))


def _erase_pii(table: StoredTable, leavers: DataFrame) -> int:
    """Null out the PII columns in the leavers' rows and return the number of rows that still contained PII."""
    df = lookup(table.read(), leavers, PERSON.key)
    is_erased = isnotnull("erased")
    if changed_count := df.where(is_erased & (_non_null_pii_count() > 0)).count():
        df = df.withColumns({name: when(~is_erased, col(name)) for name in PII_COLUMNS})
        if "hash_key" in table.columns:
            # Hashing the row's identifier leaks no PII and distinguishes versions that are now identical.
            row_id_hash = row_hash(
                [PERSON.surrogate_key]
                if START in table.columns
                else ["row_id", "run_id"]
            )
            df = df.withColumn(
                "hash_key", when(is_erased, row_id_hash).otherwise(col("hash_key"))
            )
        table.overwrite(df)
    return changed_count


def _anonymize_passages(
    warehouse: Warehouse, layout: TableLayout, tenures: DataFrame
) -> int:
    """Anonymize the passages within the given holder periods, after writing per-person counts to the audit table.

    Passages of other cards are copied file to file, without a shuffle.
    """
    table = warehouse.table(layout)
    audit_table = warehouse.table(_erasure_audit_layout(layout))
    offset = SourceOffset("erasure", table.mark("erasure") + 1)
    should_anonymize = isnotnull(PERSON.key)
    date_id = (col(table.partition_by) if table.partition_by else lit(0)).alias(
        "dm_date_id"
    )
    affected, _ = _split_by_card(table.read(), tenures)
    match_counts = (
        _with_holder(affected, tenures)
        .where(should_anonymize)
        .groupBy(PERSON.key, date_id)
        .count()
    )
    with temporary_table(match_counts, "erasure") as daily_counts:
        if not (days := distinct_days(daily_counts)):
            return 0
        person_counts = daily_counts.groupBy(PERSON.key).agg(
            F.sum("count").alias("rows")
        )
        audit_table.append(person_counts.withColumn("erasure", lit(offset.position)))
        changed_count = daily_counts.agg(F.sum("count")).first()[0]
    card_columns = ANONYMOUS_CARD.keys() & table.columns
    replacements = {
        name: when(should_anonymize, ANONYMOUS_CARD[name]).otherwise(col(name))
        for name in card_columns
    }
    affected, unaffected = _split_by_card(
        table.read(days if table.partition_by else None), tenures
    )
    anonymized = (
        _with_holder(affected, tenures).withColumns(replacements).select(*table.columns)
    )
    table.overwrite_partitions(
        unaffected.unionByName(table.gather(anonymized)), offset, gathered=True
    )
    return changed_count


def _split_by_card(
    passages: DataFrame, tenures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    card_hash = xxhash64("dm_passcard_key")
    return split_by_hash_filter(
        passages, card_hash, tenures.select(card_hash.alias("card_hash"))
    )


def _erasure_audit_layout(layout: TableLayout) -> TableLayout:
    columns = {PERSON.key: "string", "erasure": "int", "rows": "bigint"}
    return TableLayout("audit", f"detached_{layout.layer}_{layout.name}", columns)
