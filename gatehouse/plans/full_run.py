"""Run the full pipeline in dependency order: dimensions, door messages, facts and marts."""

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from gatehouse import schemas
from gatehouse.entities import ENTITIES
from gatehouse.plans.bootstrap import set_up
from gatehouse.plans.dimensions import import_and_land, merge_and_archive
from gatehouse.plans.facts import import_passages, load_facts
from gatehouse.plans.intake import open_inbox
from gatehouse.plans.marts import refresh_gate_analysis_mart, refresh_throughput_mart
from gatehouse.session import run_concurrently
from gatehouse.sources.inbox import Inbox
from gatehouse.sources.tables import InputTables
from gatehouse.store.catalog import register_tables
from gatehouse.store.run_log import Run
from gatehouse.store.warehouse import Warehouse
from gatehouse.streaming.landing import land_messages

FULL_RUN = "full_run"

# A job name, a tuple of plans to run sequentially, or a list of plans to run concurrently.
Plan = str | tuple | list

_DIMENSION_PLAN: Plan = (
    ["set_up", *(f"land_{entity.folder}" for entity in ENTITIES)],
    [
        ("merge_departments", "merge_persons", "merge_passcards"),
        ("merge_gates", "merge_locations"),
    ],
)
_EXECUTION_PLAN: Plan = (
    [_DIMENSION_PLAN, ("passages", "messages")],
    "facts",
    ["throughput_mart", "gate_analysis_mart"],
    "catalog",
)


def run_warehouse(
    warehouse: Warehouse,
    inputs: InputTables,
    inbox: Inbox,
    ids_may_be_reused: bool = True,
    skip: Iterable[str] = (),
) -> None:
    """Run every job once, except those named in `skip`. Independent jobs run concurrently.

    A failed job stops the run before any downstream job starts. The next call resumes that run
    under the same id and skips the jobs that succeeded.
    """
    jobs = _build_jobs(warehouse, inputs, inbox, ids_may_be_reused)
    if unknown_jobs := set(skip).difference(jobs):
        raise ValueError(
            f"a full run has no job named {', '.join(sorted(unknown_jobs))}"
        )
    run = warehouse.log.last_run(FULL_RUN)
    completed = run.succeeded_steps() if run else set()
    if not run or FULL_RUN in completed:
        run, completed = warehouse.log.new_run(FULL_RUN), set()
    with run.step(FULL_RUN):
        _run_plan(
            warehouse.spark,
            run,
            {name: jobs[name] for name in jobs.keys() - completed.union(skip)},
            _EXECUTION_PLAN,
        )


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every loaded table and, for dimensions, the number of current rows."""
    tables = {
        **{entity.dimension: schemas.dimension_of(entity) for entity in ENTITIES},
        "landing_passage": schemas.LANDED_PASSAGES,
        "dead_letters": schemas.DEAD_LETTERS,
        "fk_passage": schemas.FACTS,
        "error_fk_passage": schemas.FACT_ERRORS,
        "throughput_datamart": schemas.THROUGHPUT_MART,
        "gate_analysis_datamart": schemas.GATE_ANALYSIS_MART,
    }

    def count_rows(name: str, layout: schemas.TableLayout) -> DataFrame:
        is_dimension = "current_flag" in layout.columns
        current_count = (
            count_if(col("current_flag") == "Y")
            if is_dimension
            else lit(None).cast("bigint")
        )
        return warehouse.read(layout).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            current_count.alias("current_rows"),
        )

    return reduce(
        DataFrame.union, (count_rows(name, layout) for name, layout in tables.items())
    )


def warehouse_full_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
    ids_may_be_reused: bool = True,
    archive_dir: str | None = None,
) -> DataFrame:
    """Bring the warehouse up to date with `data_dir` and return the row counts of its tables.

    If producers never reuse an id for an event on a different day, disable `ids_may_be_reused`
    to avoid scanning the index of all stored ids on every run.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    inputs = InputTables(spark, data_dir)
    run_warehouse(
        warehouse,
        inputs,
        open_inbox(warehouse, inputs, inbox_dir, archive_dir),
        ids_may_be_reused,
    )
    return table_counts(warehouse)


def _build_jobs(
    warehouse: Warehouse, inputs: InputTables, inbox: Inbox, ids_may_be_reused: bool
) -> dict[str, Callable]:
    return {
        "set_up": partial(set_up, warehouse, inputs),
        **{
            f"land_{entity.folder}": partial(
                import_and_land, warehouse, inputs, entity, inbox
            )
            for entity in ENTITIES
        },
        **{
            f"merge_{entity.folder}": partial(
                merge_and_archive, warehouse, entity, inbox
            )
            for entity in ENTITIES
        },
        "passages": partial(import_passages, warehouse, inputs),
        "messages": lambda: land_messages(warehouse, inputs.stream("passage_messages")),
        "facts": partial(load_facts, warehouse, ids_may_be_reused),
        "throughput_mart": partial(refresh_throughput_mart, warehouse),
        "gate_analysis_mart": partial(refresh_gate_analysis_mart, warehouse),
        "catalog": partial(register_tables, warehouse, schemas.WAREHOUSE_TABLES),
    }


def _run_plan(
    spark: SparkSession, run: Run, due: dict[str, Callable], plan: Plan
) -> None:
    if isinstance(plan, list):
        run_concurrently(
            spark, *(partial(_run_plan, spark, run, due, subplan) for subplan in plan)
        )
    elif isinstance(plan, tuple):
        for subplan in plan:
            _run_plan(spark, run, due, subplan)
    elif plan in due:
        with run.job(plan):
            due[plan]()
