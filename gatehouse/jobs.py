"""Job discovery and execution. A job is a public function whose first parameters are `spark` and `data_dir`."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from gatehouse.store.warehouse import Warehouse

Job = Callable[..., DataFrame]

PACKAGES = ("plans", "streaming", "reports", "models")


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return a package's jobs, keyed by name."""
    parent = import_module(f"gatehouse.{package}")
    modules = (
        import_module(f"{parent.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(parent.__path__)
    )
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if _is_job(name, value)
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def trigger(
    job: Job,
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    **options,
) -> DataFrame:
    """Run a job. If `warehouse_dir` is set, record its start, end and status in the run log under a new run id."""
    if warehouse_dir is None:
        return job(spark, data_dir, **options)
    with Warehouse(spark, warehouse_dir).log.new_run(job.__name__).job(job.__name__):
        return job(spark, data_dir, warehouse_dir=warehouse_dir, **options)


def _is_job(name: str, value: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(value):
        return False
    return list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]
