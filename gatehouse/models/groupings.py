"""Statistics over multiple grouping sets of the same rows, such as per gate, per card and per pair.

All groupings are aggregated in one shuffle and stored in one table, partitioned by grouping and keyed
by a 64-bit hash of each group. The table grows with the number of gates and cards, so it is applied
through joins and never collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, isnull, posexplode, struct, xxhash64
from pyspark.sql.group import GroupedData

from gatehouse.operators.lookups import lookup
from gatehouse.schemas import Columns, TableLayout
from gatehouse.store.tables import StoredTable

Groupings = dict[str, list[str]]


def statistics_layout(name: str, stat_columns: Columns) -> TableLayout:
    return TableLayout(
        "models",
        name,
        {"grouping_no": "int", "group_key": "bigint"} | stat_columns,
        "grouping_no",
    )


def group_by_each(df: DataFrame, groupings: Groupings) -> GroupedData:
    keys = array(*map(_group_key, groupings.values()))
    return df.select("*", posexplode(keys).alias("grouping_no", "group_key")).groupBy(
        "grouping_no", "group_key"
    )


def with_statistics(
    df: DataFrame, table: StoredTable, groupings: Groupings
) -> DataFrame:
    """Add a struct per grouping with the statistics of the row's group; null for an unseen group."""
    stat_columns = [
        name for name in table.columns if name not in ("grouping_no", "group_key")
    ]
    for grouping_no, (name, columns) in enumerate(groupings.items()):
        group_stats = table.read([grouping_no]).select(
            "group_key", struct(*stat_columns).alias(name)
        )
        df = lookup(
            df.withColumn("group_key", _group_key(columns)), group_stats, "group_key"
        )
    return df.drop("group_key")


def _group_key(columns: list[str]) -> Column:
    # xxhash64 skips nulls, so include null indicators to distinguish keys by null position.
    return xxhash64(*columns, *map(isnull, columns))
