"""Predict the probability that a passage is denied.

Denial rates are computed per gate, per card, per card-gate pair, and by context: card and room security
levels, card validity, gate state and time. A logistic regression then combines these rates. Training
uses two-fold target encoding: each passage gets its rates from the other fold, which avoids target
leakage and matches how the rates behave on unseen passages.
"""

from datetime import datetime
from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    rint,
    when,
    xxhash64,
    zeroifnull,
)

from gatehouse.entities import GATE, LOCATION, PASSCARD
from gatehouse.functions.codes import (
    is_denied,
    is_granted,
    last_valid_day,
    normalized_state,
)
from gatehouse.functions.keys import utc_date_id
from gatehouse.functions.times import is_weekend, utc, utc_date, utc_hour
from gatehouse.models.groupings import group_by_each, statistics_layout, with_statistics
from gatehouse.operators.history import (
    END,
    START,
    deduplicate_per_load,
    to_versions,
    versions,
)
from gatehouse.operators.lookups import lookup_as_of
from gatehouse.operators.passages import passages_with_event_time, with_card_as_of
from gatehouse.schemas import TableLayout
from gatehouse.sources.tables import InputTables
from gatehouse.store.scratch import (
    materialize,
    materialize_and_measure,
    temporary_table,
)
from gatehouse.store.warehouse import Warehouse

GROUPINGS = {
    "by_gate": ["dm_gate_key"],
    "by_card": ["dm_passcard_key"],
    "by_card_at_gate": ["dm_passcard_key", "dm_gate_key"],
    "by_levels": ["security_id", "needed_level"],
    "by_condition": ["validity", "state"],
    "by_time": ["is_weekend", "is_daytime"],
}

FEATURES = sorted({column for grouping in GROUPINGS.values() for column in grouping})

# Log odds are quantized to this step so that similar rows aggregate into one weighted training example.
EVIDENCE_STEP = 0.25

# Each group's rate is smoothed with this many pseudo-observations at the base rate.
PRIOR_PASSAGES = 10

# Weights and risks are rounded to this many decimals to mask floating-point summation order effects.
DECIMALS = 4

# Each array holds one count per training fold.
DENIAL_RATES = statistics_layout(
    "denial_rates", {"passages": "array<bigint>", "denials": "array<bigint>"}
)

DENIAL_WEIGHTS = TableLayout(
    "models",
    "denial_weights",
    {"base_rate": "double", "intercept": "double", "weights": "array<double>"},
)


def with_denial_features(passages: DataFrame, inputs: InputTables) -> DataFrame:
    """Add card, gate, room and time features as of each passage's event time."""
    gates = versions(
        inputs.landed(GATE).withColumn("state", normalized_state()), GATE, "state"
    )
    room_levels = (
        deduplicate_per_load(
            inputs.landed(LOCATION), LOCATION, "gate_id", "security_id"
        )
        .groupBy(col("gate_id").alias("dm_gate_key"), "loaded_at")
        .agg(min_by("security_id", LOCATION.key).alias("needed_level"))
    )
    rooms = to_versions(room_levels, "dm_gate_key", ["needed_level"])
    enriched = lookup_as_of(
        passages, gates.withColumnRenamed(GATE.key, "dm_gate_key"), "dm_gate_key"
    )
    enriched = lookup_as_of(
        enriched, rooms.select("dm_gate_key", "needed_level", START, END), "dm_gate_key"
    )
    enriched = with_card_as_of(
        enriched,
        inputs.landed(PASSCARD),
        "security_id",
        "start_date",
        "expires_at",
        how="left",
    )
    date_id = utc_date_id("event_ts")
    validity = (
        when(isnull("start_date"), "unknown")
        .when(date_id < col("start_date"), "early")
        .when(date_id > last_valid_day(), "expired")
        .otherwise("valid")
    )
    return enriched.withColumns(
        {
            "validity": validity,
            "is_weekend": is_weekend(utc_date("event_ts")),
            "is_daytime": utc_hour("event_ts").between(6, 19),
        }
    )


def half() -> Column:
    """Assign a training passage to fold 0 or 1 by hashing its id."""
    return pmod(xxhash64("id"), lit(2)).cast("int")


def train_denial_model(warehouse: Warehouse, passages: DataFrame) -> None:
    """Fit and store denial rates and weights. Requires the `with_denial_features` columns and `half`."""
    counts, totals = materialize_and_measure(
        passages.groupBy(*FEATURES, "half").agg(
            count("*").alias("passages"), count_if(is_denied()).alias("denials")
        ),
        passages=F.sum("passages"),
        denials=F.sum("denials"),
    )
    rates = warehouse.table(DENIAL_RATES)
    rates.overwrite(
        group_by_each(counts, GROUPINGS).agg(
            _sums_by_half("passages"), _sums_by_half("denials")
        )
    )

    num_passages = totals["passages"] or 0
    num_denials = totals["denials"] or 0
    base_rate = (num_denials + 0.5) / (num_passages + 1)
    intercept = log(base_rate / (1 - base_rate))
    weights = [0.0] * len(GROUPINGS)
    if 0 < num_denials < num_passages:
        encodings = {
            name: _log_odds_ratio(name, base_rate, [1 - col("half")])
            for name in GROUPINGS
        }
        intercept, weights = _fit_logistic_regression(
            with_statistics(counts, rates, GROUPINGS).withColumns(encodings)
        )
    warehouse.table(DENIAL_WEIGHTS).overwrite(
        warehouse.spark.range(1, numPartitions=1).withColumns(
            {
                "base_rate": lit(base_rate),
                "intercept": lit(intercept),
                "weights": lit(weights),
            }
        )
    )


def with_denial_risk(warehouse: Warehouse, passages: DataFrame) -> DataFrame:
    """Add the stored model's `risk` to the output of `with_denial_features`. Handles unseen gates and cards."""
    model = warehouse.read(DENIAL_WEIGHTS).first()
    log_odds = model.intercept + sum(
        weight * _log_odds_ratio(name, model.base_rate, [0, 1])
        for name, weight in zip(GROUPINGS, model.weights, strict=True)
    )
    enriched = with_statistics(passages, warehouse.table(DENIAL_RATES), GROUPINGS)
    return enriched.withColumn(
        "risk", F.round(1 / (1 + exp(-log_odds)), DECIMALS)
    ).drop(*GROUPINGS)


def area_under_curve(scored: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that a denied passage outscores a granted one, with ties counting half.

    The result is exact. The collected histogram has at most one row per risk value at `DECIMALS` precision.
    """
    histogram = (
        scored.groupBy("risk")
        .agg(count_if("denied"), count_if(~col("denied")))
        .collect()
    )
    u_statistic = cumulative_denied = cumulative_granted = 0
    for _, denied, granted in sorted(histogram):
        u_statistic += denied * (cumulative_granted + granted / 2)
        cumulative_denied += denied
        cumulative_granted += granted
    return (
        u_statistic / (cumulative_denied * cumulative_granted)
        if cumulative_denied and cumulative_granted
        else None
    )


def denial_risk_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = utc("2024-03-18"),
) -> DataFrame:
    """Train on passages before `cutoff`, score the rest, and log the ROC AUC."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    inputs = InputTables(spark, data_dir)
    labelled = with_denial_features(
        passages_with_event_time(inputs.passages().where(is_granted() | is_denied())),
        inputs,
    )
    # The id accounts for most of a row's size, so keep it only for the passages to be scored.
    scored_id = when(col("event_ts") >= cutoff, col("id")).alias("id")
    passages = materialize(
        labelled.select(scored_id, "dm_status_id", half().alias("half"), *FEATURES)
    )
    train_denial_model(warehouse, passages.where(isnull("id")))
    predictions = with_denial_risk(warehouse, passages.where(isnotnull("id")))
    scored = materialize(
        predictions.select(
            "id", "dm_gate_key", "dm_passcard_key", is_denied().alias("denied"), "risk"
        )
    )
    with warehouse.log.new_run("denial_risk_model").step("evaluate") as metrics:
        metrics["area_under_curve"] = area_under_curve(scored)
    return scored


def _sums_by_half(column: str) -> Column:
    return array(
        *(F.sum(when(col("half") == fold, col(column)).otherwise(0)) for fold in (0, 1))
    ).alias(column)


def _log_odds_ratio(
    grouping: str, base_rate: float, folds: list[Column | int]
) -> Column:
    """Return the smoothed log odds of denial for the row's group minus the overall log odds."""
    passages, denials = (
        sum(zeroifnull(col(grouping)[field][fold]) for fold in folds)
        for field in ("passages", "denials")
    )
    odds = (denials + PRIOR_PASSAGES * base_rate) / (
        passages - denials + PRIOR_PASSAGES * (1 - base_rate)
    )
    return F.log(odds) - log(base_rate / (1 - base_rate))


def _fit_logistic_regression(counts: DataFrame) -> tuple[float, list[float]]:
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="passages", regParam=0.01, tol=1e-3
    )
    assembler = VectorAssembler(inputCols=list(GROUPINGS), outputCol="features")
    quantized = (
        (rint(col(name) / EVIDENCE_STEP) * EVIDENCE_STEP).alias(name)
        for name in GROUPINGS
    )
    passages = F.sum("passages")
    examples = counts.groupBy(*quantized).agg(
        passages.alias("passages"), (F.sum("denials") / passages).alias("label")
    )
    with temporary_table(examples, "denial-examples") as training_df:
        model = regression.fit(assembler.transform(training_df))
    return round(model.intercept, DECIMALS), [
        round(float(weight), DECIMALS) for weight in model.coefficients
    ]
