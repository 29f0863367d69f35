"""Tests that evaluate the models on held-out data."""

from collections import Counter, defaultdict
from datetime import date
from math import log
from random import Random
from statistics import median

import numpy as np
import pytest

from gatehouse.functions.times import utc
from gatehouse.models import misuse
from gatehouse.models.access_rights import access_rights_recommendation
from gatehouse.models.card_clusters import CLUSTER_CENTRES, card_behaviour_clusters
from gatehouse.models.denial_risk import (
    denial_risk_model,
    with_denial_features,
    with_denial_risk,
)
from gatehouse.models.stay_length import stay_length_model, with_predicted_length
from gatehouse.models.traffic_forecast import forecast_week, gate_traffic_forecast
from gatehouse.sources.tables import InputTables
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    make_dataframe,
    landed,
    make_passage,
    query,
    rows_of,
    write_tables,
)


def flip_outcome(row: tuple) -> tuple:
    return *row[:3], {1: 3, 3: 1}.get(row[3], row[3]), *row[4:]


def area_under_curve(scores_and_labels: list[tuple[float, bool]]) -> float:
    score, label = np.array(scores_and_labels).T
    return (
        np.sign(np.subtract.outer(score[label == 1], score[label == 0])).mean() + 1
    ) / 2


def read_logged_metrics(warehouse) -> dict[str, float]:
    return {
        name: float(value)
        for name, value in warehouse.log.read().first().details.items()
    }


def test_forecast_beats_mean_baseline_and_is_reproducible_from_saved_model(
    spark, medium_dir, warehouse
):
    forecasts_df = gate_traffic_forecast(spark, medium_dir, warehouse.folder.path)
    assert rows_of(
        forecasts_df, "dm_gate_key", "forecast_date", "baseline", "actual"
    ) == query(
        medium_dir,
        """SELECT dm_gate_key, DATE '2024-03-25' + ahead::INT AS day,
                  count(*) FILTER (event_ts::DATE BETWEEN '2024-02-05' AND '2024-03-24') / 49 AS baseline,
                  count(*) FILTER (event_ts::DATE = DATE '2024-03-25' + ahead::INT)
           FROM timed_passage, range(7) days (ahead) GROUP BY dm_gate_key, day HAVING baseline > 0""",
    )
    forecast, baseline, actual = np.array(
        rows_of(forecasts_df, "forecast", "baseline", "actual")
    ).T
    errors = {
        "forecast_error": abs(forecast - actual).sum(),
        "baseline_error": abs(baseline - actual).sum(),
    }
    assert forecast.min() >= 0
    assert errors["forecast_error"] <= 0.8 * errors["baseline_error"]
    assert read_logged_metrics(warehouse) == pytest.approx(errors)
    assert rows_of(forecast_week(warehouse, date(2024, 3, 25))) == rows_of(
        forecasts_df.drop("actual")
    )


def test_denial_risk_meets_holdout_auc_threshold_and_is_reproducible_from_saved_model(
    spark, medium_dir, warehouse
):
    scored_df = denial_risk_model(spark, medium_dir, warehouse.folder.path)
    holdout_filter = "dm_status_id BETWEEN 1 AND 5 AND event_ts >= '2024-03-18'"
    labels = query(
        medium_dir, f"SELECT id, dm_status_id >= 3 FROM passage WHERE {holdout_filter}"
    )
    assert rows_of(scored_df, "id", "denied") == labels
    risks = rows_of(scored_df, "risk", "denied")
    auc = area_under_curve(risks)
    assert all(0 <= risk <= 1 for risk, _ in risks)
    assert auc >= 0.65
    assert read_logged_metrics(warehouse) == pytest.approx({"area_under_curve": auc})

    inputs = InputTables(spark, medium_dir)
    unlabelled_df = (
        inputs.passages().where(holdout_filter).distinct().drop("dm_status_id")
    )
    rescored_df = with_denial_risk(
        warehouse, with_denial_features(unlabelled_df, inputs)
    )
    assert rows_of(rescored_df, "id", "risk") == rows_of(scored_df, "id", "risk")


def test_stay_length_model_beats_median_baseline_and_handles_unseen_keys(
    spark, medium_dir, warehouse
):
    scored_df = stay_length_model(spark, medium_dir, warehouse.folder.path)
    durations_sql = (
        "SELECT id, (epoch_us(left_at) - epoch_us(entered_at)) // 1000000 FROM stay"
    )
    assert rows_of(scored_df, "id", "stay_seconds") == query(
        medium_dir, f"{durations_sql} WHERE entered_at >= '2024-03-18'"
    )
    global_median = median(
        duration
        for _, duration in query(
            medium_dir, f"{durations_sql} WHERE left_at < '2024-03-18'"
        )
    )
    actual, predicted = np.array(
        rows_of(scored_df, "stay_seconds", "predicted_seconds")
    ).T
    assert 0 <= predicted.min() <= predicted.max() <= 16 * 3600
    assert abs(predicted - actual).sum() <= 0.6 * abs(global_median - actual).sum()
    assert read_logged_metrics(warehouse)["mean_error"] == pytest.approx(
        abs(predicted - actual).mean()
    )

    schema = {
        "dm_passcard_key": "bigint",
        "dm_gate_key": "bigint",
        "entered_at": "timestamp",
    }
    cold_start_df = with_predicted_length(
        warehouse, make_dataframe(spark, [(-9, -9, utc("2024-05-01"))], **schema)
    )
    assert cold_start_df.first().predicted_seconds == pytest.approx(
        global_median, abs=30
    )


@pytest.mark.parametrize(
    ("job", "cutoff", "change", "columns"),
    [
        (denial_risk_model, "2024-03-18", lambda row: [flip_outcome(row)], "id risk"),
        (
            gate_traffic_forecast,
            "2024-03-25",
            lambda row: [],
            "dm_gate_key forecast_date forecast",
        ),
    ],
)
def test_predictions_are_independent_of_holdout_rows_and_row_order(
    spark, odd_dir, tmp_path, job, cutoff, change, columns
):
    tables = make_edge_case_tables()
    replacements = (
        change(row) if row[5] and row[5] >= utc(cutoff) else [row]
        for row in reversed(tables["passages"])
    )
    changed_dir = write_tables(
        tmp_path,
        **tables | {"passages": [row for rows in replacements for row in rows]},
    )
    assert rows_of(job(spark, changed_dir), *columns.split()) == rows_of(
        job(spark, odd_dir), *columns.split()
    )


def test_clusters_are_compact_persisted_and_reproducible(spark, medium_dir, warehouse):
    clustered_df = card_behaviour_clusters(spark, medium_dir, warehouse.folder.path)
    shares_sql = ", ".join(
        f"avg((hour(event_ts) // 4 = {bucket})::INT)" for bucket in range(6)
    )
    expected = query(
        medium_dir,
        f"""SELECT dm_passcard_key, count(*) AS entries, [{shares_sql}, avg((isodow(event_ts) > 5)::INT)]
            FROM granted_passage WHERE dm_direction_id = 1 GROUP BY dm_passcard_key HAVING entries >= 10""",
    )
    rows = rows_of(clustered_df)
    assert [row[:3] for row in rows] == [
        (card, entries, pytest.approx(profile)) for card, entries, profile in expected
    ]
    profiles, clusters, distances = (
        np.array([row[column] for row in rows]) for column in (2, 3, 4)
    )
    centres = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centres[clusters], axis=1), abs=1e-9
    )
    assert (distances**2).sum() <= 0.45 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    stored_centres = [
        centre
        for _, centre in rows_of(
            warehouse.read(CLUSTER_CENTRES), "cluster_no", "centre"
        )
    ]
    assert np.array(stored_centres) == pytest.approx(centres, abs=1e-9)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert (
        rows_of(card_behaviour_clusters(other_session, medium_dir, partitions=8))
        == rows
    )


@pytest.fixture(scope="module")
def office_dir(tmp_path_factory) -> str:
    """Write synthetic data for six colleagues.

    Cards 1-5 use gate 1 every weekday morning. Card 2 also uses gate 2; card 1 has one anomalous night-time passage.
    """
    days = [day for day in range(1, 29) if date(2024, 2, day).weekday() < 5]
    passages = [
        make_passage(f"{card} {day}", f"2024-02-{day:02} 09:30", 1, card)
        for card in range(1, 6)
        for day in days
    ]
    passages += [
        make_passage(f"lab {day}", f"2024-02-{day:02} 10:00", gate=2, card=2)
        for day in days
    ]
    passages.append(make_passage("night", "2024-02-18 02:00", gate=3, card=1, status=3))
    staff = [(f"p{n}", "d", 1, "Ann", "Lee", 1, None, None, None) for n in range(1, 7)]
    rooms = [(str(gate), gate // 3, 4 - gate, gate, 1, 0, "") for gate in (1, 2, 3)]
    levels = {1: 1, 2: 1, 3: 3, 4: 4, 5: 9, 6: 2, 7: 1}
    return write_tables(
        tmp_path_factory.mktemp("office"),
        passages=passages,
        person_landing=landed(("2024-01-01", staff)),
        passcard_landing=landed(
            (
                "2024-01-01",
                [(n, f"p{n}", level, 20240101, None) for n, level in levels.items()],
            )
        ),
        location_landing=landed(("2024-01-01", rooms)),
        security_levels=[
            (level, parent, None, None, None)
            for level, parent in ((1, 1), (2, 1), (3, 2), (4, 4))
        ],
    )


def test_only_anomalous_night_is_flagged_for_review(spark, office_dir):
    flagged_df = misuse.card_misuse_anomaly_scores(spark, office_dir).where(
        "needs_check"
    )
    assert rows_of(flagged_df, "dm_passcard_key", "event_date", "denied") == [
        (1, date(2024, 2, 18), 1)
    ]


def test_injected_misuse_days_score_higher_than_normal_days(
    spark, medium_dir, tmp_path
):
    def read_rows(table: str) -> list[tuple]:
        return rows_of(InputTables(spark, medium_dir).read(table))

    # Simulate misuse by reassigning a sample of card-days to other cards.
    rng, passages = Random(1), [row for row in read_rows("passages") if row[5]]
    card_days = sorted({(row[2], row[5].date()) for row in passages})
    reassignments = {
        card_day: rng.choice(card_days)[0] for card_day in rng.sample(card_days, 80)
    }
    passages = [
        (*row[:2], reassignments.get((row[2], row[5].date()), row[2]), *row[3:])
        for row in passages
    ]
    landing_tables = {
        name: read_rows(name)
        for name in ("person_landing", "passcard_landing", "location_landing")
    }
    scores_df = misuse.card_misuse_anomaly_scores(
        spark, write_tables(tmp_path, passages=passages, **landing_tables)
    )

    misuse_days = {(card, day) for (_, day), card in reassignments.items()}
    daily_scores = rows_of(scores_df, "dm_passcard_key", "event_date", "score")
    assert (
        area_under_curve(
            [(score, (card, day) in misuse_days) for card, day, score in daily_scores]
        )
        >= 0.8
    )


def test_misuse_scores_match_reference_implementation(spark, odd_dir):
    passages = query(
        odd_dir,
        """SELECT dm_passcard_key, event_ts::DATE, person_id, department_id, dm_status_id, dm_gate_key, building_id,
                  hour(event_ts) // 3 + 8 * (isodow(event_ts) > 5)::INT
           FROM timed_passage ASOF JOIN passcard_row c ON passcard_key = dm_passcard_key AND c.loaded_at <= event_ts
           LEFT JOIN latest_person ON person_key = person_id LEFT JOIN place USING (dm_gate_key)""",
    )
    daily_features = defaultdict(set)
    denial_counts = Counter()
    for card, day, person, dept, status, *features in passages:
        denial_counts[card, day, person, dept] += status in (3, 4, 5)
        daily_features[card, day, person, dept] |= {
            f for f in enumerate([*features, "present"]) if f[1] is not None
        }
    feature_days = {
        (*key[1:], feature)
        for key, features in daily_features.items()
        for feature in features
    }
    person_counts = Counter((person, feature) for _, person, _, feature in feature_days)
    dept_counts = Counter((dept, feature) for _, _, dept, feature in feature_days)

    def compute_surprisal(person, dept, feature, present=(3, "present")):
        peer_count, peer_days = (
            dept_counts[dept, f] - person_counts[person, f] for f in (feature, present)
        )
        prior = (
            misuse.PEER_PRIOR_DAYS
            * (peer_count + 1)
            / (peer_days + misuse.UNSEEN_PRIOR_DAYS)
        )
        return -log(
            (person_counts[person, feature] - 1 + prior)
            / (person_counts[person, present] - 1 + misuse.PEER_PRIOR_DAYS)
        )

    building_counts = {
        key: sum(kind == 1 for kind, _ in features)
        for key, features in daily_features.items()
    }
    expected = {
        key: sum(
            max(
                (compute_surprisal(*key[2:], f) for f in features if f[0] == kind),
                default=0,
            )
            for kind in range(3)
        )
        + sum(
            log(len(daily_features) / sum(n >= counts[key] for n in counts.values()))
            for counts in (denial_counts, building_counts)
        )
        for key, features in daily_features.items()
    }
    columns = ("dm_passcard_key", "event_date", "person_id", "department_id", "score")
    scores = rows_of(misuse.card_misuse_anomaly_scores(spark, odd_dir), *columns)
    assert {row[:4]: row[4] for row in scores} == pytest.approx(expected)


def test_misuse_scores_rank_confirmed_cases_above_days_without_a_case(
    spark, medium_dir
):
    cases = rows_of(
        spark.read.parquet(f"{medium_dir}/misuse_cases.parquet"),
        "passcard_key",
        "case_date",
        "outcome",
    )
    suspected = {case[:2] for case in cases}
    confirmed = {case[:2] for case in cases if case[2] == "confirmed"}
    daily_scores = rows_of(
        misuse.card_misuse_anomaly_scores(spark, medium_dir),
        "dm_passcard_key",
        "event_date",
        "score",
    )
    scores_and_labels = [
        (row[2], row[:2] in confirmed)
        for row in daily_scores
        if row[:2] not in suspected - confirmed
    ]
    assert area_under_curve(scores_and_labels) > 0.8


def test_access_rights_are_reduced_to_holder_and_peer_usage_and_never_expanded(
    spark, office_dir
):
    assert rows_of(
        access_rights_recommendation(spark, office_dir),
        "passcard_key",
        "recommended_level",
        "action",
    ) == [
        (1, 3, "reduce"),
        (2, 2, "reduce"),
        (3, 3, "keep"),
        (4, 4, "no_evidence"),
        (5, 9, "unknown_level"),
        (6, 3, "reduce"),
        (7, 1, "no_evidence"),
    ]


def test_reduced_rights_still_allow_nearly_all_holdout_entries(spark, medium_dir):
    reductions_df = access_rights_recommendation(
        spark, medium_dir, day=date(2024, 3, 18)
    ).where("action = 'reduce'")
    levels = {
        card: level_pair
        for card, *level_pair in rows_of(
            reductions_df, "passcard_key", "current_level", "recommended_level"
        )
    }
    parents = dict(
        query(medium_dir, "SELECT security_id, parent_id FROM security_levels")
    )

    def has_access(level: int, room_level: int) -> bool:
        return level == room_level or (
            parents.get(room_level, room_level) != room_level
            and has_access(level, parents[room_level])
        )

    holdout_entries = query(
        medium_dir,
        "SELECT dm_passcard_key, security_id FROM granted_passage JOIN place USING (dm_gate_key) "
        "WHERE event_ts >= '2024-03-18' AND dm_direction_id = 1",
    )
    allowed = [
        has_access(levels[card][1], room_level)
        for card, room_level in holdout_entries
        if card in levels and has_access(levels[card][0], room_level)
    ]
    assert sum(allowed) >= 0.9 * len(allowed) > 0
