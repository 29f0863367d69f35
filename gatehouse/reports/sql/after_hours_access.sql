WITH entered AS (
    SELECT person_id, event_ts, isodow(event_ts) > 5 AS on_weekend,
           NOT on_weekend AND (hour(event_ts) < 6 OR hour(event_ts) >= 20) AS at_night
    FROM granted_passage ASOF JOIN passcard_row ON passcard_key = dm_passcard_key AND loaded_at <= event_ts
    WHERE dm_direction_id = 1
)
SELECT person_id, date_trunc('month', event_ts)::DATE AS month_start, count(*) AS entries,
       count(*) FILTER (on_weekend) AS weekend_entries, count(*) FILTER (at_night) AS night_entries,
       count(DISTINCT event_ts::DATE) FILTER (on_weekend OR at_night) AS after_hours_days,
       (weekend_entries + night_entries) / entries AS after_hours_share
FROM entered GROUP BY person_id, month_start HAVING after_hours_days > 0
