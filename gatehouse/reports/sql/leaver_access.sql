SELECT person_id, department_id, end_date, count(*) AS passages, count(DISTINCT dm_passcard_key) AS cards,
       count(DISTINCT dm_gate_key) AS gates, min(event_ts) AS first_at, max(event_ts) AS last_at,
       (max(event_ts)::DATE - end_date)::INT AS days_after
FROM granted_passage
ASOF JOIN passcard_row c ON passcard_key = dm_passcard_key AND c.loaded_at <= event_ts
JOIN latest_person ON person_key = person_id
WHERE event_ts::DATE > end_date
GROUP BY person_id, department_id, end_date
