WITH known AS (
    SELECT week_start, person_row.*
    FROM (SELECT DATE '2024-02-05' + 7 * week::INT AS week_start FROM range(8) weeks (week))
    JOIN person_row ON loaded_at <= week_start
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY week_start, person_key)
),
present AS (
    SELECT date_trunc('week', event_ts)::DATE AS week_start, person_id AS person_key,
           count(DISTINCT event_ts::DATE) AS days
    FROM granted_passage ASOF JOIN passcard_row ON passcard_key = dm_passcard_key AND loaded_at <= event_ts
    GROUP BY ALL
)
SELECT week_start, department_id, count(*) AS staff, count(days) AS attendees,
       coalesce(sum(days), 0)::BIGINT AS person_days, count(*) FILTER (days >= 3) AS regulars,
       person_days / staff AS days_per_head
FROM known LEFT JOIN present USING (week_start, person_key)
WHERE (start_date > week_start OR end_date < week_start) IS NOT TRUE
GROUP BY week_start, department_id
