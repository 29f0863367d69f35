SELECT date_trunc('week', entered_at)::DATE AS week_start, building_id, p.department_id,
       count(*) AS stays, count(DISTINCT dm_passcard_key) AS cards,
       sum((epoch_us(left_at) - epoch_us(entered_at)) // 1000000)::BIGINT AS stay_seconds,
       stay_seconds / nullif(sum(stay_seconds) OVER (PARTITION BY week_start, building_id), 0) AS share
FROM stay
JOIN place USING (dm_gate_key)
ASOF LEFT JOIN passcard_row c ON c.passcard_key = dm_passcard_key AND c.loaded_at <= entered_at
ASOF LEFT JOIN person_row p ON p.person_key = c.person_id AND p.loaded_at <= entered_at
WHERE building_id IS NOT NULL
GROUP BY week_start, building_id, p.department_id
