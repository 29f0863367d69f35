WITH grid AS (
    SELECT dm_gate_key, (slot // 24)::INT AS week_day, (slot % 24)::INT AS hours, total
    FROM (SELECT dm_gate_key, count(*) AS total FROM granted_passage GROUP BY ALL), range(168) slots (slot)
)
SELECT grid.dm_gate_key, week_day, hours, count(id) AS passages,
       count(*) FILTER (dm_direction_id = 1) AS entries, count(*) FILTER (dm_direction_id = 2) AS exits,
       count(id) / total AS share
FROM grid LEFT JOIN granted_passage p
    ON p.dm_gate_key = grid.dm_gate_key AND dayofweek(event_ts) = week_day AND hour(event_ts) = hours
GROUP BY grid.dm_gate_key, week_day, hours, total
