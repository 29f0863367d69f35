WITH flagged AS (
    SELECT *, (event_ts <= lag(event_ts) OVER w + INTERVAL 120 SECOND) IS NOT TRUE AS starts
    FROM denied_passage WINDOW w AS (PARTITION BY dm_passcard_key ORDER BY event_ts, id)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY dm_passcard_key ORDER BY event_ts, id) AS run_no FROM flagged
),
burst AS (
    SELECT dm_passcard_key, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS attempts,
           count(DISTINCT dm_gate_key) AS gates
    FROM numbered GROUP BY dm_passcard_key, run_no HAVING count(*) >= 3
)
SELECT *, EXISTS (
    SELECT 1 FROM granted_passage g
    WHERE g.dm_passcard_key = burst.dm_passcard_key
      AND g.event_ts > ended_at AND g.event_ts <= ended_at + INTERVAL 120 SECOND
) AS then_granted
FROM burst
