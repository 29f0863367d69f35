WITH flagged AS (
    SELECT *, (event_ts <= lag(event_ts) OVER w + INTERVAL 10 HOUR) IS NOT TRUE AS starts
    FROM streamed_passage WINDOW w AS (PARTITION BY dm_passcard_key ORDER BY event_ts, id)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY dm_passcard_key ORDER BY event_ts, id) AS session_no
    FROM flagged
)
SELECT dm_passcard_key, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS passages,
       count(*) FILTER (dm_status_id IN (3, 4, 5)) AS denied,
       first(dm_gate_key ORDER BY event_ts, id) AS first_gate_key,
       last(dm_gate_key ORDER BY event_ts, id) AS last_gate_key
FROM numbered GROUP BY dm_passcard_key, session_no
