WITH gap AS (
    SELECT dm_gate_key, lag(event_ts) OVER (PARTITION BY dm_gate_key ORDER BY event_ts) AS gap_start,
           event_ts AS gap_end
    FROM timed_passage QUALIFY gap_end > gap_start + INTERVAL 72 HOUR
)
SELECT gap.*, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       lower(trim(g.state, ' ')) AS state, (lower(trim(g.state, ' ')) <> 'working') IS TRUE AS explained
FROM gap ASOF LEFT JOIN gate_row g ON gate_key = dm_gate_key AND loaded_at <= gap_start + INTERVAL 72 HOUR
