SELECT id, lag(id) OVER w AS previous_id, dm_passcard_key, event_ts,
       lag(city) OVER w AS from_city, city AS to_city,
       (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w)) // 1000000 AS gap_seconds
FROM timed_passage JOIN place USING (dm_gate_key) JOIN buildings USING (building_id)
WHERE city IS NOT NULL
WINDOW w AS (PARTITION BY dm_passcard_key ORDER BY event_ts, id)
QUALIFY from_city <> to_city AND event_ts <= lag(event_ts) OVER w + INTERVAL 30 MINUTE
