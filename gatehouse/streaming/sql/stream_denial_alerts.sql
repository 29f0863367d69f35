SELECT dm_gate_key, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS passages,
       count(*) FILTER (dm_status_id IN (3, 4, 5)) AS denied,
       count(DISTINCT dm_passcard_key) FILTER (dm_status_id IN (3, 4, 5)) AS denied_cards
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM streamed_passage
)
GROUP BY dm_gate_key, window_start
HAVING denied >= 3 AND 2 * denied >= count(*)
