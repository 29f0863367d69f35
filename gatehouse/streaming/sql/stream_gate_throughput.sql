SELECT dm_gate_key, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, count(*) AS passages,
       count(*) FILTER (dm_status_id IN (1, 2) AND dm_direction_id = 1) AS entries,
       count(*) FILTER (dm_status_id IN (1, 2) AND dm_direction_id = 2) AS exits,
       count(*) FILTER (dm_status_id IN (3, 4, 5)) AS denied
FROM streamed_passage GROUP BY ALL
