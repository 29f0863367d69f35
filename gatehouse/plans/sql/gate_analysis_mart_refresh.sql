SELECT gate_key, strftime(event_ts, '%Y%m%d')::INT AS dm_date_id, count(*) AS passages,
       count(*) FILTER (dm_direction_id = 1) AS entries, count(*) FILTER (dm_direction_id = 2) AS exits,
       count(*) FILTER (dm_status_id IN (1, 2)) AS granted,
       count(*) FILTER (dm_status_id IN (3, 4, 5)) AS denied,
       count(DISTINCT dm_passcard_key) AS cards, denied / count(*) AS denied_share, rated_throughput
FROM fact JOIN latest_gate ON gate_key = dm_gate_key
GROUP BY gate_key, dm_date_id, rated_throughput
