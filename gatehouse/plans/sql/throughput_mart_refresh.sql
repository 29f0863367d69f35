SELECT surrogate_key AS dm_gate_id, dm_gate_key AS gate_key,
       date_trunc('minute', event_ts) AS minute_start, count(*) AS throughput
FROM fact JOIN last_landed_version ON entity = 'gates' AND key = dm_gate_key::TEXT
GROUP BY ALL
