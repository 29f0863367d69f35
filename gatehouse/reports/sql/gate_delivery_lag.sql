SELECT dm_gate_key, count(*) AS passages,
       count(*) FILTER (lag_us < -1000000) AS early, count(*) FILTER (lag_us > 600000000) AS late,
       list(lag_us ORDER BY lag_us)[(count(*) + 1) // 2] AS median_lag_us,
       list(lag_us ORDER BY lag_us)[(99 * count(*) + 99) // 100] AS p99_lag_us,
       max(lag_us) AS max_lag_us
FROM (SELECT dm_gate_key, epoch_us(published_at) - epoch_us(event_ts) AS lag_us FROM timed_passage)
GROUP BY dm_gate_key
