SELECT dm_gate_key, published_at::DATE AS publish_date, count(*) AS passages,
       count(*) FILTER (event_ts IS NULL) AS untimed,
       count(*) FILTER (event_ts > published_at + INTERVAL 1 SECOND) AS ahead,
       count(*) FILTER (event_ts < published_at - INTERVAL 365 DAY) AS restarted,
       count(event_ts) >= 3 AND bool_and(epoch_us(event_ts) % 1000000 = 0) AS whole_seconds_only,
       max(epoch_us(event_ts) - epoch_us(published_at))
           FILTER (event_ts > published_at + INTERVAL 1 SECOND) // 1000000 AS seconds_ahead
FROM passage
GROUP BY dm_gate_key, publish_date
HAVING untimed + ahead + restarted > 0 OR whole_seconds_only
