WITH hourly AS (
    SELECT dm_gate_key, date_trunc('hour', event_ts) AS hour_start, count(*) AS passages
    FROM timed_passage GROUP BY ALL
),
compared AS (
    SELECT h.*, coalesce(sum(p.passages), 0)::BIGINT AS prior_total
    FROM hourly h LEFT JOIN hourly p
        ON p.dm_gate_key = h.dm_gate_key AND hour(p.hour_start) = hour(h.hour_start)
       AND p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT compared.*, 7 * passages / nullif(prior_total, 0) AS ratio
FROM compared
JOIN (SELECT dm_gate_key, min(event_ts) AS earliest FROM timed_passage GROUP BY ALL) USING (dm_gate_key)
WHERE passages >= 8 AND 7 * passages > 4 * prior_total AND earliest <= hour_start - INTERVAL 7 DAY
