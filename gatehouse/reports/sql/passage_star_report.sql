SELECT year(event_ts)::INT AS year, month(event_ts)::INT AS month,
       (isodow(event_ts) <= 5)::INT AS day_is_weekday, hour(event_ts)::INT AS hours,
       [200, 203, 401, 402, 404][dm_status_id] AS status_code, ['in', 'out'][dm_direction_id] AS direction,
       state AS gate_state, name AS security_name,
       count(*) AS passages, count(DISTINCT dm_passcard_key) AS cards
FROM fact
JOIN latest_gate ON gate_key = dm_gate_key
JOIN latest_passcard ON passcard_key = dm_passcard_key
LEFT JOIN security_levels USING (security_id)
WHERE dm_status_id BETWEEN 1 AND 5 AND dm_direction_id IN (1, 2)
  AND event_ts::DATE BETWEEN DATE '1899-01-01' AND DATE '2999-01-01'
GROUP BY ALL
