SELECT dm_passcard_key, count(*) AS checks, count(*) FILTER (dm_status_id = 2) AS let_through,
       count(*) FILTER (dm_status_id = 4) AS refused, (let_through + refused) / checks AS failure_rate,
       count(DISTINCT dm_gate_key) FILTER (dm_status_id IN (2, 4)) AS failed_gates
FROM passage JOIN place USING (dm_gate_key) JOIN security_levels USING (security_id)
WHERE dm_status_id IN (1, 2, 4) AND biometric_verification = 'TRUE'
GROUP BY dm_passcard_key
