SELECT surrogate_key AS dm_passcard_id, cells[1]::BIGINT AS passcard_key, cells[2] AS person_id,
       p.since AS person_since, cells[3]::BIGINT AS security_id, cells[4]::BIGINT AS start_date,
       coalesce(cells[5]::BIGINT, 21000101) AS expires_at,
       effective_start_date, effective_end_date, current_flag, hash_key
FROM loaded_version v
ASOF LEFT JOIN (SELECT * FROM landed_version WHERE entity = 'persons') p
    ON p.key = cells[2] AND p.since <= effective_start_date
WHERE v.entity = 'passcards'
