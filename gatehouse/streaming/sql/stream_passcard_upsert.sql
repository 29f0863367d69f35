SELECT passcard_key, person_id, security_id, start_date, coalesce(expires_at, 21000101) AS expires_at,
       loaded_at AS updated_at, first_loaded_at, rows_seen
FROM latest_passcard JOIN (
    SELECT passcard_key, timezone('UTC', min(loaded_at)) AS first_loaded_at, count(*) AS rows_seen
    FROM passcard_landing GROUP BY passcard_key
) USING (passcard_key)
