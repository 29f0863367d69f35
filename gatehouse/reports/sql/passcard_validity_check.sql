SELECT id, dm_passcard_key, dm_gate_key, strftime(event_ts, '%Y%m%d')::INT AS dm_date_id,
       CASE WHEN passcard_key IS NULL THEN 'unknown_card' WHEN dm_date_id < start_date THEN 'not_yet_valid'
            WHEN dm_date_id > expires_at THEN 'expired' END AS verdict,
       person_id, start_date, expires_at
FROM granted_passage
ASOF LEFT JOIN (SELECT * REPLACE (coalesce(expires_at, 21000101) AS expires_at) FROM passcard_row)
    ON passcard_key = dm_passcard_key AND loaded_at <= event_ts
WHERE verdict IS NOT NULL
