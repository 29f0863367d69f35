SELECT passcard_key, person_id, security_id, last_used_at,
       CASE WHEN person_key IS NULL THEN 'unknown' WHEN end_date < DATE '2024-04-01' THEN 'left'
            ELSE 'active' END AS holder_status
FROM latest_passcard c
LEFT JOIN latest_person ON person_key = person_id
LEFT JOIN (
    SELECT dm_passcard_key, max(event_ts) AS last_used_at FROM granted_passage
    WHERE event_ts < TIMESTAMP '2024-04-01' GROUP BY ALL
) ON dm_passcard_key = passcard_key
WHERE c.start_date <= 20240302 AND (expires_at IS NULL OR expires_at >= 20240401)
  AND (last_used_at IS NULL OR last_used_at < TIMESTAMP '2024-03-02')
