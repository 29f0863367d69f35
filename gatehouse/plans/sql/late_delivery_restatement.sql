WITH card AS (SELECT *, (person_id, security_id, start_date, expires_at) AS tracked FROM passcard_row),
old_version AS (
    SELECT * FROM card WHERE loaded_at::DATE <> DATE '2024-03-01'
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY passcard_key ORDER BY loaded_at)
),
new_version AS (
    SELECT * FROM card
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY passcard_key ORDER BY loaded_at)
)
SELECT id, dm_passcard_key, event_ts, o.loaded_at AS old_since, n.loaded_at AS new_since,
       o.person_id AS old_person_id, n.person_id AS new_person_id
FROM timed_passage
ASOF LEFT JOIN old_version o ON o.passcard_key = dm_passcard_key AND o.loaded_at <= event_ts
ASOF LEFT JOIN new_version n ON n.passcard_key = dm_passcard_key AND n.loaded_at <= event_ts
WHERE o.loaded_at IS DISTINCT FROM n.loaded_at
