WITH attempt AS (
    SELECT id, dm_gate_key, dm_passcard_key, published_at::DATE + 1 AS first_run,
           (SELECT min(loaded_at) FROM gate_row WHERE gate_key = dm_gate_key) AS gate_known,
           (SELECT min(loaded_at) FROM passcard_row WHERE passcard_key = dm_passcard_key) AS card_known
    FROM timed_passage WHERE dm_status_id IS NOT NULL AND dm_direction_id IS NOT NULL
)
SELECT id, dm_gate_key, dm_passcard_key,
       CASE WHEN gate_known < first_run THEN 'passcard' WHEN card_known < first_run THEN 'gate'
            ELSE 'both' END AS missing,
       first_run,
       CASE WHEN gate_known IS NOT NULL AND card_known IS NOT NULL
            THEN greatest(gate_known, card_known)::DATE + 1 END AS resolved_run,
       (resolved_run - first_run)::INT AS days_waited
FROM attempt
WHERE (gate_known < first_run AND card_known < first_run) IS NOT TRUE
