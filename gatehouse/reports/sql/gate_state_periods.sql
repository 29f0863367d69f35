WITH change AS (
    SELECT gate_key, lower(trim(state, ' ')) AS plain, loaded_at FROM gate_row
    WINDOW w AS (PARTITION BY gate_key ORDER BY loaded_at)
    QUALIFY row_number() OVER w = 1 OR plain IS DISTINCT FROM lag(plain) OVER w
),
state_period AS (
    SELECT gate_key, plain AS state, loaded_at AS state_from,
           lead(loaded_at) OVER (PARTITION BY gate_key ORDER BY loaded_at) AS state_to
    FROM change
)
SELECT state_period.*, count(id) AS passages, count(*) FILTER (dm_status_id IN (1, 2)) AS granted
FROM state_period LEFT JOIN timed_passage
    ON dm_gate_key = gate_key AND event_ts >= state_from AND event_ts < coalesce(state_to, 'infinity')
GROUP BY ALL
