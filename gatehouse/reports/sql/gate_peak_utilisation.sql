WITH loaded AS (
    SELECT dm_gate_key, event_ts::DATE AS event_date, count(*) OVER (
               PARTITION BY dm_gate_key ORDER BY epoch_us(event_ts)
               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS peak_load,
           event_ts AS peak_at
    FROM granted_passage
)
SELECT loaded.*, rated_throughput, peak_load / nullif(rated_throughput, 0) AS utilisation
FROM loaded LEFT JOIN latest_gate ON gate_key = dm_gate_key
QUALIFY row_number() OVER (PARTITION BY dm_gate_key, event_date ORDER BY peak_load DESC, peak_at) = 1
