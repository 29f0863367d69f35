SELECT building_id, sampled_at, count(DISTINCT dm_passcard_key) AS occupancy
FROM (
    SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, entered_at), left_at, INTERVAL 15 MINUTE))
              AS sampled_at
    FROM stay JOIN place USING (dm_gate_key)
)
WHERE building_id IS NOT NULL AND sampled_at >= entered_at AND sampled_at < left_at
GROUP BY ALL
