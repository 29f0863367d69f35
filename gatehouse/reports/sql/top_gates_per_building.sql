SELECT building_id, week_start,
       (row_number() OVER (w ORDER BY passages DESC, dm_gate_key))::INT AS gate_rank,
       dm_gate_key, passages, passages / sum(passages) OVER w AS share
FROM (
    SELECT building_id, date_trunc('week', event_ts)::DATE AS week_start, dm_gate_key, count(*) AS passages
    FROM granted_passage JOIN place USING (dm_gate_key) WHERE building_id IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY building_id, week_start)
QUALIFY gate_rank <= 3
