WITH judged AS (
    SELECT *, CASE WHEN dm_status_id IS NULL OR dm_direction_id IS NULL OR event_ts IS NULL THEN 'incomplete'
                   WHEN dm_gate_key NOT IN (SELECT gate_key FROM gate_landing) THEN 'gate'
                   WHEN dm_passcard_key NOT IN (SELECT passcard_key FROM passcard_landing) THEN 'passcard'
                   ELSE 'fact' END AS fate
    FROM (SELECT *, count(*) AS copies FROM passage_row GROUP BY ALL)
)
SELECT published_at::DATE AS publish_date, sum(copies)::BIGINT AS landed_rows,
       sum(copies - 1)::BIGINT AS repeated_rows, max(copies) AS most_copies,
       count(*) FILTER (fate = 'incomplete') AS incomplete, count(*) FILTER (fate = 'gate') AS unknown_gate,
       count(*) FILTER (fate = 'passcard') AS unknown_passcard, count(*) FILTER (fate = 'fact') AS facts,
       count(*) FILTER (fate = 'fact' AND event_ts::DATE <> published_at::DATE) AS facts_other_day
FROM judged GROUP BY ALL
