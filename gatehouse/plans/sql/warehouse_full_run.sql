WITH landed AS (
    SELECT * FROM passage_row
    UNION ALL BY NAME
    SELECT * FROM delivered_message WHERE reason IS NULL
),
counting AS (SELECT DISTINCT ON (id) * FROM landed ORDER BY message_id NULLS FIRST),
resolved AS (
    SELECT * FROM counting
    WHERE dm_status_id IS NOT NULL AND dm_direction_id IS NOT NULL AND event_ts IS NOT NULL
      AND dm_gate_key::TEXT IN (SELECT cells[1] FROM loaded_version WHERE entity = 'gates')
      AND dm_passcard_key::TEXT IN (SELECT cells[1] FROM loaded_version WHERE entity = 'passcards')
)
SELECT 'dm_' || entity[:-2] AS table_name, count(cells) AS row_count,
       count(*) FILTER (current_flag = 'Y') AS current_rows
FROM record_layout LEFT JOIN loaded_version USING (entity) GROUP BY entity
UNION ALL SELECT 'landing_passage', count(*), NULL FROM landed
UNION ALL SELECT 'dead_letters', count(reason), NULL FROM delivered_message
UNION ALL SELECT 'fk_passage', count(*), NULL FROM resolved
UNION ALL SELECT 'error_fk_passage', count(*), NULL FROM counting ANTI JOIN resolved USING (id)
UNION ALL
SELECT 'throughput_datamart', count(DISTINCT (dm_gate_key, date_trunc('minute', event_ts))), NULL
FROM resolved
UNION ALL
SELECT 'gate_analysis_datamart', count(DISTINCT (dm_gate_key, event_ts::DATE)), NULL FROM resolved
