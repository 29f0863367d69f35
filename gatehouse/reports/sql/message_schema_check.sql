WITH declared (field_name, is_text) AS (
    VALUES ('id', true), ('dm_gate_key', false), ('dm_passcard_key', false), ('dm_status_id', false),
           ('dm_direction_id', false), ('timestamp', true)
),
found AS (
    SELECT *, coalesce(field_type, 'NULL') <> 'NULL' AS is_present,
           if(is_text, text_value IS NOT NULL, integer_value IS NOT NULL) AS is_typed
    FROM (SELECT * FROM message, declared) LEFT JOIN message_field USING (message_id, field_name)
)
SELECT published_at::DATE AS publish_date, field_name, count(*) - count(document) AS unreadable,
       count(document) FILTER (NOT is_present) AS missing,
       count(*) FILTER (is_present AND NOT is_typed) AS wrong_type, count(*) FILTER (is_typed) AS valid
FROM found GROUP BY ALL
