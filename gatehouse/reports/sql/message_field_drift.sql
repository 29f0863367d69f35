SELECT field_name,
       CASE WHEN field_type = 'VARCHAR' THEN 'string'
            WHEN field_type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(field_type)
            ELSE 'number' END AS json_type,
       count(*) AS messages, min(published_at) AS first_seen, max(published_at) AS last_seen,
       field_name IN ('id', 'dm_gate_key', 'dm_passcard_key', 'dm_status_id', 'dm_direction_id',
                      'timestamp') AS in_schema
FROM message JOIN message_field USING (message_id)
GROUP BY ALL
