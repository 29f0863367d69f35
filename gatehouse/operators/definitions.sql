-- The notions that the SQL statements of all queries share. Times are naive and in UTC.
WITH
passage_row AS (
    SELECT * REPLACE (timezone('UTC', event_ts) AS event_ts, timezone('UTC', published_at) AS published_at)
    FROM passages
),
passage AS (SELECT DISTINCT * FROM passage_row),
timed_passage AS (SELECT * FROM passage WHERE event_ts IS NOT NULL),
granted_passage AS (SELECT * FROM timed_passage WHERE dm_status_id IN (1, 2)),
denied_passage AS (SELECT * FROM timed_passage WHERE dm_status_id IN (3, 4, 5)),
streamed_passage AS (SELECT * FROM timed_passage WHERE published_at <= event_ts + INTERVAL 48 HOUR),
fact AS (
    SELECT * FROM timed_passage
    WHERE dm_status_id IS NOT NULL AND dm_direction_id IS NOT NULL
      AND dm_gate_key IN (SELECT gate_key FROM gate_landing)
      AND dm_passcard_key IN (SELECT passcard_key FROM passcard_landing)
),
stay AS (
    SELECT id, lead(id) OVER w AS exit_id, dm_passcard_key, dm_gate_key,
           event_ts AS entered_at, lead(event_ts) OVER w AS left_at
    FROM granted_passage
    WHERE dm_direction_id IN (1, 2)
    WINDOW w AS (PARTITION BY dm_passcard_key, dm_gate_key ORDER BY event_ts, id)
    QUALIFY dm_direction_id = 1 AND lead(dm_direction_id) OVER w = 2
        AND left_at <= entered_at + INTERVAL 16 HOUR
),
gate_move AS (
    SELECT dm_passcard_key, lag(dm_gate_key) OVER w AS from_gate, dm_gate_key AS to_gate,
           epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) AS micros
    FROM granted_passage
    WINDOW w AS (PARTITION BY dm_passcard_key ORDER BY event_ts, id)
    QUALIFY from_gate <> to_gate AND micros <= 14400000000
),

-- The counting rows of each landing table: the last per key and load.
person_row AS (
    SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM person_landing
    QUALIFY row_id = max(row_id) OVER (PARTITION BY person_key, loaded_at)
),
department_row AS (
    SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM department_landing
    WHERE department_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY department_key, loaded_at)
),
gate_row AS (
    SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM gate_landing
    QUALIFY row_id = max(row_id) OVER (PARTITION BY gate_key, loaded_at)
),
location_row AS (
    SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM location_landing
    QUALIFY row_id = max(row_id) OVER (PARTITION BY location_key, loaded_at)
),
passcard_row AS (
    SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM passcard_landing
    QUALIFY row_id = max(row_id) OVER (PARTITION BY passcard_key, loaded_at)
),

latest_person AS (FROM person_row QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY person_key)),
latest_department AS (FROM department_row QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY department_key)),
latest_location AS (FROM location_row QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY location_key)),
latest_passcard AS (FROM passcard_row QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY passcard_key)),
latest_gate AS (
    SELECT *, CASE WHEN regexp_full_match(throughput, '[0-9]{1,9}') THEN throughput::INT END AS rated_throughput
    FROM gate_row QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY gate_key)
),
place AS (
    SELECT gate_id AS dm_gate_key, location_key, building_id, security_id, floor_number
    FROM latest_location QUALIFY location_key = min(location_key) OVER (PARTITION BY gate_id)
),

-- The inbox: files, their records, and the first fault of each record.
record_layout (entity, types, required) AS (
    VALUES ('persons', ['text', 'text', 'int', 'text', 'text', 'int', 'text', 'date', 'date'], [1]),
           ('departments', ['text', 'int', 'text', 'text', 'text'], [1]),
           ('gates', ['int', 'text', 'text', 'text'], [1]),
           ('locations', ['text', 'int', 'int', 'int', 'int', 'int', 'text'], [1]),
           ('passcards', ['int', 'text', 'int', 'int', 'int'], [1, 2, 3, 4])
),
inbox_line AS (
    SELECT * REPLACE (timezone('UTC', arrived_at) AS arrived_at),
           line_no <> 1 AND line_text <> '' AS is_record,
           CASE WHEN regexp_matches(file_path, '^(persons|departments|gates|locations)/')
                  OR (starts_with(file_path, 'passcards/passcards_') AND ends_with(file_path, '.csv'))
                THEN split_part(file_path, '/', 1) END AS entity
    FROM inbox_lines
),
split_record AS (
    SELECT *, [
        nullif(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS texts
    FROM inbox_line JOIN record_layout USING (entity)
    WHERE is_record
),
typed_record AS (
    SELECT *, [
        CASE WHEN types[i] = 'text' THEN texts[i]
             WHEN types[i] = 'int' AND regexp_full_match(texts[i], '-?[0-9]+')
             THEN try_cast(texts[i] AS BIGINT)::TEXT
             WHEN types[i] = 'date' AND regexp_full_match(texts[i], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              AND NOT starts_with(texts[i], '0000')
             THEN try_cast(texts[i] AS DATE)::TEXT END
        FOR i IN generate_series(1, len(texts))
    ] AS cells
    FROM split_record
),
checked_record AS (
    SELECT file_path, line_no, arrived_at, line_text, entity, cells,
           CASE WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'quoting'
                WHEN len(texts) <> len(types) THEN 'cell_count'
                WHEN list_count(list_select(texts, required)) < len(required) THEN 'required'
                WHEN list_count(cells) < list_count(texts) THEN 'type' END AS reason
    FROM typed_record
),

-- Landed rows and the records of faultless files in one shape: key and attributes as a list of texts.
landed_cells (entity, loaded_at, cells) AS (
    SELECT 'persons', loaded_at, [person_key, department_id, position_id::TEXT, name, surname,
                                  salary::TEXT, phone, start_date::TEXT, end_date::TEXT]
    FROM person_row
    UNION ALL
    SELECT 'departments', loaded_at, [department_key, building_id::TEXT, name, description, parent_id]
    FROM department_row
    UNION ALL
    SELECT 'gates', loaded_at, [gate_key::TEXT, contact_information, state, throughput] FROM gate_row
    UNION ALL
    SELECT 'locations', loaded_at, [location_key, building_id::TEXT, security_id::TEXT, gate_id::TEXT,
                                    room_number::TEXT, floor_number::TEXT, description]
    FROM location_row
    UNION ALL
    SELECT 'passcards', loaded_at, [passcard_key::TEXT, person_id, security_id::TEXT, start_date::TEXT,
                                    expires_at::TEXT]
    FROM passcard_row
),
landed_version AS (
    SELECT entity, cells[1] AS key, loaded_at AS since FROM landed_cells
    QUALIFY cells IS DISTINCT FROM lag(cells) OVER (PARTITION BY entity, key ORDER BY loaded_at)
),
loaded_cells AS (
    SELECT DISTINCT ON (entity, cells[1], loaded_at) entity, loaded_at, cells
    FROM (
        SELECT * FROM landed_cells
        UNION ALL BY NAME
        SELECT *, if(entity = 'passcards', max(arrived_at) OVER (PARTITION BY entity), arrived_at) AS loaded_at
        FROM checked_record
        WHERE file_path NOT IN (SELECT file_path FROM checked_record WHERE reason IS NOT NULL)
    )
    ORDER BY arrived_at DESC NULLS LAST, file_path DESC, line_no DESC
),
loaded_version AS (
    SELECT entity, cells,
           sha256(cells[1] || '@' || epoch_us(loaded_at))[:32] AS surrogate_key,
           loaded_at AS effective_start_date,
           lead(loaded_at) OVER (PARTITION BY entity, cells[1] ORDER BY loaded_at) AS effective_end_date,
           if(effective_end_date IS NULL, 'Y', 'N') AS current_flag,
           sha256(array_to_string([coalesce(strlen(c) || ':' || c, '-') FOR c IN cells[2:]], '')) AS hash_key
    FROM (
        SELECT * FROM loaded_cells
        QUALIFY cells IS DISTINCT FROM lag(cells) OVER (PARTITION BY entity, cells[1] ORDER BY loaded_at)
    )
),
last_landed_version AS (
    SELECT entity, key, max(since) AS since, sha256(key || '@' || epoch_us(max(since)))[:32] AS surrogate_key
    FROM landed_version GROUP BY entity, key
),

-- Door messages. DuckDB's parser allows trailing commas, NaN and Infinity, so these are ruled out here.
message AS (
    SELECT DISTINCT message_id, timezone('UTC', published_at) AS published_at, payload,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
                    regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|nan|inf', 'i')
                THEN payload END AS document
    FROM passage_messages
),
message_field AS (
    SELECT DISTINCT ON (message_id, field.key)
           message_id, field.key AS field_name, field.type AS field_type,
           CASE WHEN field.type = 'VARCHAR' THEN field.value ->> '$' END AS text_value,
           CASE WHEN field.type IN ('BIGINT', 'UBIGINT')
                THEN try_cast(field.value ->> '$' AS BIGINT) END AS integer_value
    FROM message, json_each(document) AS field
    ORDER BY field.id DESC
),
message_values AS (
    SELECT message_id,
           max(text_value) FILTER (field_name = 'id') AS id,
           max(integer_value) FILTER (field_name = 'dm_gate_key') AS dm_gate_key,
           max(integer_value) FILTER (field_name = 'dm_passcard_key') AS dm_passcard_key,
           max(integer_value) FILTER (field_name = 'dm_status_id') AS dm_status_id,
           max(integer_value) FILTER (field_name = 'dm_direction_id') AS dm_direction_id,
           max(text_value) FILTER (field_name = 'timestamp') AS time_text
    FROM message_field GROUP BY message_id
),
checked_message AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})? UTC')
                 AND NOT starts_with(time_text, '0000')
                THEN try_cast(time_text[:-5] AS TIMESTAMP) END AS event_ts,
           CASE WHEN document IS NULL THEN 'malformed'
                WHEN coalesce(id, '') = '' THEN 'id'
                WHEN coalesce(dm_gate_key, 0) = 0 THEN 'gate'
                WHEN coalesce(dm_passcard_key, 0) = 0 THEN 'passcard' END AS reason
    FROM message LEFT JOIN message_values USING (message_id)
),
delivered_message AS (
    SELECT checked_message.* FROM passage_messages JOIN checked_message USING (message_id)
)
