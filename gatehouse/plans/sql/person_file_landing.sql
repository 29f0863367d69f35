SELECT file_path, line_no, 'run-' || sha256(file_path || '@' || epoch_us(first_arrival))[:32] AS run_id,
       arrived_at AS loaded_at, cells[1] AS person_key, cells[2] AS department_id,
       cells[3]::BIGINT AS position_id, cells[4] AS name, cells[5] AS surname, cells[6]::BIGINT AS salary,
       cells[7] AS phone, cells[8]::DATE AS start_date, cells[9]::DATE AS end_date
FROM checked_record
JOIN (SELECT file_path, min(arrived_at) AS first_arrival FROM inbox_line GROUP BY ALL) USING (file_path)
WHERE entity = 'persons' AND reason IS NULL
