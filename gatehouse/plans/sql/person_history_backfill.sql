WITH flagged AS (
    SELECT *, (department_id, position_id, name, surname, salary, phone, start_date, end_date) AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY person_key ORDER BY loaded_at) AS starts
    FROM person_row
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY person_key ORDER BY loaded_at))::INT AS version_no
    FROM flagged
),
confirmed AS (
    SELECT *, max(loaded_at) OVER (PARTITION BY person_key, version_no) AS last_confirmed_at FROM numbered
)
SELECT sha256(person_key || '@' || epoch_us(loaded_at))[:32] AS dm_person_id, person_key, version_no, run_id,
       department_id, position_id, name, surname, salary, phone, start_date, end_date,
       loaded_at AS effective_start_date,
       lead(loaded_at) OVER (PARTITION BY person_key ORDER BY loaded_at) AS effective_end_date,
       last_confirmed_at, if(effective_end_date IS NULL, 'Y', 'N') AS current_flag
FROM confirmed WHERE starts
