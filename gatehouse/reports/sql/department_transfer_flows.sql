SELECT date_trunc('month', loaded_at)::DATE AS month_start, from_department, to_department,
       count(*) AS transfers, count(DISTINCT person_key) AS persons, sum(pay_rise)::BIGINT AS salary_change
FROM (
    SELECT *, lag(department_id) OVER w AS from_department, department_id AS to_department,
           salary - lag(salary) OVER w AS pay_rise
    FROM person_row WINDOW w AS (PARTITION BY person_key ORDER BY loaded_at)
)
WHERE from_department <> to_department
GROUP BY ALL
