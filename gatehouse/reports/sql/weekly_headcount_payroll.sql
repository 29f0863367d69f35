WITH known AS (
    SELECT report_date, person_row.*
    FROM (SELECT DATE '2024-02-05' + 7 * week::INT AS report_date FROM range(9) weeks (week))
    JOIN person_row ON loaded_at <= report_date
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY report_date, person_key)
)
SELECT report_date, department_id, count(*) AS headcount, sum(salary)::BIGINT AS payroll,
       median(salary) AS median_salary
FROM known WHERE (start_date > report_date OR end_date < report_date) IS NOT TRUE
GROUP BY ALL
