WITH RECURSIVE subtree (head, member) AS (
    SELECT department_key, department_key FROM latest_department
    UNION
    SELECT head, department_key FROM subtree JOIN latest_department ON parent_id = member
),
staff AS (
    SELECT * FROM latest_person
    WHERE (start_date > DATE '2024-04-01' OR end_date < DATE '2024-04-01') IS NOT TRUE
)
SELECT head AS department_key, count(person_key) FILTER (member = head) AS own_headcount,
       count(DISTINCT member) AS subtree_departments, count(person_key) AS subtree_headcount,
       coalesce(sum(salary), 0)::BIGINT AS subtree_payroll
FROM subtree LEFT JOIN staff ON department_id = member
GROUP BY head
