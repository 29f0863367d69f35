WITH held AS (
    SELECT p.*, p.id IN (SELECT id FROM fact) AS is_fact, coalesce(c.person_id, f.person_id) AS person_key
    FROM passage_row p
    ASOF LEFT JOIN passcard_row c
        ON c.passcard_key = p.dm_passcard_key AND coalesce(p.event_ts, p.published_at) >= c.loaded_at
    JOIN (SELECT passcard_key, arg_min(person_id, loaded_at) AS person_id FROM passcard_row GROUP BY ALL) f
        ON f.passcard_key = p.dm_passcard_key
),
traffic AS (
    SELECT person_key, count(*) AS landed, count(DISTINCT id) FILTER (is_fact) AS facts,
           count(DISTINCT id) FILTER (NOT is_fact) AS errors
    FROM held GROUP BY ALL
),
landed AS (
    SELECT person_key, count(*) AS landing_rows, count(name) + count(surname) + count(phone) + count(salary) AS details
    FROM person_landing GROUP BY ALL
),
versioned AS (
    SELECT person_key, count(*) AS versions, count(name) + count(surname) + count(phone) + count(salary) AS details
    FROM person_row JOIN landed_version ON entity = 'persons' AND key = person_key AND since = loaded_at GROUP BY ALL
)
SELECT person_key, coalesce(end_date < DATE '2024-03-01', false) AS erased, landing_rows, versions,
       if(erased, 0, landed.details + versioned.details) AS details_left,
       if(erased, coalesce(traffic.landed, 0), 0) AS detached_landed,
       if(erased, coalesce(facts, 0), 0) AS detached_facts,
       if(erased, coalesce(errors, 0), 0) AS detached_errors,
       if(erased, 0, coalesce(facts, 0)) AS linked_facts
FROM latest_person JOIN landed USING (person_key) JOIN versioned USING (person_key) LEFT JOIN traffic USING (person_key)
