WITH piece AS (
    SELECT id, location_key, use_date,
           epoch_us(greatest(entered_at, use_date::TIMESTAMP)) AS begins,
           epoch_us(least(left_at, (use_date + 1)::TIMESTAMP)) AS ends
    FROM (SELECT *, entered_at::DATE + unnest([0, 1]) AS use_date FROM stay JOIN place USING (dm_gate_key))
    WHERE begins < ends
),
measured AS (
    SELECT *,
           max(ends) OVER (PARTITION BY location_key, use_date ORDER BY begins, id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until,
           (SELECT count(*) FROM piece o
            WHERE o.location_key = p.location_key AND o.use_date = p.use_date
              AND o.begins <= p.begins AND o.ends > p.begins) AS inside
    FROM piece p
)
SELECT location_key, use_date, count(*) AS stays,
       (sum(greatest(ends - greatest(begins, covered_until), 0)) // 1000000)::BIGINT AS busy_seconds,
       (sum(ends - begins) // 1000000)::BIGINT AS person_seconds, max(inside) AS peak_stays
FROM measured GROUP BY ALL
