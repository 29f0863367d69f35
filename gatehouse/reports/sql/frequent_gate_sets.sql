WITH used AS (
    SELECT card, gate, count(*) OVER (PARTITION BY gate) AS users
    FROM (SELECT DISTINCT dm_passcard_key AS card, dm_gate_key AS gate FROM passage WHERE dm_status_id IN (1, 2))
)
SELECT a.gate AS gate_a, b.gate AS gate_b, NULL::BIGINT AS gate_c, count(*) AS cards,
       count(*) / max(greatest(a.users, b.users)) AS all_confidence
FROM used a JOIN used b ON a.card = b.card AND a.gate < b.gate
GROUP BY ALL HAVING count(*) >= 10
UNION ALL
SELECT a.gate, b.gate, c.gate, count(*), count(*) / max(greatest(a.users, b.users, c.users))
FROM used a
JOIN used b ON a.card = b.card AND a.gate < b.gate
JOIN used c ON b.card = c.card AND b.gate < c.gate
GROUP BY ALL HAVING count(*) >= 10
