WITH overlap AS (
    SELECT s.id,
           epoch_us(least(s.left_at, o.left_at)) - epoch_us(greatest(s.entered_at, o.entered_at)) AS shared
    FROM stay s JOIN stay o ON s.dm_gate_key = o.dm_gate_key AND s.id <> o.id
                           AND o.entered_at < s.left_at AND o.left_at > s.entered_at
    WHERE shared > 0
)
SELECT id, dm_passcard_key, dm_gate_key, entered_at, left_at, count(shared) AS overlapping_stays,
       (coalesce(sum(shared), 0) // 1000000)::BIGINT AS shared_seconds
FROM stay LEFT JOIN overlap USING (id)
GROUP BY ALL
