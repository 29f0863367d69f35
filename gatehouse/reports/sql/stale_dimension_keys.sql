WITH listed AS (SELECT entity, cells[1] AS entity_key, loaded_at FROM landed_cells WHERE entity <> 'passcards'),
last_listed AS (SELECT entity, entity_key, max(loaded_at) AS last_listed_at FROM listed GROUP BY ALL)
SELECT k.entity, entity_key, last_listed_at, count(*) AS missed_loads
FROM last_listed k
JOIN (SELECT DISTINCT entity, loaded_at FROM listed) l ON l.entity = k.entity AND l.loaded_at > last_listed_at
GROUP BY ALL
