WITH RECURSIVE neighbours AS (
    SELECT lag(dm_passcard_key) OVER w AS leader, dm_passcard_key AS follower, event_ts
    FROM granted_passage
    WINDOW w AS (PARTITION BY dm_gate_key ORDER BY event_ts, id)
    QUALIFY leader <> follower AND event_ts <= lag(event_ts) OVER w + INTERVAL 60 SECOND
),
contact AS (
    SELECT unnest([leader, follower]) AS card, unnest([follower, leader]) AS other, event_ts FROM neighbours
),
reached (card, hops, reached_at) AS (
    SELECT dm_passcard_key, 0, min(event_ts) FROM granted_passage
    WHERE event_ts >= TIMESTAMP '2024-03-06 08:00:00' AND event_ts < TIMESTAMP '2024-03-06 09:00:00'
      AND dm_gate_key = (SELECT dm_gate_key FROM granted_passage GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    GROUP BY dm_passcard_key
    UNION
    SELECT other, hops + 1, event_ts FROM reached JOIN contact USING (card)
    WHERE event_ts > reached_at AND hops < 4
)
SELECT card AS dm_passcard_key, min(hops) AS hops, min(reached_at) AS reached_at FROM reached GROUP BY card
