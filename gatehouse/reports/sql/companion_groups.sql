WITH RECURSIVE meeting AS (
    SELECT lag(dm_passcard_key) OVER w AS leader, dm_passcard_key AS follower, event_ts::DATE AS met_on
    FROM granted_passage WHERE dm_direction_id IN (1, 2)
    WINDOW w AS (PARTITION BY dm_gate_key, dm_direction_id ORDER BY event_ts, id)
    QUALIFY leader <> follower AND event_ts <= lag(event_ts) OVER w + INTERVAL 10 SECOND
),
link AS (
    SELECT card, other
    FROM (SELECT unnest([leader, follower]) AS card, unnest([follower, leader]) AS other, met_on FROM meeting)
    GROUP BY card, other HAVING count(DISTINCT met_on) >= 3
),
connected (card, member) AS (
    SELECT card, card FROM link
    UNION
    SELECT connected.card, link.other FROM connected JOIN link ON link.card = connected.member
)
SELECT card AS dm_passcard_key, min(member) AS group_key, count(*) AS group_size, links
FROM connected JOIN (SELECT card, count(*) AS links FROM link GROUP BY card) USING (card)
GROUP BY card, links
