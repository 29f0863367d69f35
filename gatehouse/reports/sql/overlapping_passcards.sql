SELECT a.person_id, a.passcard_key AS first_passcard_key, b.passcard_key AS second_passcard_key,
       greatest(a.start_date, b.start_date) AS overlap_from,
       least(coalesce(a.expires_at, 21000101), coalesce(b.expires_at, 21000101)) AS overlap_to,
       a.security_id = b.security_id AS same_level
FROM latest_passcard a JOIN latest_passcard b ON a.person_id = b.person_id AND a.passcard_key < b.passcard_key
WHERE overlap_from <= overlap_to
