SELECT person_key, p.name, surname, department_id, d.name AS department_name, d.building_id, city,
       j.name AS position_name,
       (p.start_date > DATE '2024-04-01' OR p.end_date < DATE '2024-04-01') IS NOT TRUE AS employed,
       (SELECT count(*) FROM latest_passcard c
        WHERE c.person_id = p.person_key AND c.start_date <= 20240401
          AND (c.expires_at IS NULL OR c.expires_at >= 20240401)) AS valid_cards
FROM latest_person p
LEFT JOIN latest_department d ON d.department_key = p.department_id
LEFT JOIN buildings b ON b.building_id = d.building_id
LEFT JOIN job_positions j ON j.position_id = p.position_id
