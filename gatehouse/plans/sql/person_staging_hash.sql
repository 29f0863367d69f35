SELECT row_id, person_key, sha256(array_to_string([
    coalesce(strlen(c) || ':' || c, '-')
    FOR c IN [department_id, position_id::TEXT, name, surname, salary::TEXT, phone,
              start_date::TEXT, end_date::TEXT]
], '')) AS hash_key
FROM person_landing
