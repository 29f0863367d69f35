SELECT id, event_ts, dm_gate_key, gv.since AS gate_since, g.state AS gate_state,
       dm_passcard_key, cv.since AS passcard_since, c.security_id, c.person_id, p.department_id, p.position_id
FROM timed_passage
ASOF LEFT JOIN gate_row g ON g.gate_key = dm_gate_key AND g.loaded_at <= event_ts
ASOF LEFT JOIN passcard_row c ON c.passcard_key = dm_passcard_key AND c.loaded_at <= event_ts
ASOF LEFT JOIN person_row p ON p.person_key = c.person_id AND p.loaded_at <= event_ts
ASOF LEFT JOIN (SELECT * FROM landed_version WHERE entity = 'gates') gv
    ON gv.key = dm_gate_key::TEXT AND gv.since <= event_ts
ASOF LEFT JOIN (SELECT * FROM landed_version WHERE entity = 'passcards') cv
    ON cv.key = dm_passcard_key::TEXT AND cv.since <= event_ts
