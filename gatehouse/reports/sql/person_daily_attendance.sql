SELECT person_id, event_ts::DATE AS event_date,
       min(event_ts) FILTER (dm_direction_id = 1) AS first_in,
       max(event_ts) FILTER (dm_direction_id = 2) AS last_out,
       if(first_in <= last_out, (epoch_us(last_out) - epoch_us(first_in)) // 1000000, NULL) AS span_seconds,
       count(*) AS passages, count(DISTINCT dm_gate_key) AS gates, count(DISTINCT dm_passcard_key) AS cards
FROM granted_passage ASOF JOIN passcard_row ON passcard_key = dm_passcard_key AND loaded_at <= event_ts
GROUP BY person_id, event_date
