SELECT from_gate, to_gate, count(*) AS moves, count(DISTINCT dm_passcard_key) AS cards,
       avg(micros) / 1000000 AS mean_seconds, count(*) / sum(count(*)) OVER (PARTITION BY from_gate) AS share
FROM gate_move GROUP BY from_gate, to_gate
