WITH published_day AS (
    SELECT unnest(generate_series(min(published_at)::DATE, max(published_at)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM passage
),
reported_day AS (SELECT d FROM published_day UNION SELECT event_ts::DATE FROM timed_passage)
SELECT strftime(d, '%Y%m%d')::INT AS dm_date_id, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
       quarter(d)::INT AS quarter, monthname(d) AS month_name, dayofweek(d)::INT AS week_day,
       dayname(d) AS day_name, (isodow(d) <= 5)::INT AS day_is_weekday,
       count(id) AS passages, count(*) FILTER (dm_status_id IN (3, 4, 5)) AS denied,
       count(DISTINCT dm_passcard_key) AS cards
FROM reported_day LEFT JOIN timed_passage ON event_ts::DATE = d
WHERE d BETWEEN DATE '1899-01-01' AND DATE '2999-01-01'
GROUP BY d
