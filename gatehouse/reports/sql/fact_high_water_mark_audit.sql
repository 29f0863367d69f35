WITH run AS (
    SELECT publish_date,
           (SELECT max(event_ts) FROM timed_passage WHERE published_at::DATE < publish_date) AS mark
    FROM (SELECT DISTINCT published_at::DATE AS publish_date FROM timed_passage)
)
SELECT publish_date, mark, count(*) FILTER (mark IS NULL OR event_ts > mark) AS taken,
       count(*) FILTER (event_ts <= mark) AS lost, min(event_ts) FILTER (event_ts <= mark) AS oldest_lost,
       greatest(mark, max(event_ts)) AS next_mark
FROM run JOIN timed_passage ON published_at::DATE = publish_date
GROUP BY publish_date, mark
