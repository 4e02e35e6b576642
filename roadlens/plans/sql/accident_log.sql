WITH reports AS (
    SELECT location, timestamp AS seen_at, lane
    FROM passages
    WHERE accident_in_lane AND timestamp IS NOT NULL AND location IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN seen_at - lag(seen_at) OVER (PARTITION BY location ORDER BY seen_at) <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS begins
    FROM reports
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY location ORDER BY seen_at RANGE UNBOUNDED PRECEDING) AS accident
    FROM marked
)
SELECT location, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS reports,
       coalesce(list_sort(list(DISTINCT lane) FILTER (WHERE lane IS NOT NULL)), []) AS lanes
FROM numbered
GROUP BY location, accident
