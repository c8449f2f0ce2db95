-- Runs of reports at one location, each at most two hours after the one before.
-- uses: timed_ottawa_collisions
WITH moments AS (
    SELECT location_text, moment, count(*) AS reports,
           moment > lag(moment) OVER (PARTITION BY location_text ORDER BY moment) + INTERVAL 7200 SECOND AS after_gap
    FROM timed_ottawa_collisions
    WHERE location_text IS NOT NULL
    GROUP BY location_text, moment
)
SELECT location_text, min(moment) AS first_at, max(moment) AS last_at, sum(reports)::BIGINT AS report_count
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY location_text ORDER BY moment) AS burst FROM moments)
GROUP BY location_text, burst
HAVING count(*) > 1
