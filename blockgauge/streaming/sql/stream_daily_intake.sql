WITH reports AS (SELECT DISTINCT ON (write_id) write_id AS _id, * FROM report_writes),
-- include report_counts
SELECT analyzed_at::DATE AS analyzed_day, count(*) AS writes,
       count(DISTINCT project_id) AS projects, count(*) FILTER (project_id IS NULL) AS keyless,
       count(*) FILTER (received_at > analyzed_at + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (kinds > 0) AS smelly
FROM reports JOIN report_kinds USING (_id) WHERE analyzed_at IS NOT NULL GROUP BY analyzed_day
