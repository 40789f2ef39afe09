WITH days AS (SELECT DISTINCT received_at::DATE AS received_day FROM report_writes),
versions AS (
    SELECT project_id AS _id, * FROM report_writes WHERE project_id IS NOT NULL
    UNION ALL BY NAME
    FROM smell_reports
),
-- The whole collection as it stood at the end of each day.
reports AS (
    FROM days JOIN versions ON coalesce(received_at::DATE, DATE '-infinity') <= received_day
    QUALIFY row_number() OVER (
        PARTITION BY received_day, _id
        ORDER BY analyzed_at DESC NULLS LAST, write_id DESC NULLS LAST
    ) = 1
),
metadata AS (FROM project_metadata),
metrics AS (FROM project_metrics),
accounts AS (FROM creators),
-- include report_counts
-- include populations
, counted AS (FROM report_counts WHERE _id IN (SELECT _id FROM originals))
SELECT received_day, smell, count(_id) AS projects,
       count(*) FILTER (instances > 0) AS projects_with
FROM (SELECT received_day, unnest((SELECT list(smell) FROM catalog)) AS smell FROM days)
LEFT JOIN counted USING (received_day, smell)
GROUP BY received_day, smell
