WITH
-- include stored_collections
-- include report_counts
-- include populations
, rates AS (
    SELECT smell, creator, count(*) AS projects, count(*) FILTER (found) AS affected
    FROM original_values GROUP BY smell, creator
)
SELECT smell, count(creator) AS creators, count(*) FILTER (affected > 0) AS creators_with,
       avg(100 * affected / projects) AS balanced_pct,
       100 * sum(affected) / sum(projects) AS project_pct
FROM catalog LEFT JOIN rates USING (smell) GROUP BY smell
