WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT smell, origin, count(*) AS projects, count(*) FILTER (found) AS projects_with,
       100 * projects_with / projects AS freq_pct, avg(value) AS mean_value
FROM analyzed_values WHERE origin IS NOT NULL GROUP BY smell, origin
