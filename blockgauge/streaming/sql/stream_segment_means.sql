WITH
-- include newest_writes
, reports AS (FROM upserted),
metadata AS (FROM project_metadata),
metrics AS (FROM project_metrics),
accounts AS (FROM creators),
-- include report_counts
-- include populations
SELECT smell, size_level, mastery_level, count(*) AS measured, avg(value) AS mean_value
FROM original_values WHERE value IS NOT NULL GROUP BY smell, size_level, mastery_level
