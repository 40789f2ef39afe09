WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT origin, mastery_level, count(*) AS projects, count(*) FILTER (is_analyzed) AS analyzed
FROM joined GROUP BY origin, mastery_level
