WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT size_level, mastery_level, count(*) AS projects,
       avg(SO.avg) FILTER (isfinite(SO.avg)) AS purity
FROM originals GROUP BY size_level, mastery_level
