WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT smell, coalesce(v.size_level, 'all') AS size_level,
       coalesce(v.mastery_level::VARCHAR, 'all') AS mastery_level,
       count(*) AS projects, count(value) AS measured, count(*) FILTER (found) AS projects_with,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM original_values v GROUP BY smell, CUBE (v.size_level, v.mastery_level)
