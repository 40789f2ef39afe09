WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT size_level, mastery_level, count(DISTINCT _id) AS projects,
       avg(value) FILTER (smell = 'US') AS us,
       avg(value) FILTER (smell = 'UV') AS uv,
       avg(value) FILTER (smell = 'UCB') AS ucb
FROM original_values GROUP BY size_level, mastery_level
