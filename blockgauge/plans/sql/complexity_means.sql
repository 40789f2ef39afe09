WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT size_level, mastery_level, count(DISTINCT _id) AS projects,
       avg(value) FILTER (smell = 'BCW') AS bcw,
       avg(value) FILTER (smell = 'UBC') AS ubc,
       avg(value) FILTER (smell = 'BVS') AS bvs
FROM original_values GROUP BY size_level, mastery_level
