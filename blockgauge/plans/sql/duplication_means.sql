WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT size_level, mastery_level, count(DISTINCT _id) AS projects,
       avg(value) FILTER (smell = 'DC') AS dc,
       avg(value) FILTER (smell = 'DV') AS dv,
       avg(value) FILTER (smell = 'HCMS') AS hcms
FROM original_values GROUP BY size_level, mastery_level
