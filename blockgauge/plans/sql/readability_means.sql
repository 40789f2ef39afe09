WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT size_level, mastery_level, count(DISTINCT _id) AS projects,
       avg(value) FILTER (smell = 'TLS') AS tls,
       avg(value) FILTER (smell = 'UN') AS un,
       avg(value) FILTER (smell = 'TFGS') AS tfgs
FROM original_values GROUP BY size_level, mastery_level
