WITH RECURSIVE
-- include stored_collections
-- include report_counts
-- include populations
, findings AS (SELECT _id, smell FROM original_values WHERE found),
subsets AS (
    SELECT _id, smell AS smells, smell AS last_smell, 1 AS set_size FROM findings
    UNION ALL
    SELECT s._id, s.smells || ',' || f.smell, f.smell, s.set_size + 1
    FROM subsets s JOIN findings f ON f._id = s._id AND f.smell > s.last_smell
)
SELECT smells, set_size, count(*) AS projects,
       count(*) / (SELECT count(*) FROM originals) AS support
FROM subsets GROUP BY smells, set_size HAVING 100 * count(*) >= (SELECT count(*) FROM originals)
