WITH
-- include stored_collections
-- include report_counts
-- include populations
, supports AS (
    SELECT a.smell AS smell_a, b.smell AS smell_b, count(x._id) AS projects,
           count(*) FILTER (x.found) AS with_a, count(*) FILTER (y.found) AS with_b,
           count(*) FILTER (x.found AND y.found) AS with_both
    FROM catalog a JOIN catalog b ON a.smell < b.smell
    LEFT JOIN original_values x ON x.smell = a.smell
    LEFT JOIN original_values y ON y.smell = b.smell AND y._id = x._id
    GROUP BY ALL
)
SELECT * EXCLUDE (projects), with_both * projects / nullif(with_a * with_b, 0) AS lift,
       with_both / nullif(with_a + with_b - with_both, 0) AS jaccard
FROM supports
