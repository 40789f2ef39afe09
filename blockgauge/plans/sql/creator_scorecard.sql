WITH
-- include stored_collections
-- include report_counts
-- include populations
, output AS (
    SELECT creator, mastery_level, count(*) AS projects,
           count(*) FILTER (origin = 'original') AS originals,
           count(*) FILTER (origin = 'remix') AS remixes, sum(bloc) AS bloc
    FROM analyzed GROUP BY creator, mastery_level
),
habits AS (
    SELECT creator, sum(total) AS total, first(smell ORDER BY affected DESC, smell) AS top_smell
    FROM (SELECT creator, smell, count(*) AS affected, sum(instances) AS total
          FROM analyzed_values WHERE found GROUP BY creator, smell)
    GROUP BY creator
)
SELECT output.*, coalesce(total, 0)::BIGINT AS instances,
       100 * instances / bloc AS per_100_blocks, top_smell
FROM output LEFT JOIN habits USING (creator)
