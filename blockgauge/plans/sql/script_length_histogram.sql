WITH
-- include stored_collections
-- include report_counts
-- include populations
, lengths AS (
    SELECT mastery_level, blocks, count(*) AS scripts, count(DISTINCT _id) AS projects
    FROM (SELECT _id, mastery_level, unnest(PS.blocPerScript) AS blocks FROM originals)
    WHERE blocks IS NOT NULL GROUP BY mastery_level, blocks
)
SELECT *, sum(scripts) OVER (PARTITION BY mastery_level ORDER BY blocks)
              / sum(scripts) OVER (PARTITION BY mastery_level) AS cumulative_share
FROM lengths
