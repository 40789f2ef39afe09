WITH
-- include stored_collections
-- include report_counts
-- include populations
, tallies AS (
    SELECT smell, size_level, mastery_level, value, count(*) AS projects,
           sum(count(*)) OVER (PARTITION BY smell, size_level, mastery_level)::BIGINT AS total
    FROM original_values WHERE value IS NOT NULL GROUP BY smell, size_level, mastery_level, value
)
SELECT smell, size_level, b.total AS basic, p.total AS proficient,
       sum(sign(p.value - b.value) * p.projects * b.projects) / (b.total * p.total) AS cliffs_delta
FROM tallies p JOIN tallies b USING (smell, size_level)
WHERE p.mastery_level = 3 AND b.mastery_level = 1
GROUP BY smell, size_level, b.total, p.total
