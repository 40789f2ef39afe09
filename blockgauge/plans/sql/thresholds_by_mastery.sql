WITH
-- include stored_collections
-- include report_counts
-- include populations
, repeated AS (
    SELECT mastery_level, smell, value,
           floor(1000000 * sum(bloc) / sum(sum(bloc)) OVER (PARTITION BY mastery_level, smell))
               * (value IS NOT NULL)::INT AS repeats
    FROM original_values GROUP BY mastery_level, smell, value
),
positioned AS (
    SELECT *, sum(repeats) OVER (PARTITION BY mastery_level, smell ORDER BY value) AS reach,
           sum(repeats) OVER (PARTITION BY mastery_level, smell) AS entries
    FROM repeated
)
SELECT mastery_level, smell,
       min(value) FILTER (reach > ceil(70 * (entries - 1) / 100)) AS p70,
       min(value) FILTER (reach > ceil(80 * (entries - 1) / 100)) AS p80,
       min(value) FILTER (reach > ceil(90 * (entries - 1) / 100)) AS p90
FROM positioned GROUP BY mastery_level, smell
