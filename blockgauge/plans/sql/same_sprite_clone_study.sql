WITH
-- include stored_collections
-- include report_counts
-- include populations
, scopes(scope) AS (VALUES ('all'), ('same_sprite'), ('inter_sprite')),
densities AS (
    SELECT bloc, mastery_level, unnest(['all', 'same_sprite', 'inter_sprite']) AS scope,
           unnest([coalesce(DC.count, 0), coalesce(DC.sameSpriteClone, 0),
                   coalesce(DC.interSpriteClone, 0)]) / bloc AS value
    FROM originals
),
repeated AS (
    SELECT scope, value, floor(1000000 * sum(bloc) / (SELECT sum(bloc) FROM cohort)) AS repeats
    FROM densities WHERE mastery_level = 3 GROUP BY scope, value
),
positioned AS (
    SELECT scope, value, sum(repeats) OVER (PARTITION BY scope ORDER BY value) AS reach,
           sum(repeats) OVER (PARTITION BY scope) AS entries
    FROM repeated
),
thresholds AS (
    SELECT scope,
           min(value) FILTER (reach > ceil(70 * (entries - 1) / 100)) AS p70,
           min(value) FILTER (reach > ceil(80 * (entries - 1) / 100)) AS p80,
           min(value) FILTER (reach > ceil(90 * (entries - 1) / 100)) AS p90
    FROM scopes LEFT JOIN positioned USING (scope) GROUP BY scope
)
SELECT scope, count(*) FILTER (value > 0) AS projects_with, avg(value) AS mean_value,
       p70, p80, p90, 100 * avg((value > p90)::INT) AS pct_90
FROM thresholds LEFT JOIN densities USING (scope) GROUP BY scope, p70, p80, p90
