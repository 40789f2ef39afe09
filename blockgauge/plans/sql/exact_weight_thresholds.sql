WITH
-- include stored_collections
-- include report_counts
-- include populations
, positioned AS (
    SELECT smell, value, sum(floor(bloc)) OVER (PARTITION BY smell ORDER BY value) AS reach,
           sum(floor(bloc)) OVER (PARTITION BY smell) AS entries
    FROM cohort_values WHERE value IS NOT NULL AND bloc >= 1
)
SELECT smell, coalesce(max(entries), 0)::BIGINT AS blocks,
       min(value) FILTER (reach > ceil(70 * (entries - 1) / 100)) AS p70,
       min(value) FILTER (reach > ceil(80 * (entries - 1) / 100)) AS p80,
       min(value) FILTER (reach > ceil(90 * (entries - 1) / 100)) AS p90
FROM catalog LEFT JOIN positioned USING (smell) GROUP BY smell
