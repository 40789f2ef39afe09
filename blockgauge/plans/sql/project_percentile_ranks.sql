WITH
-- include stored_collections
-- include report_counts
-- include populations
, weighted AS (
    SELECT _id, smell, value, if(mastery_level = 3, bloc, 0) AS weight
    FROM original_values WHERE value IS NOT NULL
)
SELECT _id AS project_id, smell, value,
       100 * (sum(weight) OVER (PARTITION BY smell ORDER BY value)
              - sum(weight) OVER (PARTITION BY smell, value))
           / nullif(sum(weight) OVER (PARTITION BY smell), 0) AS rank_pct
FROM weighted
