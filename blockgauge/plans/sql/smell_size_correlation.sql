WITH
-- include stored_collections
-- include report_counts
-- include populations
, ranked AS (
    -- The first plus the last rank of a run of ties is twice their mean rank.
    SELECT smell,
           rank() OVER by_value + count(*) OVER by_value AS value_rank,
           rank() OVER by_size + count(*) OVER by_size AS size_rank,
           rank() OVER by_mastery + count(*) OVER by_mastery AS mastery_rank
    FROM original_values WHERE value IS NOT NULL
    WINDOW by_value AS (PARTITION BY smell ORDER BY value),
           by_size AS (PARTITION BY smell ORDER BY bloc),
           by_mastery AS (PARTITION BY smell ORDER BY mastery_total)
)
SELECT smell, count(value_rank) AS measured,
       nullif(corr(value_rank, size_rank), 'nan'::DOUBLE) AS rho_size,
       nullif(corr(value_rank, mastery_rank), 'nan'::DOUBLE) AS rho_mastery
FROM catalog LEFT JOIN ranked USING (smell) GROUP BY smell
