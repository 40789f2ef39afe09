WITH
-- include stored_collections
-- include report_counts
-- include populations
, shares AS (
    SELECT smell, value, count(*) AS projects, sum(bloc) / (SELECT sum(bloc) FROM cohort) AS share
    FROM cohort_values WHERE value IS NOT NULL GROUP BY smell, value
)
SELECT smell, row_number() OVER ascending AS value_rank, value, projects, share,
       sum(share) OVER ascending AS cumulative_share
FROM shares WINDOW ascending AS (PARTITION BY smell ORDER BY value)
