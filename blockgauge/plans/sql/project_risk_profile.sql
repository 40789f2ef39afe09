WITH
-- include stored_collections
-- include report_counts
-- include populations
-- include benchmark
SELECT _id AS project_id,
       (count(*) FILTER (value > p70))::INT AS above_70,
       (count(*) FILTER (value > p80))::INT AS above_80,
       (count(*) FILTER (value > p90))::INT AS above_90,
       coalesce(string_agg(smell, ',' ORDER BY smell) FILTER (value > p90), '') AS worst_smells
FROM banded GROUP BY _id
