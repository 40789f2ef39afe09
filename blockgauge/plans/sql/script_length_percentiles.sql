WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT count(blocks) AS elements, quantile_cont(blocks, 0.7) AS p70,
       quantile_cont(blocks, 0.8) AS p80, quantile_cont(blocks, 0.9) AS p90
FROM (SELECT unnest(PS.blocPerScript) AS blocks FROM cohort)
