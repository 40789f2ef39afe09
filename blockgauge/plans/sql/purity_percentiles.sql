WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT count(purity) AS elements, quantile_cont(purity, 0.1) AS p10,
       quantile_cont(purity, 0.2) AS p20, quantile_cont(purity, 0.3) AS p30
FROM (SELECT unnest(SO.purity_vals) AS purity FROM cohort) WHERE isfinite(purity)
