WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT count(*) AS projects, count(*) FILTER (isfinite(SO.avg) AND SO.avg < 0.5) AS low_purity,
       100 * low_purity / nullif(projects, 0) AS low_purity_pct
FROM originals
