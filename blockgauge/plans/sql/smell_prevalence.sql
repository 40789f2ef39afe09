WITH
-- include stored_collections
-- include report_counts
-- include populations
-- include benchmark
SELECT * FROM prevalence
