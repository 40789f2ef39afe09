WITH
-- include latest_documents
-- include exported_collections
-- include report_counts
-- include populations
-- include benchmark
SELECT smell, projects, projects_with, freq_pct, p70, p80, p90, measured,
       100 * above_70 / measured AS pct_70,
       100 * above_80 / measured AS pct_80,
       100 * above_90 / measured AS pct_90
FROM prevalence JOIN thresholds USING (smell) JOIN exceeding USING (smell)
