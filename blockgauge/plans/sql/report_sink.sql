WITH
-- include stored_collections
-- include report_counts
-- include populations
-- include benchmark
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, smell, projects_with,
       printf('%.2f%%', freq_pct) AS freq_text
FROM prevalence
