WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT _id AS project_id, smell, family, value FROM original_values WHERE value IS NOT NULL
