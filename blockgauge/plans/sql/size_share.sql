WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT _id AS project_id, bloc, bloc / sum(bloc) OVER () AS per_total_bloc FROM cohort
