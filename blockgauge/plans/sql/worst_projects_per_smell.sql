WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT smell, size_level,
       (row_number() OVER (PARTITION BY smell, size_level ORDER BY value DESC, _id))::INT AS place,
       _id AS project_id, creator, bloc, value
FROM original_values WHERE value > 0 QUALIFY place <= 20
