WITH reports AS (
    SELECT DISTINCT ON (write_id) project_id AS _id, * FROM report_writes
    WHERE project_id IS NOT NULL
    UNION ALL BY NAME
    FROM smell_reports
),
-- include report_counts
SELECT write_id, smell, _id AS project_id, lag(write_id) OVER versions AS previous_write_id,
       lag(instances) OVER versions AS old_count, instances AS new_count
FROM report_counts
WINDOW versions AS (PARTITION BY _id, smell ORDER BY analyzed_at NULLS FIRST, write_id NULLS FIRST)
QUALIFY row_number() OVER versions > 1 AND old_count IS DISTINCT FROM new_count
