writes AS (SELECT DISTINCT ON (write_id) * FROM report_writes),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY project_id) AS versions
    FROM writes WHERE project_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project_id ORDER BY analyzed_at DESC NULLS LAST, write_id DESC
    ) = 1
),
upserted AS (
    SELECT project_id AS _id, * EXCLUDE (project_id) FROM newest
    UNION ALL BY NAME
    FROM smell_reports WHERE _id NOT IN (SELECT project_id FROM newest)
)
