WITH RECURSIVE traced AS (
    SELECT _id, _id AS root_id, 0::BIGINT AS depth,
           CASE WHEN original = _id THEN 'rooted' WHEN original IS NULL THEN 'unknown'
                ELSE 'lost' END AS status
    FROM project_metadata
    WHERE original = _id OR original IS NULL OR original NOT IN (SELECT _id FROM project_metadata)
    UNION ALL
    SELECT m._id, t.root_id, t.depth + 1, t.status
    FROM traced t JOIN project_metadata m ON m.original = t._id AND m._id <> t._id
)
SELECT _id AS project_id, coalesce(status, 'cycle') AS status, root_id, depth
FROM project_metadata LEFT JOIN traced USING (_id)
