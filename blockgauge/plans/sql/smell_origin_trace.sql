WITH RECURSIVE
-- include stored_collections
-- include report_counts
, carriers AS (
    SELECT smell, _id, original FROM metadata JOIN report_counts USING (_id) WHERE instances > 0
),
lines AS (
    SELECT smell, _id, _id AS source_id, 0::BIGINT AS depth FROM carriers c
    WHERE NOT EXISTS (
        FROM carriers p WHERE p.smell = c.smell AND p._id = c.original AND p._id <> c._id
    )
    UNION ALL
    SELECT c.smell, c._id, l.source_id, l.depth + 1
    FROM lines l JOIN carriers c ON c.smell = l.smell AND c.original = l._id AND c._id <> l._id
)
SELECT smell, source_id, count(*) AS heirs, count(*) FILTER (depth = 1) AS direct_heirs,
       max(depth) AS max_depth
FROM lines WHERE depth > 0 GROUP BY smell, source_id
