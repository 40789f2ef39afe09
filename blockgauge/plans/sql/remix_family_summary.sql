WITH RECURSIVE
-- include stored_collections
-- include report_counts
, family AS (
    SELECT _id, creator, _id AS root_id, 0::BIGINT AS depth FROM metadata WHERE original = _id
    UNION ALL
    SELECT m._id, m.creator, f.root_id, f.depth + 1
    FROM family f JOIN metadata m ON m.original = f._id AND m._id <> f._id
)
SELECT root_id, count(*) AS descendants, count(DISTINCT creator) AS creators,
       max(depth) AS max_depth, root.kinds AS root_kinds, avg(own.kinds) AS mean_kinds,
       count(*) FILTER (own.kinds > root.kinds) AS smellier
FROM family f
LEFT JOIN report_kinds own ON own._id = f._id
LEFT JOIN report_kinds root ON root._id = f.root_id
WHERE depth > 0 GROUP BY root_id, root.kinds
