WITH
-- include stored_collections
-- include report_counts
, compared AS (
    SELECT own.smell, own.instances AS remix, parent.instances AS source
    FROM metadata m
    JOIN report_counts own ON own._id = m._id
    JOIN report_counts parent ON parent._id = m.original AND parent.smell = own.smell
    WHERE m.original <> m._id
)
SELECT smell, count(remix - source) AS pairs,
       count(*) FILTER (remix > source) AS grew,
       count(*) FILTER (remix < source) AS shrank,
       count(*) FILTER (remix = source) AS unchanged,
       count(*) FILTER (remix > 0 AND source <= 0) AS introduced,
       count(*) FILTER (remix <= 0 AND source > 0) AS removed,
       avg(remix - source) AS mean_change
FROM catalog LEFT JOIN compared USING (smell) GROUP BY smell
