WITH
-- include stored_collections
-- include report_counts
-- include populations
, numbered AS (
    SELECT creator, bloc, kinds,
           row_number() OVER (PARTITION BY creator ORDER BY shared_at, _id) AS number
    FROM originals JOIN report_kinds USING (_id) WHERE shared_at IS NOT NULL
)
SELECT pow(2, floor(log2(number)))::BIGINT AS stage, count(*) AS projects,
       count(DISTINCT creator) AS creators, avg(bloc) AS mean_bloc, avg(kinds) AS mean_kinds
FROM numbered GROUP BY stage
