WITH
-- include stored_collections
-- include report_counts
-- include populations
-- include benchmark
, direct AS (
    SELECT original AS _id, count(*) AS copies FROM metadata m WHERE original <> m._id GROUP BY 1
)
SELECT smell, band, count(*) AS projects, count(copies) AS remixed,
       coalesce(sum(copies), 0)::BIGINT AS remixes, 100 * remixed / projects AS remixed_pct
FROM banded LEFT JOIN direct USING (_id) WHERE band IS NOT NULL GROUP BY smell, band
