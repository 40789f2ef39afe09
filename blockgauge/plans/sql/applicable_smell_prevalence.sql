WITH
-- include stored_collections
-- include report_counts
-- include populations
, applicable AS (
    SELECT v.smell, v.found FROM analyzed_values v JOIN analyzed a USING (_id)
    WHERE CASE WHEN v.smell = 'UCB' THEN a.PE.customBlockCount ELSE a.PE.varCount END > 0
)
SELECT smell, count(found) AS projects, count(*) FILTER (found) AS projects_with,
       100 * projects_with / nullif(projects, 0) AS freq_pct
FROM catalog LEFT JOIN applicable USING (smell)
WHERE smell IN ('UV', 'BVS', 'UCB') GROUP BY smell
