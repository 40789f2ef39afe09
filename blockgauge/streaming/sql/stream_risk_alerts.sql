WITH
-- include stored_collections
-- include report_counts
-- include populations
-- include benchmark
, written AS (
    SELECT write_id, project_id,
           unnest(['BCW', 'BVS', 'DC', 'DV', 'HCMS', 'TFGS', 'TLS',
                   'UBC', 'UC', 'UCB', 'UN', 'US', 'UV']) AS smell,
           unnest([UW.count, BVS.count, DC.count, DV.count, HCMS.count, EFGS.count, LS.count,
                   UBC.count, UC.count, UCB.count, UN.count, US.count, UV.count]) AS instances
    FROM report_writes
)
SELECT DISTINCT write_id, smell, project_id,
       CASE WHEN per_block THEN coalesce(instances, 0) / bloc ELSE instances END AS value,
       p90 AS threshold
FROM written JOIN originals ON _id = project_id JOIN catalog USING (smell)
JOIN thresholds USING (smell)
WHERE value > p90
