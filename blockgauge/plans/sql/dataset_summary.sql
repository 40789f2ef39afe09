WITH
-- include stored_collections
-- include report_counts
-- include populations
, counts AS (
    SELECT (SELECT count(*) FROM metadata) AS collected,
           (SELECT count(*) FROM joined WHERE PS.script = 0) AS zero_script,
           count(*) AS analyzed,
           count(DISTINCT creator) AS creators,
           count(*) FILTER (origin = 'original') AS originals,
           count(*) FILTER (origin = 'remix') AS remixes,
           (SELECT count(*) FROM cohort) AS cohort,
           count(*) - count(*) FILTER (PE.varCount = 0) AS with_variables,
           count(*) - count(*) FILTER (PE.customBlockCount = 0) AS with_custom_blocks
    FROM analyzed
)
SELECT *,
       100 * zero_script / nullif(analyzed, 0) AS zero_script_pct,
       100 * originals / nullif(analyzed, 0) AS originals_pct,
       100 * remixes / nullif(analyzed, 0) AS remixes_pct,
       100 * with_variables / nullif(analyzed, 0) AS with_variables_pct,
       100 * with_custom_blocks / nullif(analyzed, 0) AS with_custom_blocks_pct
FROM counts
