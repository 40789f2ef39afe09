WITH
-- include stored_collections
-- include report_counts
-- include populations
, months AS (
    SELECT smell, date_trunc('month', shared_at)::DATE AS shared_month, count(*) AS projects,
           count(*) FILTER (found) AS projects_with
    FROM original_values WHERE shared_at IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * projects_with / projects AS freq_pct,
       100 * sum(projects_with) OVER recent / sum(projects) OVER recent AS trailing_pct
FROM months
WINDOW recent AS (PARTITION BY smell ORDER BY shared_month RANGE INTERVAL 2 MONTHS PRECEDING)
