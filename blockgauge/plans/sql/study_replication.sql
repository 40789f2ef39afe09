WITH first_crawl AS (
WITH
-- include stored_collections
-- include report_counts
-- include populations
-- include benchmark
SELECT smell, value, p70, p80, p90 FROM thresholds LEFT JOIN original_values USING (smell)
),
second_crawl AS (
WITH
-- include latest_documents
-- include exported_collections
-- include report_counts
-- include populations
SELECT smell, value FROM original_values
),
both_crawls AS (
    SELECT smell, value, true AS is_first FROM first_crawl WHERE value IS NOT NULL
    UNION ALL
    SELECT smell, value, false FROM second_crawl WHERE value IS NOT NULL
),
shares AS (
    SELECT *, sum(is_first::INT) OVER up_to / nullif(sum(is_first::INT) OVER whole, 0) AS one,
           sum(1 - is_first::INT) OVER up_to / nullif(sum(1 - is_first::INT) OVER whole, 0) AS other
    FROM both_crawls
    WINDOW whole AS (PARTITION BY smell), up_to AS (PARTITION BY smell ORDER BY value)
)
SELECT smell,
       count(*) FILTER (is_first) AS first_measured,
       count(*) FILTER (NOT is_first) AS second_measured,
       100 * avg((value > p70)::INT) FILTER (is_first) AS first_pct_70,
       100 * avg((value > p80)::INT) FILTER (is_first) AS first_pct_80,
       100 * avg((value > p90)::INT) FILTER (is_first) AS first_pct_90,
       100 * avg((value > p70)::INT) FILTER (NOT is_first) AS second_pct_70,
       100 * avg((value > p80)::INT) FILTER (NOT is_first) AS second_pct_80,
       100 * avg((value > p90)::INT) FILTER (NOT is_first) AS second_pct_90,
       max(abs(one - other)) AS max_gap
FROM (SELECT DISTINCT smell, p70, p80, p90 FROM first_crawl) LEFT JOIN shares USING (smell)
GROUP BY smell
