WITH
-- include stored_collections
-- include report_counts
-- include populations
, elements AS (
    FROM (SELECT _id, mastery_level, unnest(SO.purity_vals) AS value FROM originals)
    WHERE isfinite(value::DOUBLE)
),
benchmark AS (
    SELECT list(value ORDER BY value) AS sorted, 20 * (count(*) - 1) AS hundredths,
           sorted[hundredths // 100 + 1] AS low, sorted[(hundredths + 99) // 100 + 1] AS high
    FROM elements WHERE mastery_level = 3
),
rated AS (
    SELECT *, (SELECT low + (high - low) * mod(hundredths, 100) / 100 FROM benchmark) AS cutoff
    FROM elements
)
SELECT _id AS project_id, count(*) AS purities, count(*) FILTER (value < cutoff) AS low_purities,
       min(value) AS lowest, cutoff
FROM rated GROUP BY _id, cutoff HAVING low_purities > 0
