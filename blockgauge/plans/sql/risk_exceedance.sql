WITH
-- include stored_collections
-- include report_counts
-- include populations
-- include benchmark
SELECT smell, measured,
       100 * above_70 / measured AS pct_70,
       100 * above_80 / measured AS pct_80,
       100 * above_90 / measured AS pct_90,
       printf('%.2f%%', round_even(10000 * above_70 / measured, 0) / 100) AS text_70,
       printf('%.2f%%', round_even(10000 * above_80 / measured, 0) / 100) AS text_80,
       printf('%.2f%%', round_even(10000 * above_90 / measured, 0) / 100) AS text_90
FROM exceeding
