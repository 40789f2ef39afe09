, prevalence AS (
    SELECT smell, count(_id) AS projects, count(*) FILTER (found) AS projects_with,
           round_even(10000 * projects_with / nullif(projects, 0), 0) / 100 AS freq_pct
    FROM catalog LEFT JOIN original_values USING (smell) GROUP BY smell
),
repeated AS (
    SELECT smell, value, floor(1000000 * sum(bloc) / (SELECT sum(bloc) FROM cohort)) AS repeats
    FROM cohort_values WHERE value IS NOT NULL GROUP BY smell, value
),
positioned AS (
    SELECT smell, value, sum(repeats) OVER (PARTITION BY smell ORDER BY value) AS reach,
           sum(repeats) OVER (PARTITION BY smell) AS entries
    FROM repeated WHERE repeats > 0
),
thresholds AS (
    SELECT smell,
           min(value) FILTER (reach > ceil(70 * (entries - 1) / 100)) AS p70,
           min(value) FILTER (reach > ceil(80 * (entries - 1) / 100)) AS p80,
           min(value) FILTER (reach > ceil(90 * (entries - 1) / 100)) AS p90
    FROM catalog LEFT JOIN positioned USING (smell) GROUP BY smell
),
banded AS (
    SELECT *, (value > p70)::INT + (value > p80)::INT + (value > p90)::INT AS band
    FROM original_values JOIN thresholds USING (smell)
),
exceeding AS (
    SELECT smell, count(value) AS measured, sum((value > p70)::INT) AS above_70,
           sum((value > p80)::INT) AS above_80, sum((value > p90)::INT) AS above_90
    FROM catalog LEFT JOIN banded USING (smell) GROUP BY smell
)
