WITH stages(stage_number, stage) AS (
    VALUES (1, 'no_report'), (2, 'no_metrics'), (3, 'unknown_creator'), (4, 'no_scripts'),
           (5, 'no_blocks'), (6, 'no_mastery'), (7, 'unknown_origin'), (8, 'remix'),
           (9, 'not_proficient'), (10, 'cohort')
),
stops AS (
    SELECT CASE WHEN r._id IS NULL THEN 1
                WHEN x._id IS NULL THEN 2
                WHEN c._id IS NULL THEN 3
                WHEN coalesce(x.PS.script, 0) <= 0 THEN 4
                WHEN coalesce(x.PS.bloc, 0) <= 0 OR NOT isfinite(x.PS.bloc) THEN 5
                WHEN coalesce(c.mastery.total, 0) <= 0 THEN 6
                WHEN m.original IS NULL THEN 7
                WHEN m.original <> m._id THEN 8
                WHEN c.mastery.total NOT BETWEEN 15 AND 21 THEN 9
                ELSE 10 END AS stop
    FROM project_metadata m
    LEFT JOIN smell_reports r ON r._id = m._id
    LEFT JOIN project_metrics x ON x._id = m._id
    LEFT JOIN creators c ON c._id = m.creator
)
SELECT stage_number, stage,
       (SELECT count(*) FROM stops WHERE stop = stage_number) AS projects,
       (SELECT count(*) FROM stops WHERE stop >= stage_number) AS reached
FROM stages
