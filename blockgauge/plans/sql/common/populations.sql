, joined AS (
    SELECT m.creator, m.original, m.shared_at, r.*, x.* EXCLUDE (_id),
           CASE WHEN isfinite(x.PS.bloc) THEN x.PS.bloc END AS bloc,
           a.mastery.total AS mastery_total,
           CASE WHEN bloc < 300 THEN 'small' WHEN bloc > 300 AND bloc < 1000 THEN 'medium'
                WHEN bloc IS NOT NULL THEN 'large' END AS size_level,
           ceil(mastery_total / 7)::BIGINT AS mastery_level,
           coalesce(x.PS.script > 0 AND bloc > 0 AND mastery_total > 0, false) AS is_analyzed,
           CASE WHEN m.original = m._id THEN 'original'
                WHEN m.original <> m._id THEN 'remix' END AS origin
    FROM metadata m
    JOIN reports r ON r._id = m._id
    JOIN metrics x ON x._id = m._id
    JOIN accounts a ON a._id = m.creator
),
analyzed AS (FROM joined WHERE is_analyzed),
originals AS (FROM analyzed WHERE origin = 'original'),
cohort AS (FROM originals WHERE mastery_total BETWEEN 15 AND 21),
analyzed_values AS (
    SELECT _id, creator, shared_at, origin, bloc, size_level, mastery_total, mastery_level,
           smell, family, instances, coalesce(instances > 0, false) AS found,
           CASE WHEN per_block THEN coalesce(instances, 0) / bloc ELSE instances END AS value
    FROM analyzed JOIN report_counts USING (_id) JOIN catalog USING (smell)
),
original_values AS (FROM analyzed_values WHERE origin = 'original'),
cohort_values AS (FROM original_values WHERE mastery_total BETWEEN 15 AND 21)
