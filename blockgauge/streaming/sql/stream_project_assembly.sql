WITH
-- include latest_documents
, parts AS (
    SELECT *, len([name FOR name IN ['BVS', 'DC', 'DV', 'EFGS', 'HCMS', 'LS', 'UBC',
                                     'UC', 'UCB', 'UN', 'US', 'UV', 'UW']
                   IF integers['$.' || name || '.count'] > 0])::INT AS kinds
    FROM documents WHERE collection IN ('metadata', 'reports', 'metrics')
)
SELECT id::BIGINT AS project_id,
       bool_or(collection = 'metadata') AS has_metadata,
       bool_or(collection = 'reports') AS has_report,
       bool_or(collection = 'metrics') AS has_metrics,
       max(texts['$.creator']) FILTER (collection = 'metadata') AS creator,
       max(integers['$.original']) FILTER (collection = 'metadata') AS original,
       max(numbers['$.PS.bloc']) FILTER (collection = 'metrics') AS bloc,
       max(kinds) FILTER (collection = 'reports') AS distinct_smells
FROM parts GROUP BY project_id
