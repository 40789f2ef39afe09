, metadata AS (
    SELECT try_cast(id AS BIGINT) AS _id, texts['$.creator'] AS creator,
           integers['$.original'] AS original, texts['$.shared_at'] AS shared_at
    FROM documents WHERE collection = 'metadata'
),
reports AS (
    SELECT try_cast(id AS BIGINT) AS _id,
           {'count': integers['$.BVS.count']} AS BVS,
           {'count': integers['$.DC.count']} AS DC,
           {'count': integers['$.DV.count']} AS DV,
           {'count': integers['$.EFGS.count']} AS EFGS,
           {'count': integers['$.HCMS.count']} AS HCMS,
           {'count': integers['$.LS.count']} AS LS,
           {'count': integers['$.UBC.count']} AS UBC,
           {'count': integers['$.UC.count']} AS UC,
           {'count': integers['$.UCB.count']} AS UCB,
           {'count': integers['$.UN.count']} AS UN,
           {'count': integers['$.US.count']} AS US,
           {'count': integers['$.UV.count']} AS UV,
           {'count': integers['$.UW.count']} AS UW
    FROM documents WHERE collection = 'reports'
),
metrics AS (
    SELECT try_cast(id AS BIGINT) AS _id,
           {'script': integers['$.PS.script'], 'bloc': numbers['$.PS.bloc']} AS PS
    FROM documents WHERE collection = 'metrics'
),
accounts AS (
    SELECT id AS _id, {'total': integers['$.mastery.total']} AS mastery
    FROM documents WHERE collection = 'creators'
),
