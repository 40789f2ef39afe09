WITH lists AS (
    SELECT _id, PS.bloc AS bloc, unnest(['script_blocks', 'sprite_blocks']) AS rule,
           unnest([PS.blocPerScript, PS.blocPerSprite]) AS parts
    FROM project_metrics
),
checks AS (
    SELECT _id, unnest(['dc', 'dv', 'uc', 'un']) AS rule,
           unnest([DC.count, DV.count, UC.count, UN.count]) AS stated,
           unnest([DC.sameSpriteClone + DC.interSpriteClone, DV.stringCount + DV.numberCount,
                   UC.nonHatCount + UC.unMatchedMessageCount, UN.sprite + UN.message]) AS summed
    FROM smell_reports
    UNION ALL
    SELECT _id, rule, bloc, coalesce(list_sum(parts), 0)
    FROM lists WHERE isfinite(bloc) AND list_count(parts) = len(parts)
)
SELECT _id AS project_id, rule, stated::DOUBLE AS stated, summed::DOUBLE AS summed
FROM checks WHERE stated <> summed
