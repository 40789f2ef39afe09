WITH
-- include stored_collections
-- include report_counts
-- include populations
, details AS (
    -- The outer join keeps one row per detail when there are no originals.
    SELECT d.*, isfinite(amount) AND weight > 0 AS covered
    FROM (SELECT 1) LEFT JOIN originals o ON true, LATERAL (VALUES
        ('DC', 'groupSize', 'mean', o.DC.groupSize, o.DC.count),
        ('DC', 'instanceSize', 'mean', o.DC.instanceSize, o.DC.count),
        ('DC', 'interSpriteClone', 'share', o.DC.interSpriteClone, o.DC.count),
        ('DC', 'sameSpriteClone', 'share', o.DC.sameSpriteClone, o.DC.count),
        ('DV', 'groupSize', 'mean', o.DV.groupSize, o.DV.count),
        ('DV', 'numberCount', 'share', o.DV.numberCount, o.DV.count),
        ('DV', 'stringCount', 'share', o.DV.stringCount, o.DV.count),
        ('DV', 'stringLength', 'mean', o.DV.stringLength, o.DV.stringCount),
        ('TFGS', 'size', 'mean', o.EFGS.size, o.EFGS.count),
        ('HCMS', 'groupSize', 'mean', o.HCMS.groupSize, o.HCMS.count),
        ('TLS', 'size', 'mean', o.LS.size, o.LS.count),
        ('UC', 'nonHatCount', 'share', o.UC.nonHatCount, o.UC.count),
        ('UC', 'unMatchedMessageCount', 'share', o.UC.unMatchedMessageCount, o.UC.count),
        ('UN', 'message', 'share', o.UN.message, o.UN.count),
        ('UN', 'sprite', 'share', o.UN.sprite, o.UN.count)
    ) d(smell, detail, kind, amount, weight)
)
SELECT smell, detail, kind, count(*) FILTER (covered) AS projects,
       coalesce(sum(weight) FILTER (covered), 0)::BIGINT AS instances,
       sum(amount * if(kind = 'mean', weight, 1)) FILTER (covered) / instances AS value
FROM details GROUP BY smell, detail, kind
