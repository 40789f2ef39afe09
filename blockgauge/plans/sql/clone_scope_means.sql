WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT size_level, mastery_level, count(*) AS projects,
       avg(coalesce(o.DC.count, 0) / bloc) AS dc,
       avg(coalesce(o.DC.interSpriteClone, 0) / bloc) AS dc_inter
FROM originals o GROUP BY size_level, mastery_level
