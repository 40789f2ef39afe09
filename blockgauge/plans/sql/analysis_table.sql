WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT _id AS project_id, creator, PS.script AS script, bloc, mastery_total,
       DC.interSpriteClone AS dc_inter, size_level, mastery_level, is_analyzed AS analyzed, origin
FROM joined
