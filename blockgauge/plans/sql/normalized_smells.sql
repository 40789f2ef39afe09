WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT _id AS project_id, bloc, size_level, mastery_level,
       o.BVS.count AS bvs,
       coalesce(o.DC.count, 0) / bloc AS dc,
       coalesce(o.DV.count, 0) / bloc AS dv,
       coalesce(o.EFGS.count, 0) / bloc AS tfgs,
       o.HCMS.count AS hcms,
       coalesce(o.LS.count, 0) / bloc AS tls,
       o.UBC.count AS ubc, o.UC.count AS uc, o.UCB.count AS ucb, o.UN.count AS un,
       o.US.count AS us, o.UV.count AS uv, o.UW.count AS bcw,
       coalesce(o.DC.interSpriteClone, 0) / bloc AS dc_inter
FROM originals o
