WITH
-- include newest_writes
SELECT _id AS project_id, write_id,
       CASE WHEN write_id IS NULL THEN 'kept'
            WHEN _id IN (SELECT _id FROM smell_reports) THEN 'replaced'
            ELSE 'inserted' END AS outcome,
       BVS.count AS bvs_count, DC.count AS dc_count, DV.count AS dv_count, EFGS.count AS efgs_count,
       HCMS.count AS hcms_count, LS.count AS ls_count, UBC.count AS ubc_count, UC.count AS uc_count,
       UCB.count AS ucb_count, UN.count AS un_count, US.count AS us_count, UV.count AS uv_count,
       UW.count AS uw_count
FROM upserted
