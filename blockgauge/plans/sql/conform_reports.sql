WITH
-- include latest_documents
SELECT id::BIGINT AS project_id, line_id,
       integers['$.BVS.count'] AS bvs_count,
       integers['$.DC.count'] AS dc_count,
       numbers['$.DC.groupSize'] AS dc_group_size,
       numbers['$.DC.instanceSize'] AS dc_instance_size,
       integers['$.DC.interSpriteClone'] AS dc_inter_sprite_clone,
       integers['$.DC.sameSpriteClone'] AS dc_same_sprite_clone,
       integers['$.DV.count'] AS dv_count,
       numbers['$.DV.groupSize'] AS dv_group_size,
       integers['$.DV.numberCount'] AS dv_number_count,
       integers['$.DV.stringCount'] AS dv_string_count,
       numbers['$.DV.stringLength'] AS dv_string_length,
       integers['$.EFGS.count'] AS efgs_count,
       numbers['$.EFGS.size'] AS efgs_size,
       integers['$.HCMS.count'] AS hcms_count,
       numbers['$.HCMS.groupSize'] AS hcms_group_size,
       integers['$.LS.count'] AS ls_count,
       numbers['$.LS.size'] AS ls_size,
       integers['$.UBC.count'] AS ubc_count,
       integers['$.UC.count'] AS uc_count,
       integers['$.UC.nonHatCount'] AS uc_non_hat_count,
       integers['$.UC.unMatchedMessageCount'] AS uc_un_matched_message_count,
       integers['$.UCB.count'] AS ucb_count,
       integers['$.UN.count'] AS un_count,
       integers['$.UN.message'] AS un_message,
       integers['$.UN.sprite'] AS un_sprite,
       integers['$.US.count'] AS us_count,
       integers['$.UV.count'] AS uv_count,
       integers['$.UW.count'] AS uw_count
FROM documents WHERE collection = 'reports'
