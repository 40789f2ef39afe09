WITH
-- include latest_documents
SELECT id::BIGINT AS project_id, line_id,
       integers['$.MS.total'] AS ms_total,
       integers['$.PE.customBlockCount'] AS pe_custom_block_count,
       integers['$.PE.varCount'] AS pe_var_count,
       numbers['$.PS.bloc'] AS ps_bloc,
       [integers[p] FOR p IN elements['$.PS.blocPerScript']] AS ps_bloc_per_script,
       [integers[p] FOR p IN elements['$.PS.blocPerSprite']] AS ps_bloc_per_sprite,
       integers['$.PS.script'] AS ps_script,
       numbers['$.PS.script_length'] AS ps_script_length,
       integers['$.PS.sprite'] AS ps_sprite,
       [numbers[p] FOR p IN elements['$.SCI.impurity_vals']] AS sci_impurity_vals,
       numbers['$.SO.avg'] AS so_avg,
       [numbers[p] FOR p IN elements['$.SO.purity_vals']] AS so_purity_vals
FROM documents WHERE collection = 'metrics'
