SELECT _id AS doc_key, _id AS doc_id, PS.script AS script, PS.bloc AS bloc,
       PS.blocPerScript AS bloc_per_script, PE.varCount AS var_count
FROM project_metrics
