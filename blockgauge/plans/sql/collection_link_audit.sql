SELECT _id AS project_id, 'no_report' AS problem
FROM project_metadata ANTI JOIN smell_reports USING (_id)
UNION ALL
SELECT _id, 'no_metrics' FROM project_metadata ANTI JOIN project_metrics USING (_id)
UNION ALL
SELECT m._id, 'unknown_creator' FROM project_metadata m ANTI JOIN creators c ON c._id = m.creator
UNION ALL
SELECT m._id, 'unknown_original'
FROM project_metadata m ANTI JOIN project_metadata o ON o._id = m.original
UNION ALL
SELECT _id, 'orphan_report' FROM smell_reports ANTI JOIN project_metadata USING (_id)
UNION ALL
SELECT _id, 'orphan_metrics' FROM project_metrics ANTI JOIN project_metadata USING (_id)
