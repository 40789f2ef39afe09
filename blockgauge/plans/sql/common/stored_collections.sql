metadata AS (FROM project_metadata),
reports AS (FROM smell_reports),
metrics AS (FROM project_metrics),
accounts AS (FROM creators),
