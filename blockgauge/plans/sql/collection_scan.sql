SELECT _id AS project_id, creator, original, title, shared_at FROM project_metadata
