SELECT write_id, count(*) AS documents, count(*) AS distinct_ids, project_id,
       DC.count AS dc_count, DC.groupSize AS dc_group_size
FROM report_writes GROUP BY ALL
