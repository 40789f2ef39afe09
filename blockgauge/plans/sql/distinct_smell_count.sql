WITH
-- include stored_collections
-- include report_counts
-- include populations
SELECT _id AS project_id,
       bool_or(found AND smell = 'BVS')::INT AS bvs,
       bool_or(found AND smell = 'DC')::INT AS dc,
       bool_or(found AND smell = 'DV')::INT AS dv,
       bool_or(found AND smell = 'TFGS')::INT AS tfgs,
       bool_or(found AND smell = 'HCMS')::INT AS hcms,
       bool_or(found AND smell = 'TLS')::INT AS tls,
       bool_or(found AND smell = 'UBC')::INT AS ubc,
       bool_or(found AND smell = 'UC')::INT AS uc,
       bool_or(found AND smell = 'UCB')::INT AS ucb,
       bool_or(found AND smell = 'UN')::INT AS un,
       bool_or(found AND smell = 'US')::INT AS us,
       bool_or(found AND smell = 'UV')::INT AS uv,
       bool_or(found AND smell = 'BCW')::INT AS bcw,
       sum(found::INT)::INT AS distinct_smells
FROM original_values GROUP BY _id
