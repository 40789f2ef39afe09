catalog(smell, family, per_block) AS (
    VALUES ('BCW', 'complexity', false), ('BVS', 'complexity', false),
           ('DC', 'duplication', true), ('DV', 'duplication', true),
           ('HCMS', 'duplication', false), ('TFGS', 'readability', true),
           ('TLS', 'readability', true), ('UBC', 'complexity', false), ('UC', 'none', false),
           ('UCB', 'dead_code', false), ('UN', 'readability', false),
           ('US', 'dead_code', false), ('UV', 'dead_code', false)
),
report_counts AS (
    SELECT * EXCLUDE (UW, BVS, DC, DV, HCMS, EFGS, LS, UBC, UC, UCB, UN, US, UV),
           unnest(['BCW', 'BVS', 'DC', 'DV', 'HCMS', 'TFGS', 'TLS',
                   'UBC', 'UC', 'UCB', 'UN', 'US', 'UV']) AS smell,
           unnest([UW.count, BVS.count, DC.count, DV.count, HCMS.count, EFGS.count, LS.count,
                   UBC.count, UC.count, UCB.count, UN.count, US.count, UV.count]) AS instances
    FROM reports
),
report_kinds AS (
    SELECT _id, (count(*) FILTER (instances > 0))::INT AS kinds FROM report_counts GROUP BY _id
)
