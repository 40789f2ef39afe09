WITH
-- include stored_collections
-- include report_counts
-- include populations
-- include benchmark
SELECT smell, size_level, mastery_level, band, count(*) AS projects, sum(b.bloc) AS bloc,
       sum(b.bloc) / sum(sum(b.bloc)) OVER (PARTITION BY smell, size_level, mastery_level)
           AS bloc_share
FROM banded b WHERE band IS NOT NULL GROUP BY smell, size_level, mastery_level, band
