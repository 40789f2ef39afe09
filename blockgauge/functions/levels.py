"""Column expressions that classify projects by size, creator mastery and origin."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, when

# Block count thresholds for medium and large projects.
MEDIUM_BLOCKS, LARGE_BLOCKS = 300, 1000

# Each mastery level spans seven points of a creator's score.
POINTS_PER_LEVEL = 7
BASIC, PROFICIENT = 1, 3


def mastery_level(score: Column) -> Column:
    """Bucket scores into levels: 1 for 1 to 7, 2 for 8 to 14, 3 for 15 to 21, and so on, uncapped."""
    return ceil(score / POINTS_PER_LEVEL)


def size_level(block_count: Column, close_gap: bool = False) -> Column:
    """Classify a project as ``small``, ``medium`` or ``large``, or null if its size is null.

    In the study's definition both bounds of ``medium`` are exclusive, which makes a project of
    exactly 300 blocks ``large``. ``close_gap`` makes it ``medium``.
    """
    above_small = (
        block_count >= MEDIUM_BLOCKS if close_gap else block_count > MEDIUM_BLOCKS
    )
    return (
        when(block_count < MEDIUM_BLOCKS, "small")
        .when(above_small & (block_count < LARGE_BLOCKS), "medium")
        .when(block_count.isNotNull(), "large")
    )


def origin(project_id: Column, original_id: Column) -> Column:
    """Classify a project as ``original`` or ``remix``, or null if its source is unknown."""
    return when(original_id == project_id, "original").when(
        original_id != project_id, "remix"
    )
