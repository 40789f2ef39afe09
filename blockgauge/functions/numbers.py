"""Ratio and percentage expressions that use exact arithmetic where rounding error matters.

String arguments are SQL expressions, such as a column name or an aggregate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

ColumnOrName = Column | str


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), col(value) if isinstance(value, str) else value)


def density(count: str) -> Column:
    """Compute instances per block from a count and the ``bloc`` column. A null count gives 0."""
    return expr(f"try_divide(zeroifnull({count}), bloc)")


def percent(part: str, total: str) -> Column:
    """Compute ``100 * part / total`` without rounding, or null if ``total`` is 0."""
    return expr(f"try_divide(100D * {part}, {total})")


def round_percent(part: str, total: str) -> Column:
    """Compute the percentage of two counts, rounded half-even to two decimals; null if ``total`` is 0.

    Rounding uses integer arithmetic, since a tie such as 2.675 is not representable as a double.
    """
    hundredths = f"(10000L * {part} div if({total} = 0, null, {total}))"
    remainder = f"(10000L * {part} - {hundredths} * {total})"
    return expr(
        f"({hundredths} + int(2 * {remainder} + ({hundredths} & 1) > {total})) / 100"
    )


def format_percent(part: str, total: str) -> Column:
    """Format the percentage of two counts as a string like ``12.30%``, or null if ``total`` is 0."""
    return concat(round_percent(part, total).cast("decimal(20,2)"), lit("%"))


def scaled_floor(part: str, total: str, scale: int) -> Column:
    """Compute ``floor(scale * part / total)`` from the exact ratio."""
    return expr(scaled_floor_sql(part, total, scale))


def scaled_floor_sql(part: str, total: str, scale: int) -> str:
    """Build the SQL expression for ``scaled_floor``.

    Uses double arithmetic, falling back to decimals when the result is within 1e-6 of a positive
    integer.
    """
    estimate = f"(try_divide({part}, {total}) * {scale})"
    dividend, divisor = (
        f"try_cast({operand} AS decimal(27,9))" for operand in (part, total)
    )
    is_near_integer = f"{estimate} > 0.5 AND abs({estimate} - rint({estimate})) < 1e-6"
    exact = f"if({is_near_integer} AND {divisor} <> 0, {dividend} * {scale} div {divisor}, null)"
    return f"coalesce({exact}, floor({estimate}))"
