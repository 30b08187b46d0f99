"""Sum, ratio and rounding helpers for report metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_columns(df: DataFrame, *columns: str) -> dict[str, int]:
    """Collect the grand total of each count column into a dict for a job's result."""
    return df.agg(*(total(name).alias(name) for name in columns)).first().asDict()


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is not positive."""
    dividend, divisor = (
        (F.col(operand) if isinstance(operand, str) else operand).cast("double")
        for operand in (numerator, denominator)
    )
    return F.when(divisor > 0, dividend / divisor)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `ratio` multiplied by 100."""
    return 100 * ratio(numerator, denominator)


def rounded_ratio_sql(numerator: str, denominator: str, scale: int = 2) -> str:
    """Build SQL for a quotient rounded half away from zero, or null if the denominator is not positive.

    Decimal division already rounds its result, so rounding again can push a value just below the
    midpoint over it. Truncating the quotient to `scale + 1` places first avoids this double rounding.
    """
    dividend = f"CAST({numerator} AS DECIMAL(29, 2))"
    divisor = f"CAST({denominator} AS DECIMAL(25, 2))"
    quotient = f"({dividend} - {dividend} % ({divisor} * {_decimal_unit_sql(scale + 1)})) / {divisor}"
    return f"IF({divisor} > 0, CAST({quotient} AS DECIMAL(25, {scale})), NULL)"


def rounded_mean_sql(column: str, scale: int) -> str:
    """Build SQL for the aggregate mean of a monetary column, rounded like `rounded_ratio_sql`.

    Uses the much cheaper integer division, which cannot overflow because a mean is bounded by its inputs.
    """
    scaled_mean = (
        f"(sum({column}) * {10 ** (scale + 1)}) DIV nullif(count({column}), 0)"
    )
    return f"CAST(({scaled_mean}) * {_decimal_unit_sql(scale + 1)} AS DECIMAL(25, {scale}))"


def _decimal_unit_sql(scale: int) -> str:
    return f"{Decimal(1).scaleb(-scale):f}BD"


def rounded_ratio(numerator: str, denominator: str, scale: int = 2) -> Column:
    """Return `rounded_ratio_sql` as a Column. Both operands are SQL expressions."""
    return F.expr(rounded_ratio_sql(numerator, denominator, scale))
