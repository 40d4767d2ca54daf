"""Amounts, ratios and number formatting. Money stays decimal so that sums do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(unit_price: Column, quantity: Column) -> Column:
    """Return the order line total, or null if the quantity is null."""
    return unit_price * quantity


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(value: Column | str) -> Column:
    """Return the unrounded mean. `avg` would limit the mean of decimals to six decimal places."""
    return safe_divide(F.sum(value), F.count(value))


def round_ratio(numerator: Column, count: Column, places: int = 0) -> Column:
    """Divide an amount by a positive count as a decimal, rounding half to even using the exact remainder."""
    scaled = numerator.cast("decimal(34,2)") * 10**places
    remainder = scaled % (count * 2)
    even_quotient = ((scaled - remainder) / count).cast("decimal(32,0)")
    increment = (
        F.when(F.abs(remainder) * 2 <= count, 0)
        .when(F.abs(remainder) * 2 < count * 3, 1)
        .otherwise(2)
    )
    return (even_quotient + F.signum(remainder).cast("int") * increment) / 10**places


def round_half_even(value: Column, places: int) -> Column:
    """Round a double half to even, first removing floating-point error that could hide a tie."""
    return F.bround(F.bround(value, places + 10), places)


def format_whole_francs(amount: Column) -> Column:
    """Format an amount as whole francs (e.g. 1,234) regardless of locale, rounding half to even."""
    return F.format_number(F.bround(amount).cast("decimal(38,0)"), 0)


def chf_label(amount: Column) -> Column:
    """Format an amount as a currency label, e.g. CHF 1,234."""
    return F.concat(F.lit("CHF "), format_whole_francs(amount))


def percent_label(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. 12.5%."""
    return F.concat(F.format_number(round_half_even(fraction * 100, 1), 1), F.lit("%"))
