"""Exact rounding of sums and means, and guarded division.

Money is summed as decimals, so totals are exact.  Means are rounded half away
from zero from the exact sum and count with integer arithmetic, never from an
intermediate that was already rounded (Spark's decimal ``avg`` rounds to six
places first, which can move a cent; a double mean can sit just below a half).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A money value as ``decimal(38,2)``."""
    return _col(c).cast("decimal(38,2)")


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round a decimal or double half away from zero (Spark's ``round``)."""
    return F.round(_col(c), places)


def _scaled_units(total: Column, places: int) -> Column:
    # total * 10^places as an exact whole number (total has at most `places` decimals)
    return (total * F.lit(10**places)).cast("decimal(38,0)")


def mean_half_away(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Round ``total / count`` half away from zero, exactly, to ``places`` decimals.

    ``total`` must be an integer or a decimal with at most ``places`` decimals
    (sums of integer days, or of cents).  The result is a decimal with
    ``places`` decimals, or NULL when ``count`` is 0 or NULL.
    """
    t = _scaled_units(_col(total), places)
    n = _col(count).cast("decimal(38,0)")
    # floor((2|t| + n) / 2n) with exact decimal integers: subtract the remainder
    # first so the division is exact.
    magnitude = (F.abs(t) * 2 + n).cast("decimal(38,0)")
    divisor = (n * 2).cast("decimal(38,0)")
    whole = ((magnitude - F.pmod(magnitude, divisor)) / divisor).cast("decimal(38,0)")
    units = F.when(n > 0, (whole * F.signum(t).cast("decimal(38,0)")).cast("decimal(38,0)"))
    return (units / F.lit(10**places)).cast(f"decimal(38,{places})")


def guarded_ratio(numerator: Column | str, denominator: Column | str, default=None) -> Column:
    """``numerator / denominator`` as a double; ``default`` (NULL unless given) when
    the denominator is 0 or NULL."""
    r = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    r = F.when(_col(denominator) != 0, r)
    return r if default is None else F.coalesce(r, F.lit(default).cast("double"))
