"""Column expressions shared by the profile and report jobs.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and aggregate with map-side partial aggregation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even, on the scaled double.

    ``rint(x * 10^d) / 10^d`` is what NumPy's ``round`` computes; ``F.round``
    rounds halves up and ``F.bround`` rounds the exact decimal, and both differ
    on ties that arise in double precision. Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def r1(c) -> Column:
    return round_half_even(c, 1)


def r2(c) -> Column:
    return round_half_even(c, 2)


def r3(c) -> Column:
    return round_half_even(c, 3)


def in_set(c, values) -> Column:
    """Exact membership that is false, not null, for a null value."""
    return F.coalesce(col(c).isin(*values), F.lit(False))


# Decimal type used to sum measurements exactly: 8 places hold every value the
# tracking data records, and 12 integer digits hold any measurement.
EXACT_SUM_TYPE = "decimal(20,8)"


def mean_of(c) -> Column:
    """Mean with nulls skipped, booleans counting as 1/0, independent of row order.

    Values are summed as decimals, so the sum is exact whatever the partitioning
    or the order in which partial sums merge; the mean is then read as the
    nearest double. A double sum could land on either side of an exact tie such
    as 0.6725 depending on that order, and the rounded profile would change
    from run to run.
    """
    return F.avg(col(c).cast("double").cast(EXACT_SUM_TYPE)).cast("double")


def plain_mean(c) -> Column:
    """Unrounded mean with nulls skipped: the exact decimal sum over the count, as doubles. Null if nothing is left."""
    c = col(c).cast("double")
    return F.try_divide(F.sum(c.cast("decimal(28,14)")).cast("double"), F.count(c))


def r3_mean(c) -> Column:
    return r3(mean_of(c))


def r3_std(c) -> Column:
    """Rounded sample standard deviation; null for a single value."""
    return r3(F.stddev_samp(col(c).cast("double")))


def share_equal(c, value) -> Column:
    """Fraction of rows whose value is exactly ``value``; nulls stay in the denominator."""
    return F.avg(col(c).eqNullSafe(F.lit(value)).cast("int"))


def rate_when(flag, cond) -> Column:
    """Mean of ``flag`` over the rows where ``cond`` is true; null when none qualifies."""
    return mean_of(F.when(col(cond), col(flag)))


def capitalize(c) -> Column:
    """Upper-case the first character and lower-case the rest, with no trimming."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def format_name(last, first) -> Column:
    """``"Last, First"`` from register name parts; null if either part is null."""
    return F.concat(capitalize(last), F.lit(", "), capitalize(first))


def count_label(c) -> Column:
    """``woba_3_1`` -> ``3-1``."""
    return F.regexp_replace(F.regexp_replace(col(c), r"^woba_", ""), "_", "-")


def half_even_quotient(num: Column, den: Column) -> Column:
    """``num / den`` for integral ``num`` and positive ``den``, rounded half to even exactly."""
    rem = F.pmod(num, den)
    q = ((num - rem) / den).cast("long")
    twice = rem * 2
    bump = F.when(twice > den, 1).when((twice == den) & (F.pmod(q, F.lit(2)) == 1), 1).otherwise(0)
    return q + bump


def weighted_mean_exact(x, w, x_digits: int = 3, w_digits: int = 2, out_digits: int = 3) -> Column:
    """Weighted mean of already rounded decimals, computed exactly.

    Values and weights are read back as the integers ``rint(x * 10^x_digits)`` and
    ``rint(w * 10^w_digits)``, summed as longs, and the quotient is rounded half
    to even at ``out_digits`` with integer arithmetic, so the result does not
    depend on the order of a floating-point sum. Null when any value or weight
    is null, or when the weights sum to 0.
    """
    x, w = col(x), col(w)
    xi = F.rint(x * F.lit(float(10**x_digits))).cast("long")
    wi = F.rint(w * F.lit(float(10**w_digits))).cast("long")
    num = F.sum(xi * wi)
    den = F.sum(wi)
    shift = x_digits - out_digits
    if shift > 0:
        den_scaled = den * F.lit(10**shift)
    else:
        den_scaled = den
        num = num * F.lit(10 ** (-shift))
    complete = (F.count(x) == F.count(F.lit(1))) & (F.count(w) == F.count(F.lit(1)))
    q = half_even_quotient(num, den_scaled)
    return F.when(complete & (den != 0), q.cast("double") / F.lit(float(10**out_digits)))


def regex_literal(text: str) -> str:
    """A regular expression that matches ``text`` literally (Java regex syntax)."""
    return re.sub(r"([^A-Za-z0-9_ ])", r"\\\1", text)
