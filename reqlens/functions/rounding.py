"""The two rounding rules the reports use.

* Reports in the style of SQL round the exact rational value half away from
  zero. :func:`ratio_half_up` does this with integer division, so no decimal
  intermediate is rounded twice.
* Stored batch summaries follow Python's ``round(x, 2)`` on a double: the
  exact binary value of ``x`` is rounded, and exact ties go to even.
  :func:`round2_binary` recovers the rounding error of ``x * 100`` with
  Dekker's exact product (Dekker 1971) and settles near-ties with it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp's splitting constant for doubles: 2**27 + 1.
_SPLIT = 134217729.0
# Doubles at least this large (2**50) have two decimals or fewer.
_EXACT_FROM = float(2**50)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(numerator, denominator, scale: int = 1) -> Column:
    """``round(numerator * scale / denominator, 2)``, half away from zero, as a double.

    Both inputs are integers. The result is null when the denominator is null
    or not positive. The arithmetic runs exactly in ``decimal(38, 0)``:
    ``k = (200 * |n| + d) div (2 * d)`` is the number of hundredths.
    """
    num = _col(numerator).cast("decimal(38,0)") * F.lit(scale)
    den = _col(denominator).cast("decimal(38,0)")
    k = F.call_function("div", F.abs(num) * F.lit(200) + den, den * F.lit(2))
    signed = F.when(num < 0, -k).otherwise(k)
    return F.when(den > 0, signed.cast("double") / F.lit(100.0))


def round2_binary(x) -> Column:
    """Python's ``round(x, 2)`` for a double column.

    ``p = x * 100`` is rounded to an integer. When ``p`` lands exactly on a
    half, the exact product may lie just above or below it; its sign is the
    rounding error ``err`` of the product, found by Dekker's split. Otherwise
    ``rint`` (ties to even) gives the answer. The result is ``k / 100``.
    """
    x = _col(x).cast("double")
    p = x * F.lit(100.0)
    c = x * F.lit(_SPLIT)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    near_tie = (p - F.floor(p) == F.lit(0.5)) & (err != F.lit(0.0))
    k = F.when(near_tie, p + F.lit(0.5) * F.signum(err)).otherwise(F.rint(p))
    # From 2**50 up a double has at most two binary fraction digits, so it
    # already has at most two decimals and Python returns it unchanged.
    return F.when(F.abs(x) >= F.lit(_EXACT_FROM), x).otherwise(k / F.lit(100.0))


def mean_binary2(total, count) -> Column:
    """``round(total / count, 2)`` in Python's manner; null when count is zero or null."""
    return F.when(
        _col(count) > 0, round2_binary(_col(total).cast("double") / _col(count).cast("double"))
    )


def rate_binary2(part, whole) -> Column:
    """``round(part / whole * 100, 2)`` in Python's manner: divide, then scale."""
    ratio = _col(part).cast("double") / _col(whole).cast("double")
    return F.when(_col(whole) > 0, round2_binary(ratio * F.lit(100.0)))
