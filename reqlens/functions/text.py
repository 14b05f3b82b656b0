"""Text rendering of numbers for alert messages.

Alert messages print a double the way Python's ``repr`` does: the shortest
digit string that reads back to the same double, in fixed notation with at
least one decimal (``50.0``) when the decimal exponent is in [-4, 16), and as
``d.ddde+XX`` otherwise.

The JVM's own double-to-text is not always the shortest on Java 17, so the
shortest digits are searched: ``%.{p-1}e`` for p = 1..17 significant digits,
keeping the first that casts back to the same double. Intermediate values
are bound once through a lambda (``transform`` over a one-element array), so
the expression stays small however often a part is used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DIGITS = 17
_SCI = r"^(-?)(\d)(?:\.(\d+))?e([+-]\d+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shortest_scientific(x) -> Column:
    """Shortest round-trip digits of a finite double, as ``[-]d.ddde[+-]XX`` text."""
    x = _col(x).cast("double")

    def search(v: Column) -> Column:
        precisions = F.sequence(F.lit(0), F.lit(_MAX_DIGITS - 1))
        candidates = F.transform(
            precisions, lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), v)
        )
        hits = F.filter(candidates, lambda c: c.try_cast("double") == v)
        return F.element_at(hits, 1)

    return _let(x, search)


def _render(sci: Column) -> Column:
    sign = F.regexp_extract(sci, _SCI, 1)
    lead = F.regexp_extract(sci, _SCI, 2)
    rest = F.regexp_replace(F.regexp_extract(sci, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(sci, _SCI, 4).cast("int")
    digits = F.concat(lead, rest)
    n = F.length(digits)

    # Fixed notation for exponents in [0, 16): the point goes after exp + 1 digits.
    int_part = F.when(n <= exp + 1, F.rpad(digits, exp + 1, F.lit("0"))).otherwise(
        F.substr(digits, F.lit(1), exp + 1)
    )
    frac_part = F.when(n <= exp + 1, F.lit("0")).otherwise(F.substr(digits, exp + 2))
    positive_exp = F.concat(int_part, F.lit("."), frac_part)
    # Fixed notation for exponents in [-4, 0): zeros after the point.
    negative_exp = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    # Scientific notation elsewhere.
    mantissa = F.when(rest == "", lead).otherwise(F.concat(lead, F.lit("."), rest))
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exp).cast("string"),
    )
    scientific = F.concat(mantissa, F.lit("e"), exp_text)
    body = (
        F.when((exp >= 0) & (exp < 16), positive_exp)
        .when((exp >= -4) & (exp < 0), negative_exp)
        .otherwise(scientific)
    )
    return F.concat(sign, body)


def python_float_text(x) -> Column:
    """Python's ``repr`` of a double column; null stays null."""
    x = _col(x).cast("double")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(_let(shortest_scientific(x), _render))
    )
