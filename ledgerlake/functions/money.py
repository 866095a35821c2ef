"""Exact money totals and half-up rounding.

Amounts are doubles in the feeds.  Summing doubles gives an order-dependent
result in the last bits, which can flip a value that rounds on a half cent,
so totals are summed as decimals (a double converts to the decimal of its
shortest text form, exactly for cent amounts) and rounded half up.  Means are
rounded half up with SQL's integral ``div``, which has no intermediate
rounding; means beyond its 64 bits have no cents as doubles and are divided so.  Amounts that the decimal cannot hold (huge, infinite, or with more
than six decimals) are summed apart as doubles and join the total at the end.
A NaN amount makes its total and mean NaN, as a double sum would; a NULL amount
is skipped.

Use in two phases: ``amount_stats`` inside ``agg``, then ``rounded_total`` /
``rounded_mean`` in the next ``select``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any single amount; a sum widens it by ten digits.
AMOUNT_DECIMAL = "decimal(24,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(amount: str | Column) -> Column:
    """The amount as an exact decimal; NULL if it is NULL or no decimal of that type equals it."""
    exact = _col(amount).try_cast(AMOUNT_DECIMAL)
    return F.when(exact.cast("double") == _col(amount).cast("double"), exact)


def beyond_decimal(amount: str | Column) -> Column:
    """The amount as a double where :func:`as_decimal` has none; NULL for NULL and NaN."""
    value = _col(amount).cast("double")
    return F.when(as_decimal(amount).isNull() & ~F.isnan(value), value)


def amount_stats(amount: str | Column, name: str) -> list[Column]:
    """Aggregates holding the exact sum, the sum beyond it, the count and a NaN flag of ``amount``."""
    return [
        F.sum(as_decimal(amount)).alias(f"{name}__sum"),
        F.sum(beyond_decimal(amount)).alias(f"{name}__beyond"),
        F.count_if(_col(amount).isNotNull() & ~F.isnan(_col(amount))).alias(f"{name}__n"),
        F.max(F.isnan(_col(amount))).alias(f"{name}__nan"),
    ]


def _with_beyond(name: str, exact: Column, otherwise: Column) -> Column:
    """``exact`` where the decimal held every amount."""
    return F.when(F.col(f"{name}__beyond").isNull(), exact).otherwise(otherwise)


def _double_sum(name: str) -> Column:
    return F.coalesce(F.col(f"{name}__sum").cast("double"), F.lit(0.0)) + F.col(f"{name}__beyond")


def _nan_guard(name: str, value: Column) -> Column:
    return F.when(F.col(f"{name}__nan").eqNullSafe(F.lit(True)), F.lit(float("nan"))).otherwise(value)


def rounded_total(name: str, places: int = 2, empty_as_zero: bool = False, keep_nan: bool = True) -> Column:
    """Sum rounded half up to ``places``, as a double; NaN if any amount was NaN, unless these are left out."""
    total = F.col(f"{name}__sum")
    if empty_as_zero:
        total = F.coalesce(total, F.lit(0).cast(AMOUNT_DECIMAL))
    value = _with_beyond(name, F.round(total, places).cast("double"), F.round(_double_sum(name), places))
    return _nan_guard(name, value) if keep_nan else value


def rounded_mean(name: str, places: int = 2) -> Column:
    """Mean rounded half up to ``places``: sign(S) * ((2|S|*10^p + n) div 2n) / 10^p."""
    scale = 10**places
    s, n = f"{name}__sum", f"{name}__n"
    halved = F.expr(f"sign({s}) * ((abs({s}) * {2 * scale} + {n}) div (2 * {n}))")
    plain = F.col(s).cast("double") / F.col(n)
    fits = F.abs(plain) * scale < float(1 << 62)
    mean = F.when(F.col(n) > 0, F.when(fits, halved.cast("double") / F.lit(float(scale))).otherwise(plain))
    return _nan_guard(name, _with_beyond(name, mean, F.round(_double_sum(name) / F.col(n), places)))


def plain_sum(name: str) -> Column:
    """Unrounded total as a double; NaN if any amount was NaN."""
    return _nan_guard(name, _with_beyond(name, F.col(f"{name}__sum").cast("double"), _double_sum(name)))


def plain_mean(name: str) -> Column:
    """Unrounded mean as a double; NaN if any amount was NaN, NULL when nothing was summed."""
    total = _with_beyond(name, F.col(f"{name}__sum").cast("double"), _double_sum(name))
    mean = F.try_divide(total, F.col(f"{name}__n").cast("double"))
    return _nan_guard(name, mean)

