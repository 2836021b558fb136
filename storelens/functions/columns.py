"""Column expressions shared by the reports: calendar, money and ratios.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(20, 2)
UNITS_SUM = T.DecimalType(20, 3)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column, dtype: T.DecimalType = MONEY) -> Column:
    """Round a decimal to cents, half away from zero, and fix its type."""
    return F.round(col(c), 2).cast(dtype)


def line_value(quantity="quantity", unit_price="unit_price",
               discount="discount_amount") -> Column:
    """quantity x unit_price - discount, in cents (decimal arithmetic, no floats)."""
    return money(col(quantity) * col(unit_price) - col(discount))


def day_of(c: str | Column) -> Column:
    return F.to_date(col(c))


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def quarter_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(col(c)), "quarter")


def week_start(c: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(F.to_date(col(c)), "week")


def iso_weekday(c: str | Column) -> Column:
    """1 for Monday ... 7 for Sunday."""
    return ((F.dayofweek(col(c)) + 5) % 7 + 1).cast("int")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def sum_money(c: str | Column, dtype: T.DecimalType = MONEY_SUM) -> Column:
    return F.sum(col(c)).cast(dtype)


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months between two month-start dates."""
    return ((F.year(col(later)) - F.year(col(earlier))) * 12
            + F.month(col(later)) - F.month(col(earlier))).cast("int")
