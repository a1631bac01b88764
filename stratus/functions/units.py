"""Unit conversions that stay exact on decimal measures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def fahrenheit(celsius: Column | str) -> Column:
    """Celsius to Fahrenheit as ``c * 1.8 + 32``.

    Multiplying a decimal by the decimal literal 1.8 keeps the result exact
    (-40 gives -40, 100 gives 212); NULL stays NULL.
    """
    celsius = F.col(celsius) if isinstance(celsius, str) else celsius
    return celsius * F.lit(Decimal("1.8")) + F.lit(32)
