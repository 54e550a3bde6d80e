"""Money arithmetic and rendering. All operations are exact decimal arithmetic that yields
NULL (never an error) on overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def convert_currency(amount: Column, rate: Column, target_type: str = MONEY) -> Column:
    """amount x rate, rounded half-up to the target scale."""
    return F.round(F.try_multiply(amount, rate), 2).try_cast(target_type)


def safe_percentage(part: Column, whole: Column) -> Column:
    """``part`` in percent of ``whole``, two places; NULL unless ``whole`` is positive."""
    percent = F.round(F.try_divide(F.try_multiply(part, F.lit(100)), whole), 2).try_cast(MONEY)
    return F.when(whole > 0, percent)


def format_money(amount: Column, prefix: str = "US$ ", fallback: str = "valor não informado") -> Column:
    """Render a positive amount as ``US$ 1,234.50``; anything else gives ``fallback``."""
    return F.when(amount > 0, F.concat(F.lit(prefix), F.format_number(amount, 2))).otherwise(F.lit(fallback))
