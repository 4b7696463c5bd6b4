"""Money expressions. Amounts stay exact decimals end to end; nothing passes through a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from packledger.functions.text import js_trim

#: Unsigned digits with an optional fraction, the only amount text the browser keeps.
PLAIN_AMOUNT = r"^[0-9]+(\.[0-9]+)?$"


def dec(value: str, precision: int = 18, scale: int = 2) -> Column:
    """An exact decimal literal."""
    return F.lit(value).cast(f"decimal({precision},{scale})")


def total(col: Column | str) -> Column:
    """Cast a sum or product to the report type ``decimal(18,2)``."""
    return F.col(col).cast("decimal(18,2)") if isinstance(col, str) else col.cast("decimal(18,2)")


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Half-up rounding of a decimal (Spark's ``round`` on decimals is HALF_UP)."""
    return F.round(col, scale)


def percent_of(amount: Column, percentage: Column) -> Column:
    """``amount * percentage / 100`` rounded half-up to cents, once."""
    return round_half_up(amount * percentage * F.lit(0.01).cast("decimal(3,2)"), 2)


def normalize_money(raw: Column) -> Column:
    """Browser-style cleaning of amount text.

    Trims white space; anything but unsigned ``digits[.digits]`` becomes 0.00
    (null, ``-1``, ``1e2``, ``.5``, text); decimals beyond the second are dropped,
    never rounded, so ``1.999`` gives 1.99 and ``007.5`` gives 7.50.
    """
    t = js_trim(raw)
    whole = F.regexp_extract(t, r"^([0-9]+)", 1)
    fraction = F.rpad(F.substring(F.regexp_extract(t, r"\.([0-9]+)$", 1), 1, 2), 2, "0")
    text = F.concat(whole, F.lit("."), fraction)
    return F.when(t.rlike(PLAIN_AMOUNT), text.try_cast("decimal(38,2)")).otherwise(
        dec("0", 38, 2)
    )


def cents(amount: Column) -> Column:
    """Decimal amount as whole cents in a scale-0 decimal."""
    return (amount * 100).cast("decimal(38,0)")


def format_egp(amount: Column) -> Column:
    """Receipt style amount text: grouped digits, two decimals and the currency, ``1,234.50 EGP``."""
    return F.concat(F.format_number(amount, 2), F.lit(" EGP"))
