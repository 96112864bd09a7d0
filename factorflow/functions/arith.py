"""32-bit integer arithmetic with wrap-around, as JVM ``int`` multiplication behaves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647
_TWO_32_MASK = 4294967295
_TWO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_product(value: Column | str, factor: Column | str) -> Column:
    """The exact 64-bit product of two 32-bit integers (never overflows)."""
    return _col(value).cast("bigint") * _col(factor).cast("bigint")


def wrap_int32(exact: Column) -> Column:
    """Reduce a 64-bit integer into signed 32-bit range: mod 2^32, shifted into [-2^31, 2^31)."""
    return (((exact + F.lit(_TWO_31)).bitwiseAND(F.lit(_TWO_32_MASK))) - F.lit(_TWO_31)).cast("int")


def mul_int32(value: Column | str, factor: Column | str) -> Column:
    """``value * factor`` with 32-bit wrap-around; null when either side is null."""
    return wrap_int32(exact_product(value, factor))


def mul_int64(value: Column | str, factor: Column | str) -> Column:
    """``value * factor`` with 64-bit wrap-around, for a 32-bit factor; null when either side is null."""
    size = F.lit(str(1 << 64)).cast("decimal(38,0)")
    half = F.lit(str(1 << 63)).cast("decimal(38,0)")
    exact = (_col(value).cast("decimal(19,0)") * _col(factor).cast("decimal(10,0)")).cast("decimal(38,0)")
    return (F.pmod(exact + half, size) - half).cast("bigint")


def overflows_int32(exact: Column) -> Column:
    """True when a 64-bit value lies outside the signed 32-bit range."""
    return (exact < F.lit(INT_MIN)) | (exact > F.lit(INT_MAX))
