"""Projections applied after a factor lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorflow.functions.arith import mul_int32


def has_value(temp: str = "temp", pressure: str = "pressure") -> Column:
    """A reading carries a value unless both fields are null (a null record value)."""
    return F.col(temp).isNotNull() | F.col(pressure).isNotNull()


def drop_unjoinable(signals: DataFrame, key: str = "key", value_columns: Sequence[str] = ("temp", "pressure")) -> DataFrame:
    """Remove readings that can never join: a null key, or a null record value."""
    cond = F.col(key).isNotNull()
    if value_columns:
        any_value = None
        for c in value_columns:
            any_value = F.col(c).isNotNull() if any_value is None else (any_value | F.col(c).isNotNull())
        cond = cond & any_value
    return signals.where(cond)


def scale_columns(df: DataFrame, columns: Sequence[str] = ("temp", "pressure"), factor: str = "signalscalefactor",
                  drop_factor: bool = True) -> DataFrame:
    """Multiply each named column by ``factor`` in 32-bit wrap-around arithmetic."""
    out = df.withColumns({c: mul_int32(c, factor) for c in columns})
    return out.drop(factor) if drop_factor else out
