"""Key text checks: Unicode White_Space, UTF-8 validity and the normal form used to spot near misses."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# The characters with the Unicode White_Space property (Unicode PropList).
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def is_padded(key: Column) -> Column:
    """True when a string starts or ends with a White_Space character; null for null."""
    return key.rlike("^" + WHITE_SPACE_CLASS) | key.rlike(WHITE_SPACE_CLASS + "$")


def utf8_text(raw: Column) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def is_valid_utf8(raw: Column) -> Column:
    """True when the bytes are valid UTF-8; null for null."""
    return F.is_valid_utf8(raw.cast("string"))


def normalize_key_py(s: str | None) -> str | None:
    """NFKC, then strip leading and trailing White_Space, then full lower case."""
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).strip(WHITE_SPACE).lower()


@pandas_udf(T.StringType())
def normalize_key(keys: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_key_py` (Spark has no NFKC expression)."""
    return keys.map(normalize_key_py, na_action="ignore")
