"""Column expressions for text: word tokens, canonical tags, single-space splits."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Lower-cased words (maximal runs of Unicode letters), in order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def space_tokens(text: Column | str) -> Column:
    """Split on every single U+0020 only, keeping the empty tokens that doubled,
    leading or trailing spaces make."""
    return F.split(_col(text), " ", -1)


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form; Spark has no SQL normaliser, so this small helper runs
    on Arrow batches."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def canonical_tag(tag: Column | str) -> Column:
    """Unicode NFC, lower case, outer white space removed, inner runs made one space."""
    c = F.lower(nfc(_col(tag)))
    c = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(c, r"\s+", " ")
