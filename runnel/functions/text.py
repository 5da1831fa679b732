"""Text normalization of account and direction fields."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# Leading or trailing white space of any kind: ASCII space and separators, next line and Unicode separators.
EDGE_SPACE = r"^[\s\x1C-\x1F\x85\p{Z}]+|[\s\x1C-\x1F\x85\p{Z}]+\z"
NON_ASCII = r"[^\x00-\x7F]"


@F.pandas_udf(StringType())
def _nfkc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


def nfkc(col: Column) -> Column:
    """Unicode NFKC normalization (full-width letters become ASCII).

    ASCII text is already normal, so only non-ASCII values are sent through the
    vectorized Python function; the rest travel as nulls in the Arrow batches.
    """
    non_ascii = col.rlike(NON_ASCII)
    return F.when(non_ascii, _nfkc(F.when(non_ascii, col))).otherwise(col)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def normalize_account(col: Column) -> Column:
    """NFKC, trimmed, upper case; an empty result becomes null."""
    v = F.upper(strip_space(nfkc(col)))
    return F.when(v != F.lit(""), v)


def normalize_direction(col: Column) -> Column:
    """Trimmed and lower-cased; anything but 'in' or 'out' becomes null."""
    v = F.lower(strip_space(col))
    return F.when(v.isin("in", "out"), v)


# Ship this module's Python functions by value, so executors run them without
# the package being installed on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
