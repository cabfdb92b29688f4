"""Text helpers that Spark SQL has no built-in for.

Unicode normalization is the one step here that needs Python. It runs as an Arrow-batched pandas
UDF, and callers apply it to distinct values only, so its cost grows with the vocabulary, not
with the table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """NFC form, outer white space removed, case-folded. Inner spaces are kept."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


def folded_key(c: Column | str) -> Column:
    """Column of ``fold_text`` keys (pandas UDF).

    The UDF body is built here, so it is shipped to workers by value and does not require this
    package to be installed on them.
    """
    def fold_series(values: pd.Series) -> pd.Series:
        def fold(v):
            if not isinstance(v, str):
                return None
            return unicodedata.normalize("NFC", v).strip().casefold()
        return values.map(fold)

    udf = F.pandas_udf(fold_series, T.StringType())
    return udf(F.col(c) if isinstance(c, str) else c)
