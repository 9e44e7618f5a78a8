"""Standardization of free-text codes such as item and payment types.

Spark has no Unicode normalization function, so this is the one vectorized
Python step: Arrow hands over a batch of values, each distinct value in the
batch is normalized once, and the mapping is applied to the batch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _standardize(values: pd.Series) -> pd.Series:
    import unicodedata

    def one(v):
        if v is None:
            return None
        s = unicodedata.normalize("NFC", v).strip().lower()
        return s or None

    uniques = values.dropna().unique()
    mapping = {v: one(v) for v in uniques}
    return values.map(mapping, na_action="ignore")


def standardize_code(c: str | Column) -> Column:
    """NFC, surrounding white space removed, full Unicode lower case; '' becomes NULL.

    Inner spaces and spelling are kept, so 'pay pal' stays apart from 'paypal'.
    """
    return _standardize(F.col(c) if isinstance(c, str) else c)
