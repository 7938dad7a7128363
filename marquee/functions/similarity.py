"""Similarity score of a candidate name to a query, as an Arrow-batched UDF.

The score is 2*M/T: T is the total length of both texts and M the characters
in matching blocks, found by taking the longest common block (earliest in the
candidate, then in the query) and recursing on both sides of it, with no junk
heuristic.  That is ``difflib.SequenceMatcher(None, a, b, autojunk=False)``.
No native Spark function computes it, so it runs on Arrow batches of
(candidate, query) pairs that a join has already formed.
"""

from __future__ import annotations

import sys

import difflib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks run these helpers without the package on their path: ship the code itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ratio(a: str | None, b: str | None) -> float | None:
    """Similarity of ``a`` to ``b`` (null when either is null)."""
    if a is None or b is None:
        return None
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


@F.pandas_udf(T.DoubleType())
def match_ratio(candidate: pd.Series, query: pd.Series) -> pd.Series:
    """Similarity of each candidate to its query (null when either is null)."""
    return pd.Series([ratio(a, b) for a, b in zip(candidate, query)], dtype="float64")
