"""Stable tokens that stand for identifiers, made with a secret key.

A token is the HMAC-SHA256 of the identifier, written in letters only, so that it can't contain a
number. This runs in Python because a key inside a column expression would show in query plans and
event logs; here it travels with the function's code, which neither prints.
"""

from __future__ import annotations

import hashlib
import hmac
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's task code by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LETTERS = str.maketrans("0123456789abcdef", "abcdefghijklmnop")


def tokenizer(secret: str, kind: str) -> Callable[[Column], Column]:
    """A function from a column to its tokens; null stays null.

    The same value and ``kind`` give the same token under the same secret, whatever table they are in.
    """
    if not secret:
        raise ValueError("tokens need a secret that isn't empty")
    key = hmac.new(secret.encode(), kind.encode(), hashlib.sha256).digest()

    def token(value: str) -> str:
        return hmac.new(key, value.encode(), hashlib.sha256).hexdigest().translate(_LETTERS)

    @F.pandas_udf("string")
    def tokens(values: pd.Series) -> pd.Series:
        found = {v: token(v) for v in values.dropna().unique()}
        return pd.Series([found.get(v) for v in values], dtype=object)

    return lambda column: tokens(column.cast("string"))
