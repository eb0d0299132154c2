"""Log rows for people outside the company: codes of customers and boxes replaced by keyed pseudonyms."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pseudonym(code: Column, kind: str, secret: str) -> Column:
    """HMAC-SHA-256 of a code in hex; null stays null.

    Without the secret, trying all codes confirms none.  It travels inside the
    function, since a literal would show in query plans and event logs.
    """

    @F.pandas_udf("string")
    def keyed(codes: pd.Series) -> pd.Series:
        key = hmac.new(secret.encode(), kind.encode(), hashlib.sha256).digest()
        known = {c: hmac.new(key, c.encode(), hashlib.sha256).hexdigest() for c in codes.dropna().unique()}
        return codes.map(known)

    return keyed(code)


def shareable(bronze: DataFrame, secret: str) -> DataFrame:
    """Day, type, app and duration of every row, with pseudonyms for its person and box."""
    return bronze.select(
        "Date", "Type", pseudonym(F.col("Contract"), "person", secret).alias("person"), pseudonym(F.col("Mac"), "box", secret).alias("box"), "AppName", "TotalDuration"
    )
