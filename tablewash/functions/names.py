"""Name keys that group spellings of one company name.

A key is the name without leading and trailing spaces, decomposed (NFD), with
combining marks removed, in lower case.  Spark has no Unicode normalisation
function, so the key is computed by a small vectorised (Arrow) UDF; callers
apply it to distinct names, not to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(name: str | None) -> str | None:
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name.strip(" "))
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).lower()


def _keys(names: pd.Series) -> pd.Series:
    return names.map(_key, na_action="ignore")


def name_key(col: Column | str) -> Column:
    """The name key of a company name column."""
    return F.pandas_udf(_keys, "string")(F.col(col) if isinstance(col, str) else col)


def bare_name_key(col: Column | str) -> Column:
    """The name key with letters and digits only, so that spaces and punctuation don't tell names apart."""
    return F.regexp_replace(name_key(col), r"[^\p{L}\p{N}]+", "")
