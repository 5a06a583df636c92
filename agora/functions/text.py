"""Text keys that ignore case, accents and spacing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _accent_folder():
    """A pandas UDF doing Unicode compatibility decomposition and dropping combining marks.

    The UDF is built inside this function so it is shipped to Python workers by
    value and needs nothing but the standard library there.
    """
    import unicodedata

    def fold(texts: pd.Series) -> pd.Series:
        def strip(text: str) -> str:
            decomposed = unicodedata.normalize("NFKD", text)
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

        return texts.map(strip, na_action="ignore")

    return F.pandas_udf(fold, T.StringType())


def fold_text(text: Column) -> Column:
    """Comparison key of a free text: accents removed, lower case, one space per run, trimmed.

    Spark has no Unicode normalization function, so the decomposition runs in a
    vectorized pandas UDF over Arrow batches; case and space folding stay in the
    JVM.  Every run of white space, including no-break spaces and line breaks,
    becomes one space.
    """
    folded = F.lower(_accent_folder()(text))
    return F.trim(F.regexp_replace(folded, r"(?U)\s+", " "))
