"""Text expressions: pseudonymized ids and canonical forms of categorical values."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

EMPTY_MD5 = "d41d8cd98f00b204e9800998ecf8427e"


def pseudonymize(value: Column | str) -> Column:
    """Unsalted lower-case hex MD5 of the UTF-8 text; NULL hashes as ''.

    This is pseudonymization, not anonymization: short ids can be recovered by
    enumerating candidates.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.md5(F.coalesce(col, F.lit("")))


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC composition, so decomposed accents equal composed ones."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def canonical_text(value: Column | str, empty_as_null: bool = True) -> Column:
    """NFC, trimmed, inner runs of white space made single, lower-cased.

    An empty result becomes NULL unless ``empty_as_null`` is false. Spark has no
    Unicode normalization function, so NFC runs in an Arrow-batched pandas UDF;
    the other steps are JVM expressions.
    """
    col = F.col(value) if isinstance(value, str) else value
    composed = nfc(col)
    squeezed = F.lower(F.trim(F.regexp_replace(composed, "\\s+", " ")))
    if not empty_as_null:
        return squeezed
    return F.when(squeezed == "", F.lit(None).cast("string")).otherwise(squeezed)
