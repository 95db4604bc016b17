"""Unicode normal forms for names and page texts, as Python UDFs.

Spark SQL has no NFC normalisation or full case folding, so these two small
helpers run in Python workers.  Names are normalised once each, never in every fact
row.  ``nfc`` also takes whole page texts; as a plain UDF it gets a hundred values at
a time, so its memory does not grow with the rows of a task.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nfc_text(value):
    return None if value is None else unicodedata.normalize("NFC", value)


def name_key_text(value):
    """Trim Unicode white space, convert to NFC, then fold case fully."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).casefold()


nfc = F.udf(nfc_text, T.StringType(), useArrow=False)


@F.pandas_udf(T.StringType())
def name_key(s: pd.Series) -> pd.Series:
    return s.map(name_key_text, na_action="ignore")
