"""Normalisation of free-text names for fuzzy matching.

Spark has no Unicode normalisation function, so this is an Arrow-batched
pandas UDF; callers apply it to distinct names only, never to every row.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Ship this module's functions with the task so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_name_text(value: str | None) -> str | None:
    """NFC form, case-folded, trimmed, inner white-space runs collapsed to one space."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFC", value).casefold()
    return " ".join(folded.split())


#: Unicode white space.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def matching_form(value: str | None) -> str | None:
    """The form in which spellings of one name agree: composed, case-folded, single spaces and none at the ends."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", value).casefold())
    return _SPACES.sub(" ", folded).strip(" ")


@F.pandas_udf(StringType())
def _matching_forms(values: pd.Series) -> pd.Series:
    return values.map(matching_form, na_action="ignore")


def matching_form_of(col: Column) -> Column:
    """Column version of :func:`matching_form`."""
    return _matching_forms(col)


@F.pandas_udf(StringType())
def _normalize_names(values: pd.Series) -> pd.Series:
    return values.map(normalize_name_text, na_action="ignore")


def normalize_name(col) -> Column:
    """Column version of :func:`normalize_name_text`."""
    col = F.col(col) if isinstance(col, str) else col
    return _normalize_names(col)
