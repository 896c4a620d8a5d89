"""Team names as people type them, brought to one plain form."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

GAPS = re.compile(r"[\s_]+")


def plain_name(name: str | None) -> str | None:
    """Composed Unicode, lower case, every gap one '_' and none at either end."""
    if name is None:
        return None
    return GAPS.sub("_", unicodedata.normalize("NFC", name).lower()).strip("_")


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)
