"""Text normalisation: export header names and customer name keys."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_header_name(c: Column | str) -> Column:
    """Trim, lower-case, then turn every blank and hyphen into ``_``.

    ``" Sub-Category "`` becomes ``sub_category``.  Applying it twice changes
    nothing.
    """
    return F.regexp_replace(F.lower(F.trim(_col(c))), r"[\s\-]", "_")


@pandas_udf(StringType())
def _fold_name(names: pd.Series) -> pd.Series:
    # Unicode composition and full case folding have no built-in Spark
    # equivalent; this batch helper does only that, vectorised over Arrow.
    return names.str.normalize("NFC").str.casefold()


def name_key(c: Column | str) -> Column:
    """Matching key for person names: NFC form, case-folded, blanks collapsed.

    ``"  Ana  MARÍA"`` and ``"ana maría"`` (composed or decomposed accent) give
    the same key.
    """
    folded = _fold_name(_col(c))
    # (?U): also blanks beyond ASCII, such as the non-breaking space.
    return F.trim(F.regexp_replace(folded, r"(?U)\s+", " "))


def filled(c: Column | str) -> Column:
    """Text without outer white space of any kind; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""), F.lit(""))
