"""Keeping or dropping whole rows by what a scan of their texts finds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

Scan = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
#: Texts that are handed on at a time; only these become Python strings, however many Spark sends at once.
ROWS = 200


def rows_where(docs: DataFrame, text_col: str, scan: Scan, keep: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """The rows of ``docs`` of which ``keep`` is true for what ``scan`` finds.

    ``scan`` gets ``doc_id``, which is always 0, and ``text``, and gives one row for
    each, in order.  Only texts go to Python, and only the decisions come back.  Each row
    is decided by itself, so ids may be null or repeated, and no join is needed.
    """

    def parts(texts: Iterator[pa.Array]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            for at in range(0, len(batch), ROWS):
                yield pd.DataFrame({"doc_id": 0, "text": batch.slice(at, ROWS).to_pandas()})

    @arrow_udf("boolean")
    def wanted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in scan(parts(texts)):
            yield pa.array(keep(found), pa.bool_())

    return docs.where(wanted(docs[text_col]))
