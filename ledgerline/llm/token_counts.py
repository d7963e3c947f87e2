"""How many tokens each document has, without making the tokens of each document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from ledgerline.llm.pieces import PretokenTable, codec

_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def count_tokens(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Pieces are counted once for each distinct pre-token of a batch, joined to the
    pre-token frequencies of each document and summed.  The join happens where the
    texts are read: a global one would shuffle a row for nearly every word.

    A null text counts as empty and has no tokens.  Repeated rows give repeated
    results, an empty table an empty one; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(shared.value)
        pieces = PretokenTable(lambda new: map(len, own.encode_pretokens(new)))
        for batch in batches:
            for at in range(0, len(batch), 500):
                texts = batch["text"].iloc[at : at + 500].fillna("")
                frequencies = [Counter(own.pretokens(t)) for t in texts]
                pieces.learn(frequencies)
                n = pd.Series([sum(k * pieces[w] for w, k in f.items()) for f in frequencies], dtype="int64")
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[at : at + 500].to_numpy(),
                    "n_bytes": [len(t.encode()) for t in texts],
                    "n_tokens": n,
                    "over_limit": n > limit,
                })

    narrow = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return narrow.mapInPandas(count, _SCHEMA)
