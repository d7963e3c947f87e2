"""Encoding documents to SentencePiece ids that can be traced and turned back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.pieces import PretokenTable, codec

_PIECES = "doc_id long, text string, ids array<int>, starts array<int>, ends array<int>"


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text with its ids and the source bytes (start, end) that each piece stands for.

    Each distinct pre-token is encoded once for many texts; the sizes of its pieces
    are then added up from the start of each text to find the bytes behind them.

    A null text counts as empty and has no pieces.  Repeated rows give repeated
    results, an empty table an empty one; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(shared.value)
        known = PretokenTable(lambda new: (np.array(i, np.int32).tobytes() for i in own.encode_pretokens(new)))
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200].reset_index(drop=True)
                texts = part["text"].fillna("")
                pretokens = [own.pretokens(t) for t in texts]
                known.learn(pretokens)
                ids = [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in pretokens]
                starts, ends = zip(*map(own.spans, texts, ids), strict=True)
                yield part.assign(ids=ids, starts=list(starts), ends=list(ends))

    narrow = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return narrow.mapInPandas(encode, _PIECES)


def with_digests(encoded: DataFrame, model: bytes) -> DataFrame:
    """Encoded documents with token count and SHA-256 of the ids, an end id included, and of the text they decode to.

    Lets two encodings of a corpus be compared by a few columns.  The ids are
    hashed as decimal numbers joined by one blank.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("ids_sha256 string, decoded_sha256 string")
    def digest(column: pd.Series) -> pd.DataFrame:
        own = codec(shared.value)
        end, sha = str(own.processor.eos_id()), lambda data: hashlib.sha256(data).hexdigest()
        rows = []
        for ids in map(np.ndarray.tolist, column):
            rows.append((sha(" ".join([*map(str, ids), end]).encode()), sha(own.decode(ids))))
        return pd.DataFrame(rows, columns=["ids_sha256", "decoded_sha256"])

    n_tokens = (F.size("ids") + 1).cast("long").alias("n_tokens")
    return encoded.withColumn("_digests", digest("ids")).select(*encoded.columns, n_tokens, "_digests.*")


def encoding_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the digests of every text's encoding; nulls, repeated rows and empty tables as in ``encode_documents``."""
    encoded = with_digests(encode_documents(docs, model, id_col, text_col), model)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
