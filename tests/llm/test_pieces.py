import hashlib
import os
import random

import pytest
import sentencepiece as spm
from sentencepiece.sentencepiece_model_pb2 import ModelProto

import corpus_pipeline
from ledgerline.llm.piece_encoding import encode_documents, encoding_digests
from ledgerline.llm.pieces import PieceCodec
from ledgerline.llm.token_counts import count_tokens

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "▁x y", "a\n\nb", "<s> x</s>", "\x00a", "é ﬁ", "🦙 a🦙",
       " 　x", "a" * 5000, "word " * 3000, "tab\tand\r\n", "<0x0A>", "12 345,67", "�﻿z", "ＡＢＣ ①  ½ ｶﾞ"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    signs = ["a", "b", "the", "é", " ", "  ", "\n", "▁", "　", "7", ".", "ﬁ", "\t", "🦙", "ß", "\x01", "ん", "²"]
    return ODD + ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(1500)]


def test_encoding_and_counts_equal_the_library(spark, model, texts):
    lib = spm.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(
        [(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string"
    )
    got = {r.doc_id: r for r in encoding_digests(docs, model).collect()}
    counts = {r.doc_id: r for r in count_tokens(docs, model, limit=2000).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(got) == len(counts) == len(texts)
    for i, t in enumerate(texts):
        ids = lib.encode(t or "", add_eos=True)
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), sha(" ".join(map(str, ids)))), repr(t)
        assert got[i].decoded_sha256 == sha(lib.decode(ids)), repr(t)
        assert counts[i].n_tokens == len(ids) - 1 and counts[i].n_bytes == len((t or "").encode())
        assert counts[i].over_limit == (len(ids) - 1 > 2000)


def test_spans_cover_the_source(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encode_documents(docs, model).collect():
        source = (texts[r.doc_id] or "").encode()
        assert b"".join(source[a:b] for a, b in zip(r.starts, r.ends)) == source
        assert r.text == texts[r.doc_id]
    assert encode_documents(docs.limit(0), model).count() == count_tokens(docs.limit(0), model).count() == 0


def test_corpus_ends_with_text_ids_and_spans(spark, model, texts):
    lib = spm.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(texts[:40])), "doc_id long, text string")
    for r in corpus_pipeline.encode(spark, docs, "").collect():
        assert r.text == texts[r.doc_id] and r.ids == lib.encode(r.text or "") and r.n_tokens == len(r.ids) + 1
        assert len(r.starts) == len(r.ends) == len(r.ids)


def test_character_map_is_applied_by_longest_prefix(model, texts):
    """With a real compiled map and trimming of blanks, the normal form and ids equal the library's."""
    proto = ModelProto.FromString(model)
    rules = spm.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto.normalizer_spec.precompiled_charsmap = ModelProto.FromString(
        rules.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = True
    lib, own = spm.SentencePieceProcessor(model_proto=proto.SerializeToString()), PieceCodec(proto.SerializeToString())
    for t in texts:
        ids, starts, ends = own.encode_with_spans(t or "")
        assert ids == lib.encode(t or ""), repr(t)
        assert starts == sorted(starts) and all(a <= b for a, b in zip(starts, ends))
    _, starts, ends = own.encode_with_spans("ﬁ ①")
    assert (starts[0], ends[-1]) == (0, 7) and 3 in ends
