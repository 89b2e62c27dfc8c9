"""Byte-level BPE against another library with the same vocabulary, and round trips."""

import base64
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonal.llm.byte_bpe import decode_tokens, encode_texts, text_of

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TEXTS = [None, "", " ", "  ", "a  b c", "It's 3's  4 \n\tdone ", "é é  é\u0085 x   y　 z", " \x1c a \x1d b", "漢字 漢 字", "🙂 x🙂",
         "<|endoftext|> <|endoftext|>", "x" * 5000 + " y" * 3000, "\u0000 \u0000", "word " * 100]


@pytest.fixture(scope="module")
def plain():
    import tiktoken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_offsets_and_texts(docs, plain):
    tokens = encode_texts(docs(TEXTS, ids=["x"] * len(TEXTS)), offsets=True)
    got = decode_tokens(tokens).select("*", text_of("data").alias("text")).orderBy("doc_id").collect()
    for row, text in zip(got, TEXTS, strict=True):
        ids = plain.encode_ordinary(text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.data == (text or "").encode() and row.text == (text or "")
        ends = np.cumsum([0] + [len(plain.decode_single_token_bytes(i)) for i in ids])[:-1]
        starts = [i for i, c in enumerate(text or "") for _ in c.encode()]
        assert np.frombuffer(row.characters, "<u4").tolist() == [starts[e] for e in ends]


def test_pieces_of_a_text_join_again(docs):
    tokens = encode_texts(docs(["a 🙂🙂 漢字 b"]))
    pieces = tokens.select(F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1)).alias("at"), "ids")
    pieces = pieces.select("at", F.expr("substring(ids, CAST(4 * at + 1 AS INT), 4)").alias("ids"))
    got = decode_tokens(pieces).select("*", text_of("data").alias("text")).orderBy("at").collect()
    assert b"".join(r.data for r in got).decode() == "a 🙂🙂 漢字 b"
    assert got[0].text == "a" and any("�" in r.text for r in got)


def test_empty_table(docs):
    assert decode_tokens(encode_texts(docs([]))).collect() == []
    assert hashlib.sha256(b"").hexdigest() == decode_tokens(encode_texts(docs([None]))).select(F.sha2("data", 256)).first()[0]
