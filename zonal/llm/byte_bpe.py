"""Byte-level BPE: texts to token ids and back, without loss.

The vocabulary of such a tokenizer covers all 256 bytes, each written as a printable
character, so every text has ids and the ids give back every byte.  A character of several
bytes may be split between tokens; offsets name the character in which a token begins, and
decoding joins bytes before it reads characters.

Texts are cut before single blanks, where no token reaches across; the ``tokenizers``
library encodes each distinct part once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.llm.tokens import RangeEncoder, gather, load_tokenizer
from zonal.llm.words import SPACE, Slice, slices
from zonal.sources.tables import read_table

_loaded: dict[str, "ByteCodec"] = {}


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary, as character to byte: printable
    Latin-1 characters stand for themselves, the other bytes follow from code point 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}


def part_starts(part: Slice) -> np.ndarray:
    """Where the texts of a slice and their parts begin: at each blank that follows a character
    other than white space.

    Tokens hold a blank only at their front or among white space alone, so none reaches across.
    White space beyond ASCII ends in a byte from 0x80 on and is told by its first byte; some
    other characters with that first byte are taken for it, which only makes a part longer."""
    data = part.data
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    before = [padded[3 - n:len(padded) - n] for n in (1, 2, 3)]
    wide = (before[0] >= 0x80) & ((before[1] == 0xC2) | (before[2] >= 0xE1) & (before[2] <= 0xE3))
    cut = (data == 0x20) & ~SPACE[before[0]] & ~((before[0] >= 0x1C) & (before[0] <= 0x1F)) & ~wide
    cut[part.offsets[:-1][part.offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class ByteCodec:
    """Encodes the texts of a slice and decodes ids, by a file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.encode_parts = RangeEncoder(
            lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        to_byte = byte_letters()
        tokens = sorted(tokenizer.get_vocab(with_added_tokens=True).items(), key=lambda t: t[1])
        spelled = [b""] * (tokens[-1][1] + 1)
        for token, i in tokens:
            spelled[i] = bytes(map(to_byte.__getitem__, token))
        self.lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice end to end, and how many each has."""
        starts = part_starts(part)
        ids, counts = self.encode_parts(part, starts, np.append(starts, len(part.data))[1:])
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(before[np.searchsorted(starts, part.offsets)])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for, end to end."""
        return gather(self.bytes, self.starts[ids], self.lengths[ids])

    def characters(self, part: Slice, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each token, the character of its text that its first byte belongs to."""
        lengths = self.lengths[ids]
        at = np.cumsum(lengths) - lengths
        number = np.cumsum((part.data & 0xC0) != 0x80)  # characters that have begun, to each byte
        first = np.concatenate([[0], number])[part.offsets[:-1]]
        return number[at] - 1 - np.repeat(first, counts)


def codec(path: str | None = None) -> ByteCodec:
    """The codec of a tokenizer file, loaded once in each process; by default that of the
    byte-level BPE file in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    if path not in _loaded:
        _loaded[path] = ByteCodec(path)
    return _loaded[path]


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value for each count, of so many of the ``values``."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def encode_texts(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text",
                 offsets: bool = False) -> DataFrame:
    """``key``, ``n_tokens`` and ``ids``: the token ids of each whole text as little-endian
    unsigned 32-bit integers, the form in which token files keep them.

    ``offsets`` adds ``characters``, in the same form: the place of the character (from 0) in
    which each token begins; tokens that split a character name the same one.  Null and empty
    texts have no tokens, repeated rows are encoded alike and other columns are ignored."""
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType)] + T.StructType.fromDDL(
        "n_tokens long, ids binary" + ", characters binary" * offsets).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            for part in slices(batch.column(1)):
                ids, counts = own.encode(part)
                columns = [batch.column(0).slice(part.first, len(part)), pa.array(counts), _binary(ids.astype("<u4"), counts)]
                if offsets:
                    columns.append(_binary(own.characters(part, ids, counts).astype("<u4"), counts))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(key).alias("key"), text).mapInArrow(run, schema).withColumnRenamed("key", key)


def decode_tokens(tokens: DataFrame, tokenizer: str | None = None, ids: str = "ids") -> DataFrame:
    """``tokens`` with ``data``, the bytes that the column ``ids`` stands for (null: none).

    Pieces of one text may be decoded apart and joined as bytes, even where a cut splits a
    character; ``text_of(data)`` reads a piece by itself.  A column named ``data`` gives way."""
    kept = [c for c in tokens.columns if c != "data"]
    schema = T.StructType([tokens.schema[c] for c in kept]).add("data", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            for part in slices(batch.column(kept.index(ids))):
                seen = part.data.view("<u4")
                ends = np.concatenate([[0], np.cumsum(own.lengths[seen])])[part.offsets // 4]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(part.first, len(part)) for c in batch.columns), _binary(own.decode(seen), np.diff(ends))],
                    names=schema.names)

    return tokens.select(*kept).mapInArrow(run, schema)


def text_of(data: str):
    """Bytes as text; what is no whole character, such as a part of one at a cut, reads as U+FFFD."""
    return F.make_valid_utf8(F.col(data).cast("string"))


def document_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again: the number of its tokens and checksums of its
    ids and of the bytes that they give back."""
    tokens = decode_tokens(encode_texts(read_table(spark, base_dir, "documents")))
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
