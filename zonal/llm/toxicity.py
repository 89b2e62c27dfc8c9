"""Toxic documents and the sentences that make them so, learned from document labels.

Nobody labels sentences, so they are learned through their documents (multiple-instance
learning): each sentence gets a probability from its words, and a document is toxic unless
all of its sentences are harmless (noisy-or).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.tables import per_text_sum, with_text_columns
from zonal.llm.words import PUNCTUATION, Hasher, Slice, slices, words
from zonal.sources.tables import read_table

SENTENCE_ENDS = np.zeros(256, bool)
SENTENCE_ENDS[list(b".!?\n")] = True
#: Beside whole words, their beginnings of so many bytes, for inflected and compound forms.
STEMS = (4, 5, 6)
BITS = 18


@dataclass
class Sentences:
    """Sentences of a slice that have a word: byte range, text, word features."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    features: np.ndarray  # a row for each word
    firsts: np.ndarray  # where each sentence's words begin


def sentences(part: Slice) -> Sentences:
    found, runs, hasher = words(part, PUNCTUATION), words(part, SENTENCE_ENDS), Hasher(part)
    firsts = np.searchsorted(found.starts, runs.starts)
    filled = np.searchsorted(found.starts, runs.ends) > firsts
    columns = [hasher(found.starts, np.minimum(found.ends, found.starts + n)) for n in STEMS]
    columns.append(hasher(found.starts, found.ends))
    features = (np.stack(columns, 1) & np.uint64((1 << BITS) - 1)).astype(np.int32)
    return Sentences(runs.starts[filled], runs.ends[filled], np.bincount(runs.rows[filled], minlength=len(part)),
                     features, firsts[filled])


@dataclass
class Model:
    """Weights of hashed word features, and the score of a sentence without any."""

    weights: np.ndarray
    bias: float

    def logits(self, found: Sentences) -> np.ndarray:
        if not len(found.firsts):
            return np.zeros(0)
        return self.bias + np.add.reduceat(self.weights[found.features].sum(axis=1, dtype=np.float64), found.firsts)


def _sample(labelled: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """The ``size`` documents of either label whose keys hash lowest."""
    order = F.xxhash64(key)
    return labelled.filter(F.col(label) == 1).orderBy(order).limit(size).unionByName(
        labelled.filter(F.col(label) == 0).orderBy(order).limit(size))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
        sample: int = 2500, least_evidence: float = 16.0, rounds: int = 100) -> Model:
    """Fit sentence weights to document labels (1 or 0; others are left out).

    The model is fitted on the driver on at most ``sample`` documents of each label, weighted
    back to the labels' true shares.  Only words that are more frequent in toxic ones by
    a likelihood ratio of at least ``least_evidence`` get a weight, so that chance words of
    a few documents don't.  Without documents of both labels every score is 0."""
    known = labels.filter(F.col(label).isin(0, 1)).select(key, label).dropDuplicates([key])
    totals = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    chosen = _sample(known, label, key, sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = sentences(part)
                lengths = np.diff(np.append(found.firsts, len(found.features)))
                ends = np.concatenate([[0], np.cumsum(found.counts)])
                word_ends = np.append(found.firsts, len(found.features))[ends]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, len(part)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lengths, pa.int32())),
                    pa.array([found.features[a:b].tobytes() for a, b in zip(word_ends, word_ends[1:])], pa.binary()),
                ], names=["y", "lengths", "features"])

    rows = (docs.select(key, text).join(chosen, key).select(F.col(label).cast("int").alias("y"), text)
            .mapInArrow(features, "y int, lengths array<int>, features binary").toArrow())
    y = rows.column("y").to_numpy()
    if len(set(y.tolist())) < 2:
        return Model(np.zeros(1 << BITS, np.float32), -np.inf)
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.int32).reshape(-1, len(STEMS) + 1)
    lengths = rows.column("lengths").combine_chunks()
    counts = np.diff(lengths.offsets.to_numpy())
    lengths = lengths.flatten().to_numpy()
    return _train(x, lengths, counts, y, totals, least_evidence, rounds)


def _evidence(toxic: np.ndarray, total: np.ndarray, share: float) -> np.ndarray:
    """Twice the log of how much likelier a word's documents are with a share of toxic ones of
    their own than with the overall ``share``; 0 where their share is the lower."""
    harmless = total - toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(toxic * np.log(toxic / (total * share))) \
            + np.nan_to_num(harmless * np.log(harmless / (total * (1 - share))))
    return np.where(toxic > share * total, 2 * gain, 0)


def _train(x: np.ndarray, lengths: np.ndarray, counts: np.ndarray, y: np.ndarray, totals: dict[int, int],
           least_evidence: float, rounds: int) -> Model:
    """Adaptive gradient steps on the noisy-or likelihood of the documents' labels."""
    doc_of = np.repeat(np.arange(len(y)), counts)
    sentence_of = np.repeat(np.arange(len(lengths)), lengths)
    pairs = np.unique(x.astype(np.int64) * len(y) + doc_of[sentence_of][:, None])
    toxic = np.bincount(pairs // len(y), y[pairs % len(y)] == 1, minlength=1 << BITS)
    frequent = _evidence(toxic, np.bincount(pairs // len(y), minlength=1 << BITS), (y == 1).mean()) >= least_evidence
    index = np.cumsum(frequent) * frequent  # 0: a word without weight
    x = index[x]
    used = x > 0
    flat, of = x[used], np.repeat(sentence_of, used.sum(axis=1))
    weight = np.where(y == 1, totals[1] / max(1, (y == 1).sum()), totals[0] / max(1, (y == 0).sum()))
    weight = weight / weight.sum()
    w, bias = np.zeros(int(frequent.sum()) + 1), -8.0
    seen, seen_bias = np.full(len(w), 1e-8), 1e-8
    for _ in range(rounds):
        z = bias + np.bincount(of, w[flat], minlength=len(lengths))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        harmless = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(y)))
        pull = weight * np.where(y == 1, harmless / np.maximum(1 - harmless, 1e-9), -1.0)
        slope = pull[doc_of] * p
        step = np.bincount(flat, slope[of], minlength=len(w)) - 1e-5 * w
        step[0] = 0
        seen += step ** 2
        seen_bias += slope.sum() ** 2
        w += 0.5 * step / np.sqrt(seen + 1e-7)
        bias += 0.2 * slope.sum() / np.sqrt(seen_bias)
    out = np.zeros(1 << BITS, np.float32)
    out[frequent] = w[1:]
    return Model(out, float(bias))


def toxicity(docs: DataFrame, model: Model, text: str = "text", limit: float = 0.3,
             keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``n_toxic`` (sentences that reach ``limit`` alone) and
    ``worst_sentence`` (the one of the highest score, where the document reaches ``limit``).

    A text without words scores 0 and has no worst sentence; a null text is empty.  Of
    equally bad sentences the first is named."""
    def compute(part: Slice) -> dict[str, np.ndarray]:
        found = sentences(part)
        with np.errstate(over="ignore"):
            p = 1 / (1 + np.exp(-model.logits(found)))
        ends = np.concatenate([[0], np.cumsum(found.counts)])
        score = -np.expm1(per_text_sum(np.log1p(-np.minimum(p, 1 - 1e-15)), ends))
        score = np.clip(score, 0.0, 1.0) + 0.0  # no negative zero
        worst = np.full(len(part), None, object)
        for row in np.flatnonzero(score >= limit):
            at = ends[row] + int(np.argmax(p[ends[row]:ends[row + 1]]))
            worst[row] = part.data[found.starts[at]:found.ends[at]].tobytes().decode().strip()
        return {"score": score, "n_toxic": per_text_sum(p >= limit, ends), "worst_sentence": worst}

    return with_text_columns(docs, "score double, n_toxic long, worst_sentence string", compute, text, keep)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document.  A quarter of the documents, told by a checksum of their
    id, is held out: their labels are never learned from."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs, read_table(spark, base_dir, "labels").filter(~held_out))
    return toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "n_toxic", "worst_sentence")
