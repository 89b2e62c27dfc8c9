"""A probabilistic suffix tree over words: how likely texts are, given the corpus.

The next word's distribution depends on the longest run of preceding words that the tree
holds.  A run gets a state if it occurs more than once and its distribution diverges from that
of the run without its first word.  What a state has not often seen is left to the next
shorter one, down to plain word frequencies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.dealt import SCHEMA, Filter, deal, filter_of, may_hold, per_part, take
from zonal.llm.tables import per_text_sum
from zonal.llm.words import Hasher, Slice, mix, slices, unmix, within, words
from zonal.session import shuffles_released, stored, stored_for_now
from zonal.sources.tables import read_table

END = np.uint64(0x5851F42D4C957F2D)  # closes every text
ADDED = 0.1
DISCOUNT = 0.5
#: States are runs of up to so many words ...
DEPTH = 3
#: ... that occur so often at least, however large the corpus is.
LEAST = 2
#: Words and runs that make up this share of all tokens are looked up in the tasks, rarer ones
#: by a join.  There are at most 2**20 of each length.
COMMON_SHARE = 2.0 ** -20
#: Texts are scored by runs of these sizes at a time, which halves the disk that it takes.
PASSES = ((1, 2), (3, 4))
#: Rows are dealt to one task for each so many tokens of the corpus.
PART_TOKENS = 1 << 20
#: Rows that a task gathers before it deals them out.
GATHERED = 1 << 22
#: Largest size of the filters that keep most runs without a part in the tree out of the shuffles.
FILTER_BITS = 27

# Tables that are dealt together.  STEPS + n has the steps of runs of n words.
KNOWN, RUNS, COMMON, WORDS, ASKED, TEXTS, SUMS, STEPS = range(8)


def tokens(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and its end, and how many tokens each has."""
    found = words(part)
    out = np.full(len(found.starts) + len(part), END)
    out[np.arange(len(found.starts)) + found.rows] = Hasher(part)(found.starts, found.ends)
    return out, found.counts + 1


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, where one of each is, and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    return keys[first], order[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (hash) and ``c``, its count in all texts, ends included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(part)[0] for part in slices(batch.column(0))]
            if found:
                found = np.concatenate(found)
                word, _, n = summed(found, np.ones(len(found), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "c"])

    return docs.select(text).mapInArrow(run, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hashes of runs, from those of the runs without their last and without their first word."""
    return mix(mix(context) + suffix)


def gathered(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Columns that come in pieces, put together to about ``GATHERED`` rows."""
    waiting, held = [], 0
    for columns in found:
        waiting.append(columns)
        held += len(columns[0])
        if held >= GATHERED:
            yield [np.concatenate(c) for c in zip(*waiting)]
            waiting, held = [], 0
    if held:
        yield [np.concatenate(c) for c in zip(*waiting)]


def dealt_words(counts: DataFrame, kind: int, parts: int, value: Column) -> DataFrame:
    """``counts`` dealt by word, with ``c`` and ``value``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in gathered(tuple(c.to_numpy() for c in batch.columns) for batch in batches):
            yield deal(kind, parts, *columns)

    return counts.select("word", F.col("c").cast("double"), value.cast("double").alias("value")).mapInArrow(run, SCHEMA)


def repeated_runs(docs: DataFrame, size: int, shorter: Filter, parts: int, text: str = "text") -> DataFrame:
    """Runs of ``size`` tokens that occur ``LEAST`` times, dealt by their suffix (without the
    first token), with their context (without the last) and count.  Both parts occur as often
    as the run at least, so only runs whose parts pass ``shorter``, the filter of those, are counted."""
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        marks = shorter.marks()
        for batch in batches:
            for part in slices(batch.column(0)):
                runs, lengths = tokens(part)
                for _ in range(size - 2):
                    runs = joined(runs[:-1], runs[1:])
                may = may_hold(marks, runs)
                at = np.flatnonzero(within(lengths, size) & may[:-1] & may[1:])
                yield joined(runs[at], runs[at + 1]), runs[at]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, context in gathered(candidates(batches)):
            run, first, n = summed(run, np.ones(len(run)))
            yield deal(RUNS, parts, run, context[first], n)

    def choose(found: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        run, context, n = found[RUNS]
        run, first, n = summed(run, n.view(np.float64))
        kept = n >= LEAST
        context = context[first[kept]]
        yield deal(RUNS, parts, unmix(run[kept]) - mix(context), context, n[kept])

    return per_part(docs.select(text).mapInArrow(count, SCHEMA), parts, choose)


class Table:
    """Values by hash, looked up for many hashes at once."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], [v[order] for v in values]
        self.bits = np.zeros(1 << 21, bool)  # most hashes asked for are absent and end here
        self.bits[keys & np.uint64((1 << 21) - 1)] = True

    def find(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``asked`` are in the table, and where in ``keys``."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        may = np.flatnonzero(self.bits[asked & np.uint64((1 << 21) - 1)])
        at = np.minimum(np.searchsorted(self.keys, asked[may]), len(self.keys) - 1)
        same = self.keys[at] == asked[may]
        return may[same], at[same]


def table_of(columns: np.ndarray) -> Table:
    return Table(columns[0], *columns[1:].view(np.float64))


@dataclass
class SuffixTree:
    """The score of a text is that by word frequencies and a step (log10) for each run in it.

    ``words`` has the counts and ``runs`` the steps of what occurs ``common`` times at least.
    ``rare`` is the table of all other steps, dealt by run to ``parts`` tasks."""

    tokens: int
    vocabulary: int
    common: float
    words: Table
    runs: Table
    rare: DataFrame
    parts: int

    @property
    def log_total(self) -> float:
        return math.log10(self.tokens + ADDED * (self.vocabulary + 1))


def filter_bits(total: int) -> int:
    return min(FILTER_BITS, total.bit_length() + 4)


def grow(runs: DataFrame, shorter: DataFrame, size: int, parts: int, divergence: float, common: float) -> DataFrame:
    """Choose the contexts of one length, from the ``repeated_runs`` of ``size`` tokens and the
    ``KNOWN`` runs that are one token ``shorter``.  Gives the ``KNOWN`` runs of this size, with
    count and probability of their last word, and the steps of the contexts that stay.

    A context stays if the texts are likelier with it than with the next shorter one, by
    ``divergence`` (natural log) for each next word that it lists.  Its share scales what it
    leaves to the shorter one.  Every occurrence of a context has a next word, so its share
    counts once for each."""
    def look_below(found: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if RUNS in found:
            suffix, context, c = found[RUNS]
            known = table_of(found[KNOWN])
            at, place = known.find(suffix)
            yield deal(RUNS, parts, context[at], joined(context[at], suffix[at]), c[at], known.values[1][place])

    def choose(found: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if RUNS not in found:
            return
        columns = found[RUNS][:, np.argsort(found[RUNS][0])]
        run, (c, below) = columns[1], columns[2:].view(np.float64)
        context, first, sizes = np.unique(columns[0], return_index=True, return_counts=True)
        known = table_of(found[KNOWN])
        seen = known.values[0][known.find(context)[1]]
        own = (c - DISCOUNT) / np.repeat(seen, sizes)
        share = np.maximum(1 - np.add.reduceat(own, first), 1e-12) / np.maximum(1 - np.add.reduceat(below, first), 1e-12)
        gain = np.add.reduceat(c * np.log(own / below), first) + (seen - np.add.reduceat(c, first)) * np.log(share)
        stays = gain >= divergence * sizes
        kept = np.repeat(stays, sizes)
        if size <= DEPTH:
            yield deal(KNOWN, parts, run, c, np.where(kept, own, below))
        for n, keys, counts, steps in ((size, run[kept], c[kept], np.log10(own / below / np.repeat(share, sizes))[kept]),
                                       (size - 1, context[stays], seen[stays], np.log10(share[stays]))):
            often = counts >= common
            yield deal(COMMON, parts, keys[often], steps[often])
            yield deal(STEPS + n, parts, keys[~often], steps[~often])

    return per_part(per_part(runs.union(shorter), parts, look_below).union(shorter), parts, choose)


def fit(docs: DataFrame, counts: DataFrame, text: str = "text", divergence: float = 2.0,
        common_share: float = COMMON_SHARE) -> SuffixTree:
    """The suffix tree of ``docs``, whose ``word_counts`` are ``counts``.  It grows with the
    texts and stays in a table; what reaches the driver is bounded by ``common_share``."""
    with shuffles_released(docs.sparkSession):
        total, vocabulary = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
        common, parts = max(LEAST, total * common_share), 1 << (total // PART_TOKENS).bit_length()
        known = dealt_words(counts.filter(F.col("c") >= LEAST), KNOWN, parts,
                            (F.col("c") + ADDED) / (total + ADDED * (vocabulary + 1)))
        steps, held = [], ExitStack()
        for size in range(2, DEPTH + 2):
            shorter = filter_of(known, parts, filter_bits(total))
            made = ExitStack()
            with stored_for_now(repeated_runs(docs, size, shorter, parts, text), "runs") as runs:
                level = made.enter_context(stored_for_now(grow(runs, known, size, parts, divergence, common), "level"))
            held.close()  # the shorter runs are not needed any more
            held, known = made, level.filter(F.col("kind") == KNOWN)
            steps.append(stored(level.filter(F.col("kind") != KNOWN), "tree"))
        held.close()
        steps = reduce(DataFrame.union, steps)
        found = take(steps.filter(F.col("kind") == COMMON).toArrow().to_batches()).get(COMMON, np.zeros((2, 0), np.uint64))
        runs, _, step = summed(found[0], found[1].view(np.float64))
        words = counts.filter(F.col("c") >= common).toArrow()
    return SuffixTree(total, vocabulary, common,
                      Table(words.column("word").to_numpy().view(np.uint64), words.column("c").to_numpy()),
                      Table(runs, step), steps.filter(F.col("kind") > STEPS), parts)


def rare_scores(docs: DataFrame, tree: SuffixTree, counts: DataFrame, sizes: tuple[int, ...], text: str) -> DataFrame:
    """What rare runs of ``sizes`` tokens add to the scores of each distinct text: ``hash`` (of
    the text), ``base``, ``known`` and ``steps``."""
    parts = tree.parts
    rare = tree.rare.filter((F.col("kind") - STEPS).isin(*sizes))
    if 1 in sizes:
        rare = rare.union(dealt_words(counts.filter(F.col("c") < tree.common), WORDS, parts, F.log10((F.col("c") + ADDED) / ADDED)))
    seen = filter_of(rare, parts, filter_bits(tree.tokens))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], seen.marks()

        def runs_of_texts() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                ids, hashes = (batch.column(k).to_numpy().view(np.uint64) for k in range(2))
                texts.append((mix(ids), hashes))
                for part in slices(batch.column(2)):
                    runs, lengths = tokens(part)
                    owner = np.repeat(ids[part.first:part.first + len(part)], lengths)
                    for n in range(1, max(sizes) + 1):
                        if n in sizes:
                            at = np.flatnonzero(within(lengths, n) & may_hold(marks, runs))
                            yield runs[at], owner[at]
                        runs = joined(runs[:-1], runs[1:])

        for columns in gathered(runs_of_texts()):
            yield deal(ASKED, parts, *columns)
        if texts:
            yield deal(TEXTS, parts, *(np.concatenate(c) for c in zip(*texts)))

    def answer(found: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if TEXTS in found:
            yield deal(TEXTS, parts, *found[TEXTS])
        if ASKED in found:
            asked, owner = found[ASKED]
            words = table_of(found.get(WORDS, np.zeros((3, 0), np.uint64)))
            keys, values = np.concatenate([np.zeros((2, 0), np.uint64), *(c for kind, c in found.items() if kind > STEPS)], axis=1)
            keys, _, values = summed(keys, values.view(np.float64))
            (known, word), (at, place) = words.find(asked), Table(keys).find(asked)
            owner, _, base, n, step = summed(
                owner[np.concatenate([known, at])], np.concatenate([words.values[1][word], np.zeros(len(at))]),
                np.repeat([1.0, 0.0], [len(known), len(at)]), np.concatenate([np.zeros(len(known)), values[place]]))
            yield deal(SUMS, parts, mix(owner), base, n, step)

    def collect(found: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        texts = Table(*found[TEXTS])
        sums = found.get(SUMS, np.zeros((4, 0), np.uint64))
        at, place = texts.find(sums[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts.values[0].view(np.int64)),
             *(pa.array(np.bincount(place, v[at], len(texts.keys)).astype(np.float64)) for v in sums[1:].view(np.float64))],
            names=["hash", "base", "known", "steps"])

    asked = docs.select(F.monotonically_increasing_id().alias("id"), F.xxhash64(text).alias("hash"), text).mapInArrow(ask, SCHEMA)
    sums = per_part(per_part(asked.union(rare), parts, answer), parts, collect, "hash long, base double, known double, steps double")
    return sums.groupBy("hash").agg(*(F.first(n).alias(n) for n in ("base", "known", "steps")))


def score_texts(docs: DataFrame, tree: SuffixTree, counts: DataFrame, key: str = "doc_id", text: str = "text",
                keep: list[Column] | None = None) -> DataFrame:
    """``key``, the columns ``keep``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by word frequencies alone) and ``score`` (by the tree):
    log10 probabilities of the whole text.

    Null and empty texts are one token, the end.  Repeated rows score alike."""
    words, common, log_total = tree.words, tree.runs, tree.log_total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                runs, lengths = tokens(part)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                base = np.full(len(runs), math.log10(ADDED) - log_total)
                at, place = words.find(runs)
                base[at] = np.log10(words.values[0][place] + ADDED) - log_total
                known = np.zeros(len(runs), bool)
                known[at] = True
                score = base.copy()
                for n in range(1, DEPTH + 2):
                    whole = np.flatnonzero(within(lengths, n))
                    at, place = common.find(runs[whole])
                    score[whole[at]] += common.values[0][place]
                    runs = joined(runs[:-1], runs[1:])
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(k).slice(part.first, len(part)) for k in range(2)), pa.array(lengths.astype(np.int64)),
                    *(pa.array(per_text_sum(v, ends)) for v in (known, base, score)),
                ], names=["row", "hash", "n_tokens", "n_known", "base_score", "score"])

    with shuffles_released(docs.sparkSession):
        rare = reduce(DataFrame.union, [stored(rare_scores(docs, tree, counts, sizes, text), "scores") for sizes in PASSES])
    rare = rare.groupBy("hash").agg(*(F.sum(n).alias(n) for n in ("base", "known", "steps")))
    rows = docs.select(F.struct(F.col(key).alias("key"), *(keep or [])).alias("row"), F.xxhash64(text).alias("hash"), text)
    kind = rows.schema["row"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"row {kind}, hash long, n_tokens long, n_known long, base_score double, score double")
    return stored(scored, "scores").join(rare, "hash").select(
        F.col("row.key").alias(key), "row.*", "n_tokens", (F.col("n_known") + F.col("known").cast("long")).alias("n_known"),
        F.lit(tree.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + F.col("base")).alias("base_score"),
        (F.col("score") + F.col("base") + F.col("steps")).alias("score")).drop("key")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log10 probability.  A tenth of the documents, told by a checksum of
    their id, is held out: the model never learns from them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    known = docs.filter(~held_out)
    counts = stored(word_counts(known), "words")
    return score_texts(docs, fit(known, counts), counts, keep=[held_out.alias("held_out")])
