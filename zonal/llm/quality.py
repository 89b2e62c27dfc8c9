"""Quality rules whose cutoffs come with a bound on how many good documents they reject."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.tables import per_text_sum, with_text_columns
from zonal.llm.words import SAME, SPACE, Hasher, Slice, grams, mix, within, words
from zonal.session import materialize
from zonal.sources.tables import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[0x41:0x5B] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[0x0A] = True
EXCLAIMS = np.zeros(256, bool)
EXCLAIMS[ord("!")] = True

STATS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "n_capitals long, n_exclaims long, n_lines long")

#: Signals of a bad text as shares (part, whole); higher is worse.
SIGNALS = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "exclaims": ("n_exclaims", "n_words"),
    "repeats": ("n_repeat_words", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
}
BINS = 1000


def _apart(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def text_stats(part: Slice) -> dict[str, np.ndarray]:
    """The counts of ``STATS`` for each text of a slice."""
    data, offsets = part.data, part.offsets
    found, hasher = words(part), Hasher(part, SAME)
    letters = ((data & 0xC0) != 0x80) & ~SPACE[data]

    lines = words(part, NEWLINE)
    filled = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    line_rows = lines.rows[filled]
    keys = _apart(hasher(lines.starts[filled], lines.ends[filled]), line_rows)
    order = np.argsort(keys, kind="stable")
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]

    triples = np.flatnonzero(within(found.counts, 3))
    keys = _apart(grams(hasher(found.starts, found.ends), 3)[triples], found.rows[triples])
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    twice = triples[order[same[1:] | same[:-1]]] if len(keys) else triples
    covered = np.zeros(len(found.starts), bool)
    for k in range(3):
        covered[twice + k] = True

    return {
        "n_words": found.counts.astype(np.int64),
        "word_chars": per_text_sum(letters, offsets),
        "n_symbols": per_text_sum(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_rows[again], minlength=len(part)),
        "n_repeat_words": per_text_sum(covered, found.firsts),
        "n_capitals": per_text_sum(CAPITALS[data], offsets),
        "n_exclaims": per_text_sum(EXCLAIMS[data], offsets),
        "n_lines": np.bincount(line_rows, minlength=len(part)),
    }


def with_stats(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the counts of ``STATS``; all 0 for a null or empty text."""
    return with_text_columns(docs, STATS, text_stats, text, keep)


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def allowed_errors(trials: int, rate: float, risk: float) -> int:
    """The most errors in ``trials`` that still prove an error rate of at most ``rate``.

    Exact: the Clopper-Pearson upper bound for that many errors is at most ``rate``, as a
    higher rate would show so few with a chance below ``risk``.  -1 if not even 0 errors
    prove it."""
    tail, k = 0.0, -1
    while k < trials:
        tail += math.exp(math.lgamma(trials + 1) - math.lgamma(k + 2) - math.lgamma(trials - k)
                         + (k + 1) * math.log(rate) + (trials - k - 1) * math.log1p(-rate))
        if tail > risk:
            return k
        k += 1
    return trials


def choose_cutoffs(counts: dict[Hashable, dict[int, int]], max_rejected: float, risk: float) -> dict[Hashable, int]:
    """For each group the lowest cutoff that is proven safe on good documents.

    ``counts``: good documents by badness.  Cutoffs are tested from the laxest down and the
    first that fails ends the search, so the search itself needs no correction; over groups
    the risk is split evenly (Bonferroni).  A group with too few good documents to prove
    anything gets no cutoff."""
    out = {}
    for key, bins in counts.items():
        above, most = 0, allowed_errors(sum(bins.values()), max_rejected, risk / len(counts))
        if most < 0:
            continue
        cutoff = max(bins) + 1
        for b in sorted(bins, reverse=True):
            above += bins[b]
            if above > most:
                break
            cutoff = b
        out[key] = cutoff
    return out


def _bin(signal: str) -> Column:
    part, whole = SIGNALS[signal]
    return F.floor(F.coalesce(F.try_divide(part, whole), F.lit(0)) * BINS)


@dataclass
class Rules:
    """``scales``: for each signal the first thousandth that no good sample document reached.
    ``cutoffs``: the badness from which a stratum's documents fail.  ``common``: the same for
    all other strata, None if there is none."""

    scales: dict[str, int]
    cutoffs: dict[str, int]
    common: int | None

    def badness(self) -> Column:
        """The signal that exceeds its scale most, in tenths of the scale."""
        return F.greatest(*[F.floor(_bin(s) * 10 / scale) for s, scale in self.scales.items()])


def learn_rules(stats: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
                good: str = "quality", max_rejected: float = 0.02, risk: float = 0.05) -> Rules:
    """Rules from all labelled documents: ``labels`` has ``key`` and ``good`` (1: good).

    A tenth of the good documents, told by a checksum of their key, sets the signals' scales;
    the others test the cutoffs, so a cutoff is never tested on what shaped its score.  With a
    chance of 1 - ``risk`` no stratum with a cutoff of its own loses more than ``max_rejected``
    of its good documents.  Strata with too few good documents to prove that (about 230 for four
    strata) share a cutoff that is proven for the good documents of all strata together.

    The driver gets one count for each stratum and badness at most; strata are meant to be
    few (languages, say)."""
    known = labels.filter(F.col(good) == 1).select(key).distinct()
    rows = materialize(stats.filter(~base_failed()).join(known, key)
                       .withColumn("_sample", F.crc32(F.col(key).cast("string")) % 10 == 0))
    top = rows.filter("_sample").agg(*[F.max(_bin(s)).alias(s) for s in SIGNALS]).first()
    rules = Rules({s: (top[s] or 0) + 1 for s in SIGNALS}, {}, None)
    counts: dict = defaultdict(lambda: defaultdict(int))
    for r in (rows.filter("NOT _sample")
              .groupBy(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), rules.badness().alias("bin"))
              .count().collect()):
        counts[r.stratum][r.bin] += r["count"]
        counts[None][r.bin] += r["count"]  # all strata together
    rules.cutoffs = choose_cutoffs(counts, max_rejected, risk)
    rules.common = rules.cutoffs.pop(None, None)
    return rules


def verdict(rules: Rules, stratum: str = "lang") -> Column:
    """True where a document passes the base rules and the cutoff of its stratum."""
    where, cutoff = F.coalesce(F.col(stratum).cast("string"), F.lit("")), F.lit(rules.common).cast("long")
    for name, own in sorted(rules.cutoffs.items()):
        cutoff = F.when(where == name, own).otherwise(cutoff)
    return ~base_failed() & F.coalesce(rules.badness() < cutoff, F.lit(True))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
              good: str = "quality", text: str = "text") -> DataFrame:
    """The documents that pass, with their own columns.  Null and empty texts fail (no
    words).  Repeated rows pass or fail alike; without labels only the base rules hold."""
    own = {c: f"_{i}" for i, c in enumerate(docs.columns)}  # clear of the counts' names
    mine = docs.withColumnsRenamed(own)
    known = labels.select(F.col(key).alias(own[key]), good)
    stats = with_stats(mine, own[text], [own[key], own[stratum]])  # joined with labels as counts, not as texts
    rules = learn_rules(stats, known, own[stratum], own[key], good)
    return with_stats(mine, own[text]).filter(verdict(rules, own[stratum])).select(
        *[F.col(new).alias(c) for c, new in own.items()])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs learned per language."""
    docs = read_table(spark, base_dir, "documents")
    stats = materialize(with_stats(docs, keep=["doc_id", "lang"]))
    rules = learn_rules(stats, read_table(spark, base_dir, "labels"))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        base_failed().alias("base_failed"), verdict(rules).alias("kept"))
