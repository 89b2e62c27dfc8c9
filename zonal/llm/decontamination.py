"""Benchmark passages in training documents, found by spaced seeds.

Two texts overlap where ``WINDOW`` consecutive words of one match as many of the other with
at most two words replaced.  The window is cut into four blocks and each seed looks at two of
them and ignores the rest.  Two replaced words spoil two blocks at most, so the seed on the
other two still matches: no overlap is missed.  A shorter benchmark item is one window, cut
into two blocks more than words may be replaced in it.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.llm.tables import bit_filter, passes, with_text_columns
from zonal.llm.words import PUNCTUATION, Hasher, grams, mix, slices, within, words
from zonal.session import materialize
from zonal.sources.tables import read_table

WINDOW = 13
#: Fewer equal words than these are no sign of a common origin.
SHORTEST = 5


def substitutions(size: int) -> int:
    """How many words of a window of ``size`` may be replaced: two of a full one, one of a
    shorter one if ``SHORTEST`` words stay equal."""
    return 2 if size >= WINDOW else int(size > SHORTEST)


def seed_hashes(hashes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """A row for each seed: its hash for the ``size`` words from each position."""
    n, parts = max(0, len(hashes) - size + 1), substitutions(size) + 2
    cuts = [size * k // parts for k in range(parts + 1)]
    blocks = [grams(hashes, end - start)[start:start + n] for start, end in zip(cuts, cuts[1:])]
    return np.stack([mix(blocks[a] * np.uint64(3) + mix(blocks[b] + np.uint64(k + 8 * (WINDOW - size))))
                     for k, (a, b) in enumerate(combinations(range(parts), 2))])


def _windows(table: DataFrame, key: str, text: str, sizes: list[int] | None, seen: np.ndarray | None) -> DataFrame:
    """Seed hashes ``h`` of the texts' windows with ``at`` (first word), ``size`` and the
    hashes of the window's ``words``.

    ``sizes``: windows of every such size (training side); None: for each text the whole
    window, or a text shorter than that as one window (benchmark side).  ``seen``: a filter
    that the hashes have to pass."""
    schema = T.StructType([T.StructField("key", table.schema[key].dataType)]
                          + T.StructType.fromDDL("h long, at int, size int, words array<long>").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part, PUNCTUATION)
                hashes, rows, firsts = Hasher(part)(found.starts, found.ends), found.rows, found.firsts
                for size in sizes or range(SHORTEST, WINDOW + 1):
                    here = within(found.counts, size)
                    if sizes is None and size < WINDOW:
                        here &= found.counts[rows[:len(here)]] == size
                    if not here.any():
                        continue
                    seeds = seed_hashes(hashes, size)
                    for h in seeds:
                        at = np.flatnonzero(here) if seen is None else passes(seen, h)
                        at = at[here[at]]
                        if not len(at):
                            continue
                        inside = hashes[at[:, None] + np.arange(size)].view(np.int64)
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array(part.first + rows[at])),
                            pa.array(h[at].view(np.int64)),
                            pa.array((at - firsts[rows[at]]).astype(np.int32)),
                            pa.array(np.full(len(at), size, np.int32)),
                            pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()), inside.ravel()),
                        ], names=schema.names)

    return table.select(F.col(key).alias("key"), text).mapInArrow(run, schema)


def unsearchable_items(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``item`` and ``n_words`` of the items with too few words to be looked for."""
    counted = with_text_columns(benchmark, "n_words long", lambda part: {"n_words": words(part, PUNCTUATION).counts.astype(np.int64)},
                                text, [item])
    return counted.filter(F.col("n_words") < SHORTEST).distinct()


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id",
                       text: str = "text", filter_bits: int = 24) -> DataFrame:
    """Overlaps of ``docs`` with ``benchmark`` items, a row for each pair that has any:
    ``key``, ``item``, ``first_word`` and ``last_word`` (of the document, from 0, around all
    overlaps with the item), ``n_windows`` and ``n_substituted`` (in the best window).

    Words are runs of letters and digits, compared in lower case (A-Z).  Items of under 13
    words have to occur whole, with one word replaced at most and items of 5 words unchanged.
    Items of under 5 words cannot be told from chance and are not looked for; a warning gives
    their number and :func:`unsearchable_items` lists them.  Null and empty texts overlap with
    nothing, repeated rows count once, and other columns are ignored.

    Only windows that pass a filter of fixed size, made from the benchmark's seeds, leave the
    scan of the documents; they are then joined with the benchmark by seed and checked word
    by word.  A window that several items share is checked once and counts for each of them."""
    if left_out := unsearchable_items(benchmark, item, text).count():
        warnings.warn(f"{left_out} benchmark items have under {SHORTEST} words and are not looked for", stacklevel=2)
    items = materialize(_windows(benchmark, item, text, None, None).withColumnRenamed("words", "item_words"))
    tests = materialize(items.select("h", "size", "item_words").distinct())
    owners = items.select("item_words", F.col("key").alias("item")).distinct()
    sizes = sorted(r["size"] for r in tests.select("size").distinct().collect())
    if not sizes:
        sizes = [WINDOW]
    hits = _windows(docs, key, text, sizes, bit_filter(tests.select("h"), filter_bits)).withColumnRenamed("size", "n")
    same = F.aggregate(F.zip_with("words", "item_words", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    allowed = F.when(F.col("n") >= WINDOW, substitutions(WINDOW)).when(F.col("n") > SHORTEST, 1).otherwise(0)
    return (hits.join(tests, (hits["h"] == tests["h"]) & (hits["n"] == tests["size"]))
            .withColumn("replaced", F.col("n") - same).filter(F.col("replaced") <= allowed)
            .groupBy("key", "at", "n", "item_words").agg(F.min("replaced").alias("replaced")).join(owners, "item_words")
            .groupBy(F.col("key").alias(key), F.col("item").alias(item))
            .agg(F.min("at").alias("first_word"), F.max(F.col("at") + F.col("n") - 1).alias("last_word"),
                 F.count_distinct("at").alias("n_windows"), F.min("replaced").alias("n_substituted")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id",
                      text: str = "text") -> DataFrame:
    """The documents that overlap with no benchmark item."""
    found = benchmark_overlaps(docs, benchmark, key, item, text).select(key).distinct()
    return docs.join(found, key, "left_anti")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item and the place."""
    return benchmark_overlaps(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
