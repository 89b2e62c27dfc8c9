"""Ranked lexical search of a corpus for a table of queries, scoring equal documents once.

Only words that some query uses can add to a score.  A document is therefore reduced to a bag:
those words and how often it has each.  Documents whose bags and length classes are equal
score alike for every query, so they form a class that is scored once.  Its documents appear
in the ranking side by side, by ascending key.

Scores are those of BM25 in whole numbers, so they are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.llm.tables import bit_filter, passes
from zonal.llm.tokens import gather
from zonal.llm.words import PUNCTUATION, Hasher, slices, words
from zonal.session import materialize
from zonal.sources.tables import read_table

#: Share (in hundredths) of a document's length that its words' weight depends on, and how fast
#: repeats of a word lose weight (in tenths).
BY_LENGTH, SATURATION = 25, 12
ENTRY = np.dtype([("term", "<i8"), ("tf", "<u4")])
#: Queries are scored together as long as they have about so many words.
BLOCK_WORDS = 200_000
SCORES_AT_ONCE = 4_000_000


def _bags(df: DataFrame, seen: np.ndarray | None, key: str, text: str) -> DataFrame:
    """``key``, ``n`` (words of the text, repeats included) and ``bag``: its distinct words by
    hash with their counts; only words that pass the filter ``seen``, if given."""
    schema = T.StructType([T.StructField("key", df.schema[key].dataType)] + T.StructType.fromDDL("n long, bag binary").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part, PUNCTUATION)
                terms, rows = Hasher(part)(found.starts, found.ends), found.rows
                if seen is not None:
                    at = passes(seen, terms)
                    terms, rows = terms[at], rows[at]
                order = np.lexsort((terms, rows))
                terms, rows = terms[order], rows[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
                first = np.flatnonzero(new)
                bag = np.empty(len(first), ENTRY)
                bag["term"], bag["tf"] = terms[first].view(np.int64), np.diff(np.append(first, len(rows)))
                ends = np.searchsorted(rows[first], np.arange(len(part) + 1)) * ENTRY.itemsize
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, len(part)), pa.array(found.counts.astype(np.int64)),
                    pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(bag)]),
                ], names=schema.names)

    return df.select(F.col(key).alias("key"), text).mapInArrow(run, schema)


def _document_frequencies(bags: DataFrame) -> DataFrame:
    """``term`` and ``df``, the number of bags that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                terms, n = np.unique(part.data.view(ENTRY)["term"], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], names=["term", "df"])

    return bags.select("bag").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


def _query_words(queries: DataFrame, item: str, text: str) -> DataFrame:
    """``item``, ``term`` and ``times``: the words of each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                bag = part.data.view(ENTRY)
                counts = np.diff(part.offsets) // ENTRY.itemsize
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(part.first + np.arange(len(part)), counts))),
                    pa.array(bag["term"]), pa.array(bag["tf"].astype(np.int64))], names=["item", "term", "times"])

    bags = _bags(queries.select(item, text).distinct(), None, item, text).select("key", "bag")
    schema = T.StructType([T.StructField("item", queries.schema[item].dataType)] + T.StructType.fromDDL("term long, times long").fields)
    return bags.mapInArrow(run, schema).groupBy("item", "term").agg(F.sum("times").alias("times"))


def _classes(bags: DataFrame, k: int) -> DataFrame:
    """Documents with equal length class ``m`` and equal ``bag`` as a class, named by its smallest
    key: ``class``, ``key`` and, for its first document, ``m`` and ``bag``.

    Classes meet by hash and are told apart by the bags themselves.  No ranking of ``k`` shows
    more than ``k`` documents of a class, so only the ``k`` smallest keys are kept, and each
    task sorts them out before the shuffle: a third of all documents may be copies of one."""
    same = Window.partitionBy(F.xxhash64("m", "bag"), "m", "bag").orderBy("key")
    up_to = same.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (bags.filter(F.octet_length("bag") > 0)
            .select("*", F.row_number().over(same).alias("place"), F.first("key").over(up_to).alias("class"))
            .filter(F.col("place") <= k)
            .select("class", "key", *(F.when(F.col("place") == 1, F.col(c)).alias(c) for c in ("m", "bag"))))


def _best(items: np.ndarray, scores: np.ndarray, classes: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best of each item, equal scores by ascending class."""
    order = np.lexsort((classes, -scores, items))
    ranked = items[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < k]


def _scored(classes: DataFrame, weights: pa.Table, kind: T.DataType, k: int) -> DataFrame:
    """The ``k`` best classes of each task for each item (of type ``kind``) in ``weights`` (``item``,
    ``term``, ``weight``): ``item``, ``class``, ``score``."""
    coded = weights.column("item").combine_chunks().dictionary_encode()
    names, terms = coded.dictionary, weights.column("term").to_numpy()
    order = np.argsort(terms, kind="stable")
    item, weight = coded.indices.to_numpy()[order], weights.column("weight").to_numpy()[order]
    known, first, many = np.unique(terms[order], return_index=True, return_counts=True)
    n_items = len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [np.zeros(0, np.int64)] * 3  # item, score, class
        least = np.ones(n_items, np.int64)
        for batch in batches:
            own, m = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for part in slices(batch.column(2)):
                bag = part.data.view(ENTRY)
                rows = np.repeat(np.arange(len(part)), np.diff(part.offsets) // ENTRY.itemsize)
                place = np.minimum(np.searchsorted(known, bag["term"]), len(known) - 1)
                used = known[place] == bag["term"]
                rows, place, tf = rows[used], place[used], bag["tf"][used].astype(np.int64)
                impact = 1_000_000_000 * tf // (1000 * tf + SATURATION * m[part.first + rows])
                step = max(1, SCORES_AT_ONCE // n_items)
                for low in range(0, len(part), step):
                    a, b = np.searchsorted(rows, (low, low + step))
                    scores = np.zeros((min(step, len(part) - low), n_items), np.int64)
                    counts = many[place[a:b]]
                    np.add.at(scores.ravel(), np.repeat((rows[a:b] - low) * n_items, counts) + gather(item, first[place[a:b]], counts),
                              np.repeat(impact[a:b], counts) * gather(weight, first[place[a:b]], counts))
                    row, column = np.nonzero(scores >= least)
                    found = [column, scores[row, column], own[part.first + low + row]]
                    top = [np.concatenate(c) for c in zip(top, found)]
                    kept = _best(*top, k)
                    top = [c[kept] for c in top]
                    full = np.bincount(top[0], minlength=n_items) == k
                    lowest = np.full(n_items, np.iinfo(np.int64).max)
                    np.minimum.at(lowest, top[0], top[1])
                    least = np.where(full, lowest, 1)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(top[0])), pa.array(top[2]), pa.array(top[1])], names=["item", "class", "score"])

    return classes.mapInArrow(run, T.StructType([T.StructField("item", kind), *T.StructType.fromDDL("class long, score long")]))


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", item: str = "item_id",
                  text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each query, above 0: ``item``, ``rank`` (from 1),
    ``key`` and ``score``; equal scores by ascending ``key``.

    Words are runs of letters, digits and non-ASCII characters, compared in lower case (A-Z).  A
    word's weight falls with the number of documents that hold it, see :func:`word_weights`.
    Documents and queries without words match nothing.  Equal query rows count once, different
    texts under one ``item`` add up; equal documents rank side by side.  ``key`` is an integer,
    ``item`` an integer or a string; other columns are ignored.

    Queries are scored in blocks of bounded size, each against all classes of documents, and
    every task hands on only its ``k`` best classes for each query."""
    asked = materialize(_query_words(queries, item, text))
    seen = bit_filter(asked.select(F.col("term").alias("h")).distinct())
    bags = materialize(_bags(docs, seen, key, text))
    n_docs, n_words = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    length = F.expr(f"{100 - BY_LENGTH} + ({BY_LENGTH} * n * {n_docs}L) div {max(n_words, 1)}L")
    classes = materialize(_classes(bags.select("key", length.alias("m"), "bag"), k))
    scored = classes.filter("bag IS NOT NULL").select("class", "m", "bag")

    weights = materialize(word_weights(asked, _document_frequencies(bags), n_docs))
    blocks = -(-weights.count() // BLOCK_WORDS)
    schema = T.StructType([T.StructField(item, queries.schema[item].dataType), T.StructField("rank", T.IntegerType()),
                           T.StructField(key, docs.schema[key].dataType), T.StructField("score", T.LongType())])
    found = None
    for block in range(blocks):
        own = weights.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            best = _scored(scored, own, queries.schema[item].dataType, k)
            found = best if found is None else found.union(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], schema)
    by_class = Window.partitionBy("item").orderBy(F.desc("score"), "class")
    top = found.withColumn("place", F.row_number().over(by_class)).filter(F.col("place") <= k).drop("place")
    by_key = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    ranked = top.join(classes.select("class", "key"), "class").withColumn("rank", F.row_number().over(by_key))
    return ranked.filter(F.col("rank") <= k).select(
        *(F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(("item", "rank", "key", "score"), schema)))


def word_weights(asked: DataFrame, frequencies: DataFrame, n_docs: int) -> DataFrame:
    """``item``, ``term``, ``weight``: floor(1000 ln((2 N + 2) / (2 df + 1))) for a word that ``df`` of
    ``N`` documents hold, times its occurrences in the query.  Words without weight are left out."""
    one = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    return (asked.join(frequencies, "term").select("item", "term", (F.col("times") * one).cast("long").alias("weight"))
            .filter("weight > 0"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    return ranked_search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
