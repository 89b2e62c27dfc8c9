"""Documents linked by the Jaccard similarity of their word shingles: an exact join.

A document is the set of its distinct five-word shingles; two are linked where their sets
share at least three quarters of their union.  Equal sets are handled as one.  The others
meet in an inverted index that holds, of each set, only its rarest shingles: as many as any
linked set must share one of (prefix filter).

Lists of the index are searched by relations between sets.  In a long list, the set with
the fewest rarer shingles is the list's centre, and every other set is compared with the centre
first.  Sets of one group need no comparison with each other, however they came together.
Only the sets outside the centre's group look further, in the blocks of the list whose sizes
their position leaves within reach, and only among other groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.tables import bit_filter, bucket_counts, passes, with_text_columns
from zonal.llm.words import Hasher, Slice, grams, mix, slices, within, words
from zonal.operators.graph import connected_components
from zonal.session import materialize
from zonal.sources.tables import read_table

WORDS = 5
#: Linked where 4 * intersection >= 3 * union.
PART, WHOLE = 3, 4
SHORT_LIST = 8
#: A set's sketch: 1024 bits, each the parity of how many of its shingles fall there.
SKETCH = [f"bits{i}" for i in range(16)]


def shingles(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts of a slice, repeats included, and how many each has.  A
    text of fewer than five words has one shingle, all of its words; one without, none."""
    found = words(part)
    hashes = Hasher(part)(found.starts, found.ends)
    whole = within(found.counts, WORDS)
    out, rows = grams(hashes, WORDS)[whole], found.rows[:len(whole)][whole]
    counts = np.bincount(rows, minlength=len(part))
    few = np.flatnonzero((found.counts > 0) & (found.counts < WORDS))
    if len(few):
        firsts = found.firsts
        short = [mix(grams(hashes[firsts[r]:firsts[r + 1]], found.counts[r]) + np.uint64(found.counts[r])) for r in few]
        out = np.insert(out, np.searchsorted(rows, few), np.concatenate(short))
        counts[few] = 1
    return out, counts


def _sets(part: Slice, values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    return [np.unique(v) for v in np.split(values, np.cumsum(counts)[:-1])]


def _name(shingle_set: np.ndarray) -> np.uint64:
    """One number for a set; different sets share one with a chance of 2**-64."""
    return mix(shingle_set).sum(dtype=np.uint64)


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The sketches of some sets, a row of 64-bit numbers each."""
    width = 64 * len(SKETCH)
    odd = [np.bincount((s & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1 for s in sets]
    return np.packbits(np.array(odd, np.uint8).reshape(-1, width), axis=1).view(np.int64)


def document_sets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` (0 without words), the set's number ``name`` and its sketch."""
    def compute(part: Slice) -> dict[str, np.ndarray]:
        sets = _sets(part, *shingles(part))
        return {"n_shingles": np.array([len(s) for s in sets], np.int64),
                "name": np.array([_name(s) for s in sets], np.uint64).view(np.int64),
                **dict(zip(SKETCH, _sketches(sets).T))}

    fields = ", ".join(f"{c} long" for c in ["n_shingles", "name", *SKETCH])
    return with_text_columns(docs, fields, compute, text, [key])


def _index_rows(docs: DataFrame, text: str, frequency: np.ndarray) -> DataFrame:
    """Index entries ``(deal, token, name, n, pos)``: of each set the ``n - need + 1`` rarest
    shingles, where every linked set shares at least ``need`` of all.

    ``frequency`` (a count for each hash bucket) only sets the order, so it may be coarse.
    ``deal`` spreads the entries over tasks: by token, but one by one for tokens in
    frequent buckets, whose lists have no known bound."""
    mean = frequency.mean()
    often = mean + 6 * math.sqrt(mean) + 8 * SHORT_LIST
    level = np.minimum(8 * np.log2(frequency + 1.0), 255).astype(np.uint64) << np.uint64(56)
    hot = frequency > often
    last = np.uint64(len(frequency) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # equal sets within a task count once
        for batch in batches:
            for part in slices(batch.column(0)):
                values, counts = shingles(part)
                bucket = values & last
                rank = level[bucket] | (mix(values) >> np.uint64(8))
                hot_rank = set(np.unique(rank[hot[bucket]]).tolist())
                tokens, names, sizes, places = [], [], [], []
                for own, ranked in zip(_sets(part, values, counts), _sets(part, rank, counts)):
                    name = int(_name(own))
                    if not len(own) or name in done:
                        continue
                    done.add(name)
                    n = len(ranked)
                    head = ranked[:n - -(-PART * n // WHOLE) + 1]
                    tokens.append(head)
                    names.append(np.full(len(head), name, np.uint64))
                    sizes.append(np.full(len(head), n, np.int32))
                    places.append(np.arange(len(head), dtype=np.int32))
                if not tokens:
                    continue
                token, name = np.concatenate(tokens), np.concatenate(names)
                deal = token.copy()
                if hot_rank:
                    spread = np.isin(token, np.array(list(hot_rank), np.uint64))
                    deal[spread] = mix(token[spread] ^ name[spread])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in (deal, token, name)]
                    + [pa.array(np.concatenate(x)) for x in (sizes, places)], names=["deal", "token", "name", "n", "pos"])

    return docs.select(text).mapInArrow(run, "deal long, token long, name long, n int, pos int")


def _search_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From index entries sorted by list and size: the pairs of short lists that may be
    linked, as ``(a, b)``, and the entries of longer and of spread lists as they are, as
    ``(a, null, token, n, pos)``."""
    def found(deal, token, name, n, pos) -> pa.RecordBatch:
        new = np.ones(len(deal), bool)
        new[1:] = (deal[1:] != deal[:-1]) | (name[1:] != name[:-1])
        deal, token, name, n, pos = (x[new] for x in (deal, token, name, n, pos))
        starts = np.flatnonzero(np.concatenate([[True], deal[1:] != deal[:-1]]))
        length = np.repeat(np.diff(np.append(starts, len(deal))), np.diff(np.append(starts, len(deal))))
        long = (deal != token) | (length > SHORT_LIST)
        at = np.flatnonzero(~long & (length > 1))
        pairs = []
        for k in range(1, SHORT_LIST):
            at = at[at + k < len(deal)]
            at = at[deal[at + k] == deal[at]]
            at = at[WHOLE * n[at] >= PART * n[at + k]]  # sizes rise along a list
            reach = np.minimum(n[at] - pos[at], n[at + k] - pos[at + k])
            good = at[(PART + WHOLE) * reach >= PART * (n[at] + n[at + k])]
            pairs.append(np.sort(np.stack([name[good], name[good + k]], 1), axis=1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        blank = np.zeros(len(pairs), np.int64)
        isnull = np.concatenate([np.zeros(len(pairs), bool), np.ones(int(long.sum()), bool)])
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([pairs[:, 0], name[long]])),
            pa.array(np.concatenate([pairs[:, 1], name[long]]), mask=isnull),
            pa.array(np.concatenate([blank, token[long]])),
            pa.array(np.concatenate([blank, n[long]]).astype(np.int32)),
            pa.array(np.concatenate([blank, pos[long]]).astype(np.int32)),
        ], names=["a", "b", "token", "n", "pos"])

    rest: list[np.ndarray] | None = None
    for batch in batches:
        if not len(batch):
            continue
        got = [c.to_numpy() for c in batch.columns]
        if rest is not None:
            got = [np.concatenate(x) for x in zip(rest, got)]
        cut = int(np.searchsorted(got[0], got[0][-1]))  # the last list may go on
        rest = [x[cut:] for x in got]
        if cut:
            yield found(*(x[:cut] for x in got))
    if rest is not None:
        yield found(*rest)


def _alike(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """``pairs`` without those whose sketches rule a link out.

    Two sketches differ in no more bits than their sets in shingles, and linked sets differ
    in a seventh of their total size at most.  So no link is lost, and the whole sets of
    most chance candidates need not be moved."""
    def side(name: str) -> DataFrame:
        return members.select(F.col("name").alias(name), F.struct("n_shingles", *SKETCH).alias(f"of_{name}"))

    apart = sum((F.bit_count(F.col(f"of_a.{c}").bitwiseXOR(F.col(f"of_b.{c}"))) for c in SKETCH), F.lit(0))
    total = F.col("of_a.n_shingles") + F.col("of_b.n_shingles")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter((PART + WHOLE) * apart <= (WHOLE - PART) * total).select("a", "b"))


def _linked(pairs: DataFrame, docs: DataFrame, members: DataFrame, key: str, text: str) -> DataFrame:
    """The ``pairs`` ``(a, b)`` of set numbers that are linked, by their whole sets.

    One document stands for each set.  Only texts that pass a filter of fixed size are
    turned into sets again."""
    pairs = materialize(_alike(pairs, members))
    names = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    needed = members.join(names, "name", "left_semi").select(F.xxhash64("first").alias("h"))
    seen = bit_filter(needed, 23)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = passes(seen, batch.column(0).to_numpy().view(np.uint64))
            for part in slices(batch.column(1).take(pa.array(at))):
                sets = _sets(part, *shingles(part))
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.array([_name(s) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64))),
                ], names=["name", "items"])

    sets = docs.select(F.xxhash64(key).alias("h"), text).mapInArrow(run, "name long, items array<long>")
    both = (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .select("a", "b", F.size(F.array_intersect("left", "right")).alias("common"),
                    (F.size("left") + F.size("right")).alias("total")))
    return both.filter((PART + WHOLE) * F.col("common") >= PART * F.col("total")).select("a", "b").distinct()


def _block(n: Column) -> Column:
    """Blocks of sizes, each a tenth wider than the one before."""
    return F.floor(F.log(n) / math.log(1.1)).cast("int")


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``name``, ``group``) after joining those that ``links`` ``(a, b)`` connect, each
    named by the smallest of the joined ones."""
    ends = links.join(groups.toDF("a", "src"), "a").join(groups.toDF("b", "dst"), "b").filter("src != dst").select("src", "dst")
    edges = materialize(ends.union(ends.select("dst", "src")).distinct())
    joined = connected_components(edges.select(F.col("src").alias("node")).distinct(), edges)
    return groups.join(joined, groups["group"] == joined["node"], "left").select("name", F.coalesce("component", "group").alias("group"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_bits: int = 21) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every document: the smallest ``key``
    that links reach from it, itself included.

    Words are separated by ASCII white space and compared in lower case (A-Z).  Null and
    empty texts have no shingles and no links; equal rows are linked like any equal texts;
    an empty table gives no rows and other columns are ignored.  ``key`` is an integer, not
    null.  The join is exact up to collisions of 64-bit hashes, whatever the sizes of
    groups or lists."""
    sets = materialize(document_sets(docs, key, text))
    members = materialize(sets.filter("n_shingles > 0").groupBy("name").agg(
        F.min(key).alias("first"), *(F.max(c).alias(c) for c in ["n_shingles", *SKETCH])))
    sets = sets.drop(*SKETCH)

    frequency = bucket_counts(docs, lambda part: shingles(part)[0], bucket_bits, text)
    entries = _index_rows(docs, text, frequency)
    searched = materialize(entries.repartition("deal").sortWithinPartitions("deal", "n", "pos", "name")
                           .mapInArrow(_search_lists, "a long, b long, token long, n int, pos int"))
    lists = searched.filter("b IS NULL").select("token", F.col("a").alias("name"), "n", "pos")
    centres = lists.groupBy("token").agg(F.min(F.struct("pos", "name")).getField("name").alias("centre"))
    lists = materialize(lists.join(centres, "token"))
    spokes = lists.filter("name != centre").select(*_ordered("name", "centre"))
    first = materialize(searched.filter("b IS NOT NULL").select("a", "b").union(spokes).distinct())
    links = materialize(_linked(first, docs, members, key, text))

    # A group answers for its members: sets that are already in the centre's group look no
    # further, and the others only among sets of groups other than their own.
    groups = materialize(_merged(members.select("name", F.col("first").alias("group")), links))
    centre = groups.toDF("centre", "centre_group")
    judged = materialize(lists.join(groups, "name").join(centre, "centre").select(
        "token", "name", "n", "pos", "group", (F.col("group") == F.col("centre_group")).alias("near")))
    # A partner of size m must leave both sets enough shingles after the common one.
    most = F.least(F.floor(F.expr(f"n * {WHOLE} / {PART}")), F.floor(F.expr(f"({WHOLE} * n - {PART + WHOLE} * pos) / {PART}")))
    least = F.ceil(F.expr(f"n * {PART} / {WHOLE}"))
    seekers = (judged.filter("NOT near").withColumns({"least": least, "most": most}).filter("least <= most")
               .select("token", F.explode(F.sequence(_block(F.col("least")), _block(F.col("most")))).alias("block"),
                       F.col("name").alias("seeker"), F.col("n").alias("sn"), F.col("pos").alias("sp"), F.col("group").alias("sg")))
    reach = F.least(F.expr("sn - sp"), F.expr("n - pos"))
    more = (seekers.join(judged.withColumn("block", _block(F.col("n"))), ["token", "block"])
            .filter((F.col("sg") != F.col("group")) & ((PART + WHOLE) * reach >= PART * (F.col("n") + F.col("sn"))))
            .select(*_ordered("seeker", "name")).distinct().join(first, ["a", "b"], "left_anti"))
    groups = _merged(groups, materialize(_linked(materialize(more), docs, members, key, text)))
    named = groups.withColumnRenamed("group", "component")
    return sets.join(named, (sets["name"] == named["name"]) & (sets["n_shingles"] > 0), "left").select(
        key, "n_shingles", F.coalesce("component", key).alias("component_id"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of linked documents the one with the smallest
    ``key`` stays."""
    groups = similar_groups(docs, key, text)
    return docs.join(groups.filter(F.col(key) != F.col("component_id")).select(key), key, "left_anti")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return similar_groups(read_table(spark, base_dir, "documents"))
