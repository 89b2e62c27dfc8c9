"""Licences that texts name, by notice phrases and by identifier tags with expressions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.llm.words import PUNCTUATION, slices
from zonal.sources.tables import read_table

#: Names that count as places of their own: phrase and label.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further phrases of licence names and notices, and how surely each means the label.
NOTICES = {
    "permission is hereby granted free of charge": ("mit", 0.9),
    "lesser general public license": ("lgpl", 0.9),
    "affero general public license": ("agpl", 0.9),
    "mozilla public license": ("mpl", 0.9),
    "eclipse public license": ("epl", 0.9),
    "bsd license": ("bsd", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "cc by": ("cc-by", 0.7),
    "cc by sa": ("cc-by-sa", 0.8),
    "cc by nc": ("cc-by-nc", 0.8),
    "creative commons": ("cc", 0.7),
    "all rights reserved": ("reserved", 0.6),
    "public domain": ("public-domain", 0.5),
}
#: Tags that a licence expression follows, up to the end of the line.
TAGS = ("spdx-license-identifier:", "license-expression:")
#: Values of a tag that say that no licence is named.
NO_LICENCE = {"none", "noassertion"}
#: Families of licences that ask for little more than keeping the notice.
PERMISSIVE = frozenset({"mit", "apache", "bsd", "isc", "zlib", "bsl", "cc0", "unlicense"})
BASE_SURE = 0.8
TAG_SURE = 0.99

_LINE = re.compile(rb"[^\r\n]*")
_PARTS = re.compile(r"\(|\)|[A-Za-z0-9.+:-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}


def postfix(expression: str) -> list[str]:
    """An and/or/with expression in postfix order (shunting yard); ``with`` binds closest and
    ``or`` loosest.  ValueError where it is malformed."""
    out, waiting, operand = [], [], True
    rest = _PARTS.sub("", expression)
    if rest.strip():
        raise ValueError(f"stray text in {expression!r}")
    for part in _PARTS.findall(expression):
        word = part.lower()
        if part == "(":
            if not operand:
                raise ValueError("an operator is missing before (")
            waiting.append(part)
        elif part == ")":
            if operand:
                raise ValueError("an operand is missing before )")
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                raise ValueError("( is missing")
            waiting.pop()
        elif word in _BINDING:
            if operand:
                raise ValueError(f"an operand is missing before {part}")
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand = True
        else:
            if not operand:
                raise ValueError(f"an operator is missing before {part}")
            out.append(word)
            operand = False
    if operand or "(" in waiting:
        raise ValueError("the expression ends early")
    return out + waiting[::-1]


def licences(parts: list[str]) -> list[str]:
    """The licences in an expression in postfix order; an exception is none."""
    return [part for part, after in zip(parts, [*parts[1:], ""]) if part not in _BINDING and after != "with"]


def satisfied(parts: list[str], accepted: Callable[[str], bool]) -> bool:
    """Whether someone who accepts only some licences can meet an expression in postfix order: both
    sides of ``and``, one side of ``or``.  An exception leaves its licence's answer as it is.
    ValueError where ``with`` joins more than one licence and one exception."""
    stack: list[str | bool] = []
    for part in parts:
        if part not in _BINDING:
            stack.append(part)
            continue
        right, left = stack.pop(), stack.pop()
        if part == "with":
            if isinstance(left, bool) or isinstance(right, bool):
                raise ValueError("with joins one licence and one exception")
            stack.append(accepted(left))
            continue
        left, right = (accepted(x) if isinstance(x, str) else x for x in (left, right))
        stack.append(left or right if part == "or" else left and right)
    last = stack.pop()
    return accepted(last) if isinstance(last, str) else last


def family(licence: str) -> str:
    """``gpl-2.0-only`` as ``gpl``; names without a version stay."""
    return re.split(r"[+]|-\d", licence)[0]


def _automaton(words: Iterable[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in words:
        found.add_word(word, word)
    found.make_automaton()
    return found


class Scanner:
    """Finds phrases and tags in one text after the other, in time that grows with its length."""

    def __init__(self):
        self.phrases = _automaton(f" {p} " for p in {**BASE, **NOTICES})
        self.tags = _automaton(TAGS)
        self.spaced = bytes(0x20 if PUNCTUATION[b] else b + 32 if 0x41 <= b < 0x5B else b for b in range(256))

    def expressions(self, text: bytes) -> Iterator[tuple[str, list[str]]]:
        """The well-formed expressions behind the tags, as written and in postfix order."""
        lower = text.lower()
        if b"license" not in lower:
            return
        for end, _ in self.tags.iter(lower.decode("latin-1")):
            written = _LINE.match(lower, end + 1)[0].decode(errors="replace").strip(" \t*/#->").lower()
            try:
                parts = postfix(written)
                satisfied(parts, bool)
            except ValueError:
                continue  # a tag that names no licence
            if not NO_LICENCE.intersection(parts):
                yield written, parts

    def __call__(self, text: bytes) -> dict:
        split = text.translate(self.spaced).split()
        plain = b" " + b" ".join(split) + b" "
        places, sure, offered, permissive = [], {}, [], None
        base: set[str] = set()
        counted = words = 0  # words up to the end of the last place
        for end, found in self.phrases.iter(plain.decode("latin-1")):
            phrase = found.strip()
            if phrase in BASE:
                words += plain.count(b" ", counted, end)
                counted = end
                places.append(words - len(phrase.split()))
                base.add(BASE[phrase])
            label, weight = (BASE[phrase], BASE_SURE) if phrase in BASE else NOTICES[phrase]
            sure[label] = max(weight, sure.get(label, 0))
        for written, parts in self.expressions(text):
            offered.append(written)
            sure |= {family(x): TAG_SURE for x in licences(parts)}
            permissive = permissive is not False and satisfied(parts, lambda x: family(x) in PERMISSIVE)
        doubt = 1.0
        for weight in sure.values():
            doubt *= 1 - weight
        return {"n_words": len(split), "n_base": len(places), "first_word": min(places, default=None),
                "last_word": max(places, default=None), "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(base | sure.keys())), "score": 1 - doubt, "expressions": offered,
                "permissive": permissive}


def license_mentions(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: ``n_words``, places of the ``BASE`` names (``n_base``, the first and
    last one's word number), ``base_labels`` and all ``labels`` (sorted, comma-joined),
    ``score`` (how surely it names any licence), ``expressions`` (what the identifier tags say)
    and ``permissive`` (whether all of them can be met with permissive licences alone; null
    without a tag).

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case (A-Z).  A
    null text is empty: no words, places or labels, score 0.  Malformed tags are passed
    over; other columns are ignored."""
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType)] + T.StructType.fromDDL(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, expressions array<string>, permissive boolean").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner()
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string()), pa.bool_()]
        for batch in batches:
            for part in slices(batch.column(1)):
                found = [scan(part.text(i)) for i in range(len(part))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part))]
                    + [pa.array([f[n] for f in found], k) for n, k in zip(schema.names[1:], kinds)], names=schema.names)

    return docs.select(F.col(key).alias("key"), text).mapInArrow(run, schema).withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names."""
    return license_mentions(read_table(spark, base_dir, "documents"))
