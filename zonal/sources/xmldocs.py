"""XML documents stored one per row: parsing with a declared schema, with malformed
documents sent to a quarantine.

Parsing uses Spark's built-in ``from_xml`` (attributes appear as ``_name`` fields,
repeated children are declared as arrays, entities are decoded).  The schema is
always declared, never inferred.  A document is well-formed when the parser reports
no corrupt record and its root element has the expected name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


PROLOGUE = r"(?s)^\s*((<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)\s*)*"


def root_is(xml: str, root: str):
    """True when the text's root element is ``root``: only a declaration, a document type,
    comments and blanks come before it, and only comments and blanks after its end."""
    inside = r"""(\s([^>"']|"[^"]*"|'[^']*')*)?"""
    after = r"\s*(<!--.*?-->\s*)*$"
    return (F.col(xml).rlike(f"{PROLOGUE}<{root}{inside}/>{after}")
            | F.col(xml).rlike(rf"{PROLOGUE}<{root}[\s>]") & F.col(xml).rlike(rf"(?s)</{root}\s*>{after}"))


def number(text, kind: str):
    """The text of a number field as ``kind``; blanks around it do not matter, and what is no number
    is NULL."""
    return F.trim(text).try_cast(kind)


def parse_documents(docs: DataFrame, xml: str, root: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into (parsed, quarantine).

    ``parsed`` keeps every other column of ``docs`` plus ``doc`` (the struct parsed
    with ``schema``); ``quarantine`` keeps the rejected rows with a ``reason``.  The parser stops at
    the end of the first element, so documents are parsed within another one, in which
    exactly one root must stand.  A value that does not fit its type in ``schema`` rejects the
    document: declare fields as STRING and read them with :func:`number` to keep it.
    """
    full_schema = f"{root} ARRAY<STRUCT<{schema}>>, {CORRUPT} STRING"
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreSurroundingSpaces": "false"}
    body = F.concat(F.lit("<all>"), F.regexp_replace(xml, PROLOGUE, ""), F.lit("</all>"))
    parsed = docs.withColumn("all", F.from_xml(body, full_schema, opts))
    reason = (
        F.when(F.col(xml).isNull(), F.lit("missing document"))
        .when(~root_is(xml, root), F.lit(f"root element is not {root}"))
        .when(F.col("all").isNull() | F.col(f"all.{CORRUPT}").isNotNull() | F.col(f"all.{root}").isNull(), F.lit("malformed XML"))
        .when(F.size(f"all.{root}") != 1, F.lit("more than one root element"))
    )
    checked = parsed.withColumn("reason", reason)
    good = checked.filter(F.col("reason").isNull()).select(*docs.columns, F.col(f"all.{root}")[0].alias("doc"))
    bad = checked.filter(F.col("reason").isNotNull()).select(*docs.columns, "reason")
    return good, bad
