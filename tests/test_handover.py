"""Tables written to files for others come back as they were."""

import uuid
import xml.etree.ElementTree as ET
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from zonal.plans.documents import archive_orders, order_archive_by_year, orders
from zonal.plans.shipments import hand_over, load_shipments, shipment_files_handover
from zonal.sources.handover import fingerprint, read_delimited_rows

SCHEMA = "state string, note string, n bigint, x float, day date"
# Texts made up to be hard to tell apart in a delimited file.
NOTES = [None, "", "NULL", "null", r"\N", r"\\N", r"\n", "a,b", 'say "hi"', '"', '""', "two\nlines", "two\r\nlines", "\r", "\\",
         "\\\n", " outer blanks ", "\t", " ", "é ü 漢 🎈", "#comment", "'", 'a\\"b', ",", "\x00", " ", "a" * 5000]


def test_rows_come_back_from_delimited_files(spark, tmp_path):
    rows = [(("A", None, "", "a/b=c", " ")[i % 5], note, i - 3 if i % 4 else None, i / 3, None) for i, note in enumerate(NOTES)]
    rows += rows[:4] * 2 + [(None,) * 5, ("", "", None, None, None)]
    loaded = hand_over(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"), "state")
    assert Counter((r.state, r.note, r.n) for r in loaded.collect()) == Counter(r[:3] for r in rows)
    audit = spark.read.parquet(str(tmp_path / "out/audit")).first()
    assert tuple(audit) == (len(rows), len(rows), 0)
    files = list(tmp_path.glob("out/files/*/*.csv"))
    assert files and all(f.read_text().startswith("state,note,n,x,day\n") for f in files)


def test_rows_are_computed_once(spark, tmp_path):
    fresh = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    rows = spark.range(40).select((F.col("id") % 3).cast("string").alias("state"), fresh().alias("note"))
    loaded = hand_over(rows, str(tmp_path / "out"), "state")
    assert loaded.select("note").distinct().count() == 40


def test_no_rows(spark, tmp_path):
    assert hand_over(spark.createDataFrame([], SCHEMA), str(tmp_path / "out"), "state").collect() == []


def test_unfit_lines_are_rejected_whole(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    good, short, long = r"A,x,1,0.5,2020-01-31", "A,x,1", r"A,x,1,0.5,\N,more"
    number, day = r"A,x,1.5,0.5,\N", r"A,x,1,0.5,2020-02-30"
    (tmp_path / "part.csv").write_text("\n".join(["state,note,n,x,day", good, short, long, number, day]) + "\n")
    found = read_delimited_rows(spark, str(tmp_path), schema).collect()
    assert {r.line: r.reason for r in found} == {
        None: None, short: "wrong number of fields", long: "wrong number of fields", number: "n is no bigint", day: "day is no date"}


def test_fingerprint_tells_row_counts_and_nulls_apart(spark):
    def of(rows):
        return fingerprint(spark.createDataFrame(rows, "a string, b string"))

    rows = [("x", None), ("y", "z"), ("y", "z")]
    assert of(rows) == of(rows[::-1])
    others = [[(None, "x"), *rows[1:]], [rows[0], rows[0], rows[1]], rows[:2], [("x", "null"), *rows[1:]]]
    assert all(of(o) != of(rows) for o in others)


def test_shipments_by_state(spark, odd):
    want = Counter()
    for r in load_shipments(spark, odd).select("buyer_state").collect():
        want[r.buyer_state] += 1
    assert {r.buyer_state: r.shipments for r in shipment_files_handover(spark, odd).collect()} == want


def test_orders_come_back_from_xml_files(spark, tmp_path):
    def order(inside, attributes='PoNum="1" OrderDate="2020-01-02"'):
        return f"<PurchaseOrder {attributes}>{inside}</PurchaseOrder>"

    item = "<item><partid>{}</partid><quantity>{}</quantity><price>1.50</price></item>"
    texts = [
        order("<CustomerId>7</CustomerId>" + item.format("b &amp; &lt;c&gt; é", 2) + item.format("a", " 3 ")),
        order("<CustomerId>7</CustomerId>" + item.format("b &amp; &lt;c&gt; é", 2) + item.format("a", " 3 ")),
        order(item.format(" outer blanks ", "three"), 'PoNum="&quot;2&quot; &amp; more" OrderDate="2021-12-31" Status=""'),
        order("<item/>" + item.format("", ""), 'PoNum="3" OrderDate="2021-02-30"'), order("", 'PoNum="4"'),
        "<PurchaseOrder><item>", None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, xml string")
    base = tmp_path / "tables"
    docs.write.parquet(str(base / "purchase_orders.parquet"))
    back = archive_orders(docs, str(tmp_path / "out"))
    want = orders(spark, str(base)).drop("doc_id")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, want.collect()))
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 2
    files = [ET.parse(f).getroot() for f in Path(tmp_path).glob("out/archive/*/*.xml")]
    assert {f.tag for f in files} == {"PurchaseOrders"} and sum(len(f) for f in files) == 5
    got = {tuple(r) for r in order_archive_by_year(spark, str(base)).collect()}
    assert got == {(2020, 2, 4, 10), (2021, 1, 1, None), (None, 2, 2, None)}


def test_all_orders_are_archived(spark, odd, sf0001):
    for base in (odd, sf0001):
        assert sum(r.orders for r in order_archive_by_year(spark, base).collect()) == orders(spark, base).count()


def test_a_lost_line_is_noticed(spark, tmp_path, monkeypatch):
    from zonal.plans import shipments
    whole = shipments.read_delimited_rows
    monkeypatch.setattr(shipments, "read_delimited_rows", lambda *a: whole(*a).limit(1))
    with pytest.raises(ValueError, match="2 rows were written; 1 were loaded"):
        hand_over(spark.createDataFrame([("A", "x", 1, None, None)] * 2, SCHEMA), str(tmp_path / "out"), "state")
