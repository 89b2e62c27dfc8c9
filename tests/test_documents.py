"""XML document jobs on built documents and against a standard-library parse."""

import xml.etree.ElementTree as ET
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from zonal.plans import documents as D

DOCS = "doc_id bigint, xml string"


def test_orders_customers_products(spark, tables):
    base = tables(
        purchase_orders=([
            (1, '<PurchaseOrder PoNum="1" OrderDate="2020-01-02" Status="Shipped"><CustomerId>7</CustomerId>'
                '<item><partid>P</partid><quantity>3</quantity><price>1.00</price></item>'
                '<item><partid>P</partid><quantity>2</quantity><price>1.00</price></item></PurchaseOrder>'),
            (2, '<PurchaseOrder PoNum="2" Status="shipped"><CustomerId>8</CustomerId>'
                '<item><partid>P</partid><quantity>1</quantity></item></PurchaseOrder>'),
            (3, '<PurchaseOrder PoNum="1" OrderDate="2020-01-02" Status="Shipped"><CustomerId>7</CustomerId>'
                '<item><partid>P</partid><quantity>3</quantity><price>1.00</price></item>'
                '<item><partid>P</partid><quantity>2</quantity><price>1.00</price></item></PurchaseOrder>'),
            (4, '<PurchaseOrder PoNum="4" OrderDate="2020-02-30"><CustomerId>9</CustomerId>'
                '<item><partid>R</partid></item></PurchaseOrder>'),
            (5, '<PurchaseOrder PoNum="5" Status="Shipped"><item><partid>P</partid>'),
        ], DOCS),
        product_docs=([
            (1, '<product pid="P"><description><name>Pen &amp; Ink</name><price>9.99</price></description></product>'),
            (2, '<product pid="Q"><description><name>Quill</name><price>1.50</price><weight>2.5</weight>'
                '</description></product>'),
            (3, '<product pid="R"><description><name>Rule</name></description></product>'),
        ], DOCS),
        customer_docs=([
            (1, '<customerinfo Cid="7"><name>Ann</name><addr><city>Elsewhere</city></addr>'
                '<addr><city>Port Halden</city></addr><assistant/></customerinfo>'),
            (2, '<customerinfo Cid="8"><name>Bo</name><addr><city> Port Halden</city></addr>'
                '<assistant><name>X</name></assistant></customerinfo>'),
            (3, '<customerinfo Cid="9"><name>Cy</name><addr><city>Port Halden</city></addr></customerinfo>'),
        ], DOCS),
    )
    orders = {r.doc_id: r for r in D.purchase_orders_parse(spark, base).collect()}
    assert sorted(orders) == [1, 2, 3, 4]
    assert orders[4].order_date is None and orders[4].status is None and orders[4].items[0].quantity is None
    good, bad = D.parse_orders(spark.read.parquet(f"{base}/purchase_orders.parquet"))
    assert [r.doc_id for r in bad.collect()] == [5]
    assert [r.po_num for r in D.shipped_orders_with_part(spark, base, part="P").collect()] == ["1"]
    cost = {r.partid: (r.totalcost, r.xml) for r in D.product_total_cost(spark, base).collect()}
    assert cost == {"P": (Decimal("59.94"), '<totalcost partid="P">59.94</totalcost>')}
    assert {r.pid for r in D.products_never_ordered(spark, base).collect()} == {"Q"}
    lines = {(r.po_num, r.line): (r.quantity, r.price, r.line_total) for r in D.order_line_totals(spark, base).collect()}
    assert lines[("1", 2)] == (2, Decimal("9.99"), Decimal("19.98")) and lines[("4", 1)] == (None, None, None)
    assert len([k for k in lines if k[0] == "1"]) == 2
    prods = {r.pid: (r.name, r.price, r.weight) for r in D.product_docs_parse(spark, base).collect()}
    assert prods == {"P": ("Pen & Ink", Decimal("9.99"), None), "Q": ("Quill", Decimal("1.50"), 2.5),
                     "R": ("Rule", None, None)}
    got = [tuple(r) for r in D.customers_with_assistant_in_city(spark, base).collect()]
    assert got == [(7, "Ann")]
    tot = {r.customer_id: (r.name, r.orders, r.spend) for r in D.customer_order_totals(spark, base).collect()}
    assert tot == {7: ("Ann", 1, Decimal("49.95")), 8: ("Bo", 1, Decimal("9.99")), 9: ("Cy", 1, Decimal("0.00"))}
    st = {r.status: r.orders for r in D.order_status_counts(spark, base).collect()}
    assert st == {"Shipped": 1, "shipped": 1, None: 1}


def parsed_orders(path):
    out = {}
    for r in pq.read_table(path).to_pylist():
        try:
            e = ET.fromstring(r["xml"])
        except ET.ParseError:
            continue
        if e.tag != "PurchaseOrder":
            continue
        items = [(i.findtext("partid"), i.findtext("quantity")) for i in e.findall("item")]
        out[r["doc_id"]] = (e.get("PoNum"), e.get("Status"), items)
    return out





@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_standard_parser(spark, which, request):
    sf001 = request.getfixturevalue(which)
    orders = parsed_orders(f"{sf001}/purchase_orders.parquet")
    got = {r.po_num for r in D.shipped_orders_with_part(spark, sf001).collect()}
    assert got == {po for po, st, items in orders.values() if st == "Shipped" and any(p == "100-201-01" for p, _ in items)}
    status = defaultdict(set)
    for po, st, _ in orders.values():
        status[st].add(po)
    assert {r.status: r.orders for r in D.order_status_counts(spark, sf001).collect()} == \
        {k: len(v) for k, v in status.items()}
    prices = {}
    for r in pq.read_table(f"{sf001}/product_docs.parquet").to_pylist():
        e = ET.fromstring(r["xml"])
        p = e.find("description").findtext("price")
        if p is not None:
            prices[e.get("pid")] = Decimal(p)
    first = {}
    for doc in sorted(orders):
        first.setdefault(orders[doc][0], orders[doc])
    totals = defaultdict(Decimal)
    for po, _, items in first.values():
        for part, q in items:
            if q is not None and part in prices:
                totals[part] += int(q) * prices[part]
    exp = {k: v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for k, v in totals.items()}
    assert {r.partid: r.totalcost for r in D.product_total_cost(spark, sf001).collect()} == exp
    cust = {}
    for r in pq.read_table(f"{sf001}/customer_docs.parquet").to_pylist():
        try:
            e = ET.fromstring(r["xml"])
        except ET.ParseError:
            continue
        if any(a.findtext("city") == "Port Halden" for a in e.findall("addr")) and e.find("assistant") is not None:
            cust[int(e.get("Cid"))] = e.findtext("name")
    assert {r.cid: r.name for r in D.customers_with_assistant_in_city(spark, sf001).collect()} == cust
