"""Results are handed on in their own form, and loads tell bad input from good."""

from pyspark.sql import functions as F

from zonal.functions.columns import float_value
from zonal.plans import documents, epidemic, shipments
from zonal.sources.delimited import ColumnSpec, LoadSpec, load_delimited
from zonal.sources.sinks import latest_result
from zonal.sources.xmldocs import root_is


def test_totals_are_exported_as_lines(spark, sf0001):
    got = {(r.location, r.total) for r in epidemic.case_totals_by_location(spark, sf0001).collect()}
    lines = spark.read.text(latest_result(spark, "case_totals_by_location", sf0001) + "/export").collect()
    assert {r.value for r in lines} == {f"{k}\t{'' if v is None else v}" for k, v in got}


def test_ranking_is_exported_as_csv_and_costs_as_xml(spark, sf0001):
    top = shipments.top_zip_mme_per_capita(spark, sf0001)
    csv = spark.read.option("header", True).csv(latest_result(spark, "top_zip_mme_per_capita/5", sf0001) + "/export")
    assert csv.columns == top.columns and csv.count() == top.count()
    costs = documents.product_total_cost(spark, sf0001).orderBy("partid").collect()
    xml = spark.read.text(latest_result(spark, "product_total_cost", sf0001) + "/export").collect()
    assert [r.value for r in xml] == [r.xml for r in costs]


def test_earlier_results_stay_readable(spark, sf0001):
    january = epidemic.death_totals_in_date_range(spark, sf0001, "2020-01-01", "2020-01-31")
    before = january.collect()
    whole = epidemic.death_totals_in_date_range(spark, sf0001)
    again = epidemic.death_totals_in_date_range(spark, sf0001, "2020-01-01", "2020-01-31")
    assert january.collect() == before == again.collect() != whole.collect()
    loads = [epidemic.case_reports_load(spark, sf0001) for _ in range(2)]
    assert loads[0].count() == loads[1].count() > 0


def test_case_reports_are_stored_with_their_rejects(spark, sf0001):
    n = epidemic.case_reports_load(spark, sf0001).count()
    folder = latest_result(spark, "case_reports_load", sf0001)
    counts = spark.read.parquet(f"{folder}/counts").first()
    assert counts.rows_kept == n and counts.rows_rejected == spark.read.parquet(f"{folder}/quarantine").count()


def test_only_plain_numbers_are_numbers(spark):
    texts = ["12D", "1.5f", "NaN", "0x1p3", "", "1.5", " -2 ", "1e3", ".5", "3."]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(float_value("t")).collect()
    assert [r[0] for r in got] == [None] * 5 + [1.5, -2.0, 1000.0, 0.5, 3.0]


def test_rows_with_a_wrong_number_of_fields_are_rejected(spark, tmp_path):
    (tmp_path / "in.csv").write_text("1,x\n1,x,EXTRA\n2\n3,y\n")
    spec = LoadSpec((ColumnSpec("a", "decimal"), ColumnSpec("b")))
    audit = load_delimited(spark, str(tmp_path / "in.csv"), spec, str(tmp_path / "out")).first()
    assert (audit.rows_read, audit.rows_loaded, audit.rows_rejected) == (4, 2, 2)
    assert {r["_row_text"] for r in spark.read.parquet(str(tmp_path / "out/rejected")).collect()} == {"1,x,EXTRA", "2"}


def test_root_element(spark):
    good = ["<a/>", "<!DOCTYPE a>\n<a>1</a>", "<!-- two\nlines --><a>1</a> <!-- end -->"]
    bad = ["<b/>", "<a>1</a> text", "<a>1</a><b>2</b>", "<a>1</a><b/>", "<a/><b/>"]
    got = spark.createDataFrame([(t,) for t in good + bad], "x string").select(root_is("x", "a"), F.lit(1)).collect()
    assert [r[0] for r in got] == [True] * len(good) + [False] * len(bad)


def test_odd_orders(spark):
    """Made-up orders: blanks and words in number fields, and texts that are no single document."""
    item = "<item><partid>p</partid><quantity>{}</quantity><price> 1.5 </price></item>"
    order = '<PurchaseOrder PoNum="{}" OrderDate="2020-01-02">{}</PurchaseOrder>'
    texts = [order.format(0, item.format(" 3 ")), '<?xml version="1.0"?>' + order.format(1, item.format("three")), order.format(2, ""),
             order.format(3, "") * 2, order.format(4, "") + "<x/>", order.format(5, "<item>"), None]
    good, bad = documents.parse_orders(spark.createDataFrame(list(enumerate(texts)), "doc_id long, xml string"))
    assert [(r.po_num, [i.quantity for i in r["items"]]) for r in good.orderBy("doc_id").collect()] == [("0", [3]), ("1", [None]), ("2", [])]
    assert {r.doc_id: r.reason for r in bad.collect()} == {
        3: "more than one root element", 4: "root element is not PurchaseOrder", 5: "malformed XML", 6: "missing document"}


def test_malformed_orders_are_set_aside(spark, sf0001):
    n = documents.purchase_orders_parse(spark, sf0001).count()
    aside = spark.read.parquet(latest_result(spark, "purchase_orders_parse", sf0001) + "/quarantine").count()
    assert n + aside == spark.read.parquet(f"{sf0001}/purchase_orders.parquet").count() and aside > 0
