"""Line and XML file sources and keyed updates."""

from zonal.operators.keys import update_by_key
from zonal.sources.tables import read_lines, read_xml_files


def test_read_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("2020-01-01,A,1\n2020-01-02,B,2\n")
    assert [r.value for r in read_lines(spark, str(tmp_path / "a.txt")).collect()] == \
        ["2020-01-01,A,1", "2020-01-02,B,2"]


def test_read_xml_files_any_depth(spark, tmp_path):
    (tmp_path / "po.xml").write_text(
        "<PurchaseOrders><PurchaseOrder PoNum='1' Status='Shipped'><item><partid>P</partid>"
        "<quantity>2</quantity></item><item><partid>Q</partid></item></PurchaseOrder>"
        "<Batch><PurchaseOrder PoNum='2'><item><partid>P</partid></item></PurchaseOrder></Batch>"
        "</PurchaseOrders>")
    df = read_xml_files(spark, str(tmp_path / "po.xml"), "PurchaseOrder",
                        "_PoNum STRING, _Status STRING, item ARRAY<STRUCT<partid: STRING, quantity: BIGINT>>")
    got = sorted((r._PoNum, r._Status, [(i.partid, i.quantity) for i in r.item]) for r in df.collect())
    assert got == [("1", "Shipped", [("P", 2), ("Q", None)]), ("2", None, [("P", None)])]


def test_update_by_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")], "zip string, pop bigint, note string")
    ch = spark.createDataFrame([("b", 20), ("d", 40), ("c", None)], "zip string, pop bigint")
    got = sorted(tuple(r) for r in update_by_key(df, ch, ["zip"]).collect())
    assert got == [("a", 1, "x"), ("b", 20, "y"), ("c", None, "z")]
