"""Delimited file loading with header rows, rejected rows, key deletions and the
audit, on a small dirty file written by the test."""

from decimal import Decimal

from zonal.sources.delimited import ColumnSpec, LoadSpec, load_delimited
from zonal.sources.sinks import export_csv, write_key_value, write_tuples

SPEC = LoadSpec((ColumnSpec("c_custkey", "decimal", digits=10, required=True),
                 ColumnSpec("c_name", "text", width=8),
                 ColumnSpec("c_acctbal", "decimal", digits=10)), header=True, key=("c_custkey",))


def test_dirty_file_audit(spark, tmp_path):
    src = tmp_path / "customers.csv"
    # Invented rows: a header, a repeated key, a key that is not a number, a bad
    # balance and a name longer than its width.
    src.write_text("c_custkey,c_name,c_acctbal\n1,Ann,10.9\n1,Ann again,5\nbad,Bo,3\n2,Cyrilleeeee,n/a\n")
    audit = load_delimited(spark, str(src), SPEC, str(tmp_path / "out")).first()
    assert (audit.rows_read, audit.rows_skipped, audit.rows_loaded, audit.rows_rejected,
            audit.rows_deleted, audit.rows_committed) == (5, 1, 3, 1, 1, 5)
    assert (audit.values_nulled, audit.values_cut) == (1, 2)
    table = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "table")).collect())
    assert table == [(Decimal(1), "Ann", Decimal(10)), (Decimal(2), "Cyrillee", None)]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()
    assert [r.c_name for r in rejected] == ["Bo"]


def test_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("b", 2), ("a", None), ("c", 3)], "location string, total bigint")
    write_key_value(df, "location", "total", str(tmp_path / "kv"))
    lines = sorted(r.value for r in spark.read.text(str(tmp_path / "kv")).collect())
    assert lines == ["a\t", "b\t2", "c\t3"]
    write_tuples(df, "location", "total", str(tmp_path / "tuples"))
    files = sorted((tmp_path / "tuples").glob("part-*"))
    text = [line for f in files for line in f.read_text().splitlines()]
    assert text == ["(a,)", "(b,2)", "(c,3)"]
    export_csv(df, str(tmp_path / "csv"))
    back = spark.read.option("header", "true").csv(str(tmp_path / "csv")).collect()
    assert sorted((r.location, r.total) for r in back) == [("a", None), ("b", "2"), ("c", "3")]
