"""Typing rules of the bulk loads and their audits, on small built tables."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from zonal.plans import epidemic, facilities, shipments
from zonal.sources.delimited import ColumnSpec, LoadSpec, audit_frame, conform_columns, load_warnings

RAW42 = ", ".join(f"{c} string" for c in shipments.SHIPMENT_COLUMNS)


def shipment_row(**values):
    return tuple(values.get(c) for c in shipments.SHIPMENT_COLUMNS)


def test_decimal_truncates_toward_zero_and_text_is_cut(spark):
    spec = LoadSpec((ColumnSpec("n", "decimal", digits=10), ColumnSpec("z", "text", width=5)))
    raw = spark.createDataFrame([("2.7", "abcdefg"), ("-2.7", "ab"), ("x", ""), (" 12 ", None),
                                 ("12345678901", "12345")], "n string, z string")
    out = conform_columns(raw, spec).collect()
    assert [r.n for r in out] == [Decimal(2), Decimal(-2), None, Decimal(12), None]
    assert [r.z for r in out] == ["abcde", "ab", None, None, "12345"]
    kinds = [[(i.column, i.kind) for i in r.issues] for r in out]
    assert kinds == [[("z", "cut")], [], [("n", "nulled")], [], [("n", "nulled")]]


def test_shipment_dates_are_strict(spark):
    raw = spark.createDataFrame([shipment_row(transaction_date=d) for d in
                                 ["02032014", "02302012", "1/5/2010", "", None, "020320145"]], RAW42)
    got = [r.transaction_date for r in shipments.typed_shipments(raw).collect()]
    assert got == [dt.date(2014, 2, 3), None, None, None, None, None]


def test_shipment_audit_and_warnings(spark):
    raw = spark.createDataFrame([
        shipment_row(dosage_unit="N/A", buyer_zip="123456789"),
        shipment_row(dosage_unit="2.5", mme="", drug_code="ABCDE"),
        shipment_row(dosage_unit="2.5", mme="", drug_code="ABCDE"),
    ], RAW42)
    with_ids = raw.withColumn("_row_file", F.lit("f")).withColumn("_row_index", F.lit(0))
    a = audit_frame(raw, shipments.SHIPMENT_SPEC).first()
    assert (a.rows_read, a.rows_skipped, a.rows_loaded, a.rows_rejected, a.rows_deleted, a.rows_committed) == \
        (3, 0, 3, 0, 0, 3)
    assert (a.values_nulled, a.values_cut) == (1, 3)
    w = {(r.column, r.kind) for r in load_warnings(with_ids, shipments.SHIPMENT_SPEC).collect()}
    assert w == {("dosage_unit", "nulled"), ("buyer_zip", "cut"), ("drug_code", "cut")}


def test_audit_of_no_rows_and_of_null_and_empty_values(spark):
    assert tuple(audit_frame(spark.createDataFrame([], RAW42), shipments.SHIPMENT_SPEC).first()) == (0,) * 8
    rows = [shipment_row(), shipment_row(**dict.fromkeys(shipments.SHIPMENT_COLUMNS, ""))] * 2
    assert tuple(audit_frame(spark.createDataFrame(rows, RAW42), shipments.SHIPMENT_SPEC).first()) == (4, 0, 4, 0, 0, 4, 0, 0)


def test_audit_of_wide_rows_is_compiled(spark, tables, capsys):
    """The JVM compiles no method of over 8,000 bytes."""
    base = tables(shipments=([shipment_row(mme="1")], RAW42))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shipments.shipments_load_audit(spark, base).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_bulk_load_writes_table_warnings_audit(spark, tmp_path):
    raw = spark.createDataFrame([shipment_row(dosage_unit="7", buyer_zip="1234567")] * 2, RAW42)
    raw_dir = tmp_path / "raw"
    raw.write.parquet(str(raw_dir))
    paths = shipments.bulk_load(spark, spark.read.parquet(str(raw_dir)), str(tmp_path / "out"))
    t = spark.read.parquet(paths["table"])
    assert t.count() == 2 and t.schema["dosage_unit"].dataType.simpleString() == "decimal(10,0)"
    assert spark.read.parquet(paths["warnings"]).count() == 2
    assert spark.read.parquet(paths["audit"]).first().values_cut == 2


def test_case_reports_validation(spark, tables):
    schema = ("report_id bigint, date string, location string, district string, new_cases bigint, "
              "new_deaths bigint, reported_at timestamp")
    ts = dt.datetime(2020, 3, 1)
    base = tables(case_reports=([
        (1, "2020-02-29", "A", "d", 5, 1, ts), (1, "2020-02-29", "A", "d", 5, 1, ts),
        (2, "2020-02-30", "A", "d", 5, 1, ts), (3, "31/03/2020", "A", "d", 5, 1, ts),
        (4, "", "A", "d", 5, 1, ts), (5, "2020-03-01", "B", "d", None, -2, ts),
    ], schema))
    got = sorted((r.report_id, r.date) for r in epidemic.case_reports_load(spark, base).collect())
    assert got == [(1, dt.date(2020, 2, 29)), (5, dt.date(2020, 3, 1))]
    counts = epidemic.write_case_reports(spark, spark.read.parquet(f"{base}/case_reports.parquet"),
                                         f"{base}/out").first()
    assert (counts.rows_read, counts.rows_rejected, counts.rows_collapsed) == (6, 3, 1)
    q = spark.read.parquet(f"{base}/out/quarantine").collect()
    assert sorted(r.reject_reason for r in q) == ["invalid date", "invalid date", "missing date"]


def test_date_range_bounds(spark, tables):
    schema = ("report_id bigint, date string, location string, district string, new_cases bigint, "
              "new_deaths bigint, reported_at timestamp")
    ts = dt.datetime(2020, 5, 1)
    base = tables(case_reports=([
        (1, "2019-12-30", "A", "d", 1, 1, ts), (2, "2019-12-31", "A", "d", 1, 2, ts),
        (3, "2020-04-25", "A", "d", 1, 3, ts), (4, "2020-04-26", "A", "d", 1, 4, ts),
        (5, "2020-02-30", "A", "d", 1, 5, ts),
    ], schema))
    assert [tuple(r) for r in epidemic.death_totals_in_date_range(spark, base).collect()] == [("A", 5)]
    assert epidemic.death_totals_in_date_range(spark, base, "2020-04-25", "2019-12-31").count() == 0
    for bad in ["2020-02-30", "20200101", "2020-1-1"]:
        try:
            epidemic.death_totals_in_date_range(spark, base, bad, "2020-04-25")
        except ValueError:
            continue
        raise AssertionError(f"bound {bad} accepted")


def test_world_and_rates(spark, tables):
    schema = ("report_id bigint, date string, location string, district string, new_cases bigint, "
              "new_deaths bigint, reported_at timestamp")
    ts = dt.datetime(2020, 5, 1)
    base = tables(
        case_reports=([
            (1, "2020-01-01", "A, B", "d", 10, 0, ts), (2, "2020-01-01", "International", "d", 3, 0, ts),
            (3, "2020-01-01", "World", "d", 99, 0, ts), (4, "2020-01-01", "C", "d", 4, 0, ts),
            (5, "2020-01-01", "D", "d", 4, 0, ts),
        ], schema),
        location_population=([("A, B", "A, B", "AB", "Europe", 1e6), ("C", "C", "CC", "Asia", None),
                              ("D", "D", "DD", "Asia", 0.0)],
                             "countries_and_territories string, location string, geo_id string, "
                             "continent_exp string, pop_data_2019 double"),
    )
    ex = {r.location for r in epidemic.case_totals_excluding_world(spark, base).collect()}
    assert ex == {"A, B", "International", "C", "D"}
    assert {tuple(r) for r in epidemic.cases_per_million(spark, base).collect()} == {("A, B", 10.0)}
    filled = [tuple(r) for r in epidemic.cases_per_million_filled(spark, base).collect()]
    assert filled == [("A, B", 10.0), ("C", -1.0), ("D", -1.0), ("International", -1.0), ("World", -1.0)]


def test_facility_merge_is_idempotent_and_audited(spark, tables):
    schema = ", ".join(f"{c} string" for c in facilities.FACILITY_COLUMNS[:-3]) + \
        ", latitude double, longitude double, extracted_at timestamp"
    t1, t2 = dt.datetime(2019, 1, 1), dt.datetime(2019, 6, 1)

    def row(fid, name, t):
        return (fid, name, "Hospital", "a", None, "c", "NY", "12345-6789", "1", "X", 40.0, -73.0, t)
    rows = [row("Facility ID", "Facility Name", t1), row("1", "old", t1), row("1", "new", t2),
            row("1", "new", t2), row("2", "two", t1)]
    base = tables(facilities=(rows, schema))
    cur = {r.facility_id: r.facility_name for r in facilities.facilities_current(spark, base).collect()}
    assert cur == {"1": "new", "2": "two"}
    a = facilities.facilities_load_audit(spark, base).first()
    assert (a.rows_read, a.rows_skipped, a.rows_loaded, a.rows_rejected, a.rows_deleted, a.rows_committed) == \
        (5, 1, 4, 0, 2, 5)
    extract = spark.read.parquet(f"{base}/facilities.parquet")
    target1, target2 = f"{base}/cur1", f"{base}/cur2"
    facilities.merge_extract(spark, None, extract, target1)
    facilities.merge_extract(spark, target1, extract, target2)
    assert sorted(map(tuple, spark.read.parquet(target1).collect())) == \
        sorted(map(tuple, spark.read.parquet(target2).collect()))
    hist = facilities.facilities_history(spark, base).orderBy("valid_from").collect()
    assert [(r.facility_id, r.valid_to, r.is_current) for r in hist if r.facility_id == "1"] == \
        [("1", t2, False), ("1", None, True)]
    z = {r.facility_id: r.zip5 for r in facilities.facility_zip5(spark, base).collect()}
    assert z == {"1": "12345", "2": "12345"}


def test_clustered_copy_prunes(spark, sf001, tmp_path):
    import pyarrow.parquet as pq
    from pathlib import Path
    path = str(tmp_path / "clustered")
    typed = shipments.load_shipments(spark, sf001)
    shipments.write_clustered(typed, path)
    back = shipments.read_clustered(spark, path)
    assert sorted(map(repr, back.select(*typed.columns).collect())) == sorted(map(repr, typed.collect()))
    lo, hi = dt.date(2012, 1, 1), dt.date(2012, 3, 31)
    dated = back.filter(F.col("transaction_date").between(lo, hi))
    assert "GreaterThanOrEqual(transaction_date,2012-01-01)" in dated._jdf.queryExecution().executedPlan().toString()
    ranged = shipments.read_clustered_dates(spark, path, lo, hi)
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "transaction_month" in plan.split("PartitionFilters: [")[1][:300]
    assert sorted(map(repr, ranged.collect())) == sorted(map(repr, typed.filter(F.col("transaction_date").between(lo, hi)).collect()))
    zipped = back.filter(F.col("buyer_zip") == "10001")
    assert "EqualTo(buyer_zip,10001)" in zipped._jdf.queryExecution().executedPlan().toString()
    # Within a month folder, files hold disjoint ZIP ranges, so a ZIP filter can skip
    # every file whose range does not contain the value.
    for month in Path(path).glob("transaction_month=*"):
        ranges = []
        for f in month.glob("*.parquet"):
            md = pq.ParquetFile(f).metadata
            col = [i for i in range(md.num_columns) if md.schema.column(i).name == "buyer_zip"][0]
            for g in range(md.num_row_groups):
                st = md.row_group(g).column(col).statistics
                if st is not None and st.has_min_max:
                    ranges.append((st.min, st.max))
        ranges.sort()
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_clustered_copy_shuffles_typed_columns_only(spark):
    typed = shipments.typed_shipments(spark.createDataFrame([shipment_row()], RAW42))
    plan = shipments.laid_out(typed)._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("RepartitionByExpression")
    assert "transaction_month" in above and below and "transaction_month" not in below


def test_clustered_copy_keeps_repeated_rows_and_rows_without_date_or_zip(spark, tmp_path):
    days = ["01312012", "02012012", "02302012", "", None]
    rows = [shipment_row(transaction_date=d, buyer_zip=z, mme="1") for d in days for z in ("10001", "", None)] * 2
    typed = shipments.typed_shipments(spark.createDataFrame(rows, RAW42))
    shipments.write_clustered(typed, str(tmp_path / "copy"))
    back = shipments.read_clustered(spark, str(tmp_path / "copy"))
    assert sorted(map(repr, back.select(*typed.columns).collect())) == sorted(map(repr, typed.collect()))
    folders = {f.name.partition("=")[2] for f in tmp_path.glob("copy/transaction_month=*")}
    assert folders == {"201201", "201202", "__HIVE_DEFAULT_PARTITION__"}


def test_history_merge(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/facilities.parquet")
    times = sorted({r.extracted_at for r in rows.select("extracted_at").distinct().collect()})
    cut = times[len(times) // 2]
    first, second = rows.filter(F.col("extracted_at") <= cut), rows.filter(F.col("extracted_at") > cut)
    h1 = facilities.merge_history(spark, None, first, str(tmp_path / "h1"))
    h2 = facilities.merge_history(spark, str(tmp_path / "h1"), second, str(tmp_path / "h2"))
    h3 = facilities.merge_history(spark, str(tmp_path / "h2"), second, str(tmp_path / "h3"))
    full = sorted(map(tuple, facilities.facilities_history(spark, sf001).collect()), key=repr)
    assert sorted(map(tuple, h2.collect()), key=repr) == full
    assert sorted(map(tuple, h3.collect()), key=repr) == full
    assert h1.filter("is_current").count() == h1.select("facility_id").distinct().count()
