"""Purchase-order, customer and product-catalogue XML jobs: typed parsing with
quarantine, then filters, joins and aggregates over the nested rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.columns import strict_date
from zonal.sources.handover import fingerprint, read_xml_records, write_xml_records
from zonal.sources.sinks import announce, new_result, publish, write_xml_elements
from zonal.sources.tables import read_table
from zonal.sources.xmldocs import number, parse_documents

ORDER_SCHEMA = (
    "_PoNum: STRING, _OrderDate: STRING, _Status: STRING, CustomerId: STRING, "
    "item: ARRAY<STRUCT<partid: STRING, quantity: STRING, price: STRING>>"
)
CUSTOMER_SCHEMA = "_Cid: STRING, name: STRING, addr: ARRAY<STRUCT<city: STRING>>, assistant: STRING"
PRODUCT_SCHEMA = "_pid: STRING, description: STRUCT<name: STRING, price: STRING, weight: STRING>"


def typed_orders(parsed: DataFrame) -> DataFrame:
    """Orders with typed fields from ``doc``, the order as its document has it; other columns stay."""
    return parsed.select(
        *[c for c in parsed.columns if c != "doc"],
        F.col("doc._PoNum").alias("po_num"),
        strict_date(F.col("doc._OrderDate"), "yyyy-MM-dd").alias("order_date"),
        F.col("doc._Status").alias("status"),
        number(F.col("doc.CustomerId"), "bigint").alias("customer_id"),
        F.coalesce(F.transform("doc.item", lambda i: F.struct(
            i["partid"].alias("partid"), number(i["quantity"], "bigint").alias("quantity"),
            number(i["price"], "decimal(18,2)").alias("price"))), F.array().cast(
            "array<struct<partid:string,quantity:bigint,price:decimal(18,2)>>")).alias("items"),
    )


def parse_orders(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    good, bad = parse_documents(docs, "xml", "PurchaseOrder", ORDER_SCHEMA)
    return typed_orders(good.select("doc_id", "doc")), bad


def parse_customers(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    good, bad = parse_documents(docs, "xml", "customerinfo", CUSTOMER_SCHEMA)
    typed = good.select(
        "doc_id",
        number(F.col("doc._Cid"), "bigint").alias("cid"),
        F.col("doc.name").alias("name"),
        F.coalesce(F.transform(F.col("doc.addr"), lambda a: a["city"]), F.array().cast("array<string>")).alias("cities"),
        F.col("doc.assistant").isNotNull().alias("has_assistant"),
    )
    return typed, bad


def parse_products(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    good, bad = parse_documents(docs, "xml", "product", PRODUCT_SCHEMA)
    typed = good.select(
        "doc_id",
        F.col("doc._pid").alias("pid"),
        F.col("doc.description.name").alias("name"),
        number(F.col("doc.description.price"), "decimal(18,2)").alias("price"),
        number(F.col("doc.description.weight"), "double").alias("weight"),
    )
    return typed, bad


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_orders(read_table(spark, base_dir, "purchase_orders"))[0]


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_customers(read_table(spark, base_dir, "customer_docs"))[0]


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_products(read_table(spark, base_dir, "product_docs"))[0]


def _with_quarantine(parsed: tuple[DataFrame, DataFrame], name: str, base_dir: str) -> DataFrame:
    """The parsed documents; the malformed ones are set aside with the reason in ``quarantine``
    under the job's result folder."""
    good, bad = parsed
    target = new_result(good.sparkSession, name, base_dir)
    bad.write.parquet(f"{target}/quarantine")
    announce(good.sparkSession, target)
    return good


def purchase_orders_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase orders as typed nested rows; malformed documents are set aside."""
    return _with_quarantine(parse_orders(read_table(spark, base_dir, "purchase_orders")), "purchase_orders_parse", base_dir)


def customer_docs_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers as typed rows; malformed documents are set aside."""
    return _with_quarantine(parse_customers(read_table(spark, base_dir, "customer_docs")), "customer_docs_parse", base_dir)


def product_docs_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return products(spark, base_dir)


def write_parsed(spark: SparkSession, docs: DataFrame, parser, target: str) -> None:
    """Write the typed rows to ``target/rows`` and malformed documents, with the
    reason, to ``target/quarantine``."""
    good, bad = parser(docs)
    good.write.mode("overwrite").parquet(f"{target}/rows")
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")


def unique_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per po_num (an order resent under a new doc_id counts once;
    the lowest doc_id is kept)."""
    o = orders(spark, base_dir)
    best = o.groupBy("po_num").agg(F.min_by(F.struct(*[c for c in o.columns if c != "po_num"]), "doc_id").alias("o"))
    return best.select("po_num", "o.*").select(*o.columns)


def shipped_orders_with_part(spark: SparkSession, base_dir: str, status: str = "Shipped",
                             part: str = "100-201-01") -> DataFrame:
    """Distinct order numbers with the given status and an item for the given part."""
    o = orders(spark, base_dir)
    hit = (F.col("status") == status) & F.exists("items", lambda i: i["partid"] == part)
    return o.filter(hit).select("po_num").distinct()


def customers_with_assistant_in_city(spark: SparkSession, base_dir: str, city: str = "Port Halden") -> DataFrame:
    c = customers(spark, base_dir)
    hit = F.exists("cities", lambda x: x == city) & F.col("has_assistant")
    return c.filter(hit).select("cid", "name")


def catalogue_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One price per product id.  The catalogue is a reference table (one row per
    product); Spark's size check makes the joins below broadcast joins while it is
    small and sort-merge joins otherwise."""
    p = products(spark, base_dir)
    return p.groupBy("pid").agg(F.min("price").alias("catalogue_price"), F.min("name").alias("name"))


def order_lines(spark: SparkSession, base_dir: str, empty_orders: bool = False) -> DataFrame:
    """One row per order line with its 1-based position and catalogue price.  With
    ``empty_orders`` an order without lines gives one row, with NULL for the line."""
    o = unique_orders(spark, base_dir)
    explode = F.posexplode_outer if empty_orders else F.posexplode
    lines = o.select("po_num", "customer_id", explode("items").alias("pos", "item")).select(
        "po_num", "customer_id", (F.col("pos") + 1).cast("int").alias("line"),
        F.col("item.partid").alias("partid"), F.col("item.quantity").alias("quantity"),
    )
    prices = catalogue_prices(spark, base_dir).select(
        F.col("pid").alias("partid"), F.col("catalogue_price").alias("price"))
    j = lines.join(prices, "partid", "left")
    return j.withColumn("line_total", (F.col("quantity") * F.col("price")).cast("decimal(38,2)"))


def order_line_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_lines(spark, base_dir).select("po_num", "line", "partid", "quantity", "price", "line_total")


def product_total_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue price x quantity summed per product, rounded to cents, with the
    result also rendered as a ``<totalcost partid="..">..</totalcost>`` element."""
    items = unique_orders(spark, base_dir).select(F.explode("items").alias("item"))
    # Quantities are added up first, so a part in many orders meets the catalogue as one row.
    sold = items.groupBy(F.col("item.partid").alias("partid")).agg(F.sum("item.quantity").alias("quantity"))
    prices = catalogue_prices(spark, base_dir).select(F.col("pid").alias("partid"), F.col("catalogue_price").alias("price"))
    cost = F.round(F.col("quantity") * F.col("price"), 2).cast("decimal(38,2)")
    per = sold.join(prices, "partid").select("partid", cost.alias("totalcost")).filter("totalcost IS NOT NULL")
    part = F.replace(F.replace(F.replace("partid", F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit('"'), F.lit("&quot;"))
    xml = F.concat(F.lit('<totalcost partid="'), part, F.lit('">'), F.col("totalcost").cast("string"), F.lit("</totalcost>"))
    return publish(per.select("partid", "totalcost", xml.alias("xml")), "product_total_cost", base_dir,
                   lambda df, path: write_xml_elements(df, "xml", path, order="partid"))


def products_never_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    o = orders(spark, base_dir)
    ordered = o.select(F.explode("items.partid").alias("pid")).distinct()
    p = products(spark, base_dir).groupBy("pid").agg(F.min("name").alias("name"))
    return p.join(ordered, "pid", "left_anti")


def customer_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer id of any order: distinct orders, spend at catalogue prices and
    the customer's name."""
    per = order_lines(spark, base_dir, empty_orders=True).groupBy("customer_id").agg(
        F.count_distinct("po_num").alias("orders"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(38,2)").alias("spend"),
    )
    names = customers(spark, base_dir).groupBy(F.col("cid").alias("customer_id")).agg(F.min("name").alias("name"))
    return per.join(names, "customer_id", "left").select("customer_id", "name", "orders", "spend")


def order_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    o = orders(spark, base_dir)
    return o.groupBy("status").agg(F.count_distinct("po_num").alias("orders"))


def archive_orders(docs: DataFrame, target: str) -> DataFrame:
    """Write the orders of ``docs`` as XML files of many orders each, by year, and return the orders
    as those files have them.

    ``target/archive`` has a folder for each year of the order date and one for orders without a
    valid date, ``target/quarantine`` the malformed documents with the reason.  ValueError where
    the files do not give back the same orders."""
    good, bad = parse_documents(docs, "xml", "PurchaseOrder", ORDER_SCHEMA)
    bad.write.parquet(f"{target}/quarantine")
    year = F.year(strict_date(F.col("doc._OrderDate"), "yyyy-MM-dd"))
    write_xml_records(good.select("doc.*", year.alias("year")), f"{target}/archive", "PurchaseOrders", "PurchaseOrder", "year")
    found = read_xml_records(docs.sparkSession, f"{target}/archive", "PurchaseOrder", good.schema["doc"].dataType)
    imported = typed_orders(found.select(F.struct("*").alias("doc")))
    sent, back = fingerprint(typed_orders(good.select("doc"))), fingerprint(imported)
    if sent != back:
        raise ValueError(f"{sent['rows']} orders were archived, and the files hold {back['rows']} or other ones")
    return imported


def order_archive_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all purchase orders in XML files by year and sum up what the files hold: orders, items
    and ordered quantity for each year (NULL: no valid date)."""
    target = new_result(spark, "order_archive_by_year", base_dir)
    archived = archive_orders(read_table(spark, base_dir, "purchase_orders"), target)
    announce(spark, target)
    ordered = F.aggregate("items.quantity", F.lit(None).cast("bigint"), lambda total, q: F.coalesce(total + q, total, q))
    return archived.groupBy(F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.size("items")).cast("bigint").alias("items"),
        F.sum(ordered).alias("quantity"))
