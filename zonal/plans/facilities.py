"""Health facility jobs: merging register extracts into a current table with key
enforcement, history, ZIP normalisation, certification summaries, and nearest
emergency-department searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.columns import make_point, zip5
from zonal.operators.joins import surely_not_in
from zonal.operators.keys import history_intervals, latest_per_key
from zonal.operators.proximity import nearest_in_rounds, within_radius
from zonal.sources.sinks import announce, earlier_result, new_result, publish
from zonal.sources.tables import read_table

HEADER_ID = "Facility ID"
ER_SERVICE = "Emergency Department"
FACILITY_COLUMNS = [
    "facility_id", "facility_name", "description", "address1", "address2", "city", "state",
    "zip_code", "county_code", "county", "latitude", "longitude", "extracted_at",
]
# The address point used by the nearest-facility queries.
PROBE_LAT, PROBE_LON = 40.824369, -72.993983
RADIUS_MILES = 100.0


def facility_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register rows without the file header rows that were loaded as data."""
    return read_table(spark, base_dir, "facilities").filter(F.col("facility_id") != HEADER_ID)


def current_facilities(extracts: DataFrame) -> DataFrame:
    """One row per facility: the latest extract wins.  Idempotent and independent of
    the order in which extracts arrive."""
    rows = extracts.filter(F.col("facility_id") != HEADER_ID)
    return latest_per_key(rows, ["facility_id"], "extracted_at")


def merge_extract(spark: SparkSession, current_path: str | None, extract: DataFrame, target: str) -> DataFrame:
    """Upsert an extract into the current table at ``current_path``, writing the
    merged table to ``target``; returns the counts (read, skipped, deleted)."""
    incoming = extract.select(*FACILITY_COLUMNS)
    merged_input = incoming if current_path is None else spark.read.parquet(current_path).unionByName(incoming)
    current_facilities(merged_input).write.mode("overwrite").parquet(target)
    return facilities_audit(incoming)


def facilities_audit(rows: DataFrame) -> DataFrame:
    """read = skipped + loaded + rejected = committed; deleted are older versions and
    repeats removed by the key."""
    header = F.col("facility_id") == HEADER_ID
    rejected = F.col("facility_id").isNull()
    a = rows.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(header).alias("rows_skipped"),
        F.count_if(rejected).alias("rows_rejected"),
        F.count_distinct(F.when(~header, F.col("facility_id"))).alias("ids"),
    )
    loaded = F.col("rows_read") - F.col("rows_skipped") - F.col("rows_rejected")
    return a.select(
        "rows_read", "rows_skipped", loaded.alias("rows_loaded"), "rows_rejected",
        (loaded - F.col("ids")).alias("rows_deleted"), F.col("rows_read").alias("rows_committed"),
    )


def latest_facilities(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """``columns`` of each facility's latest version.  Only these are read, since which version is the
    latest does not depend on the others."""
    keep = list(dict.fromkeys(["facility_id", *columns]))
    rows = read_table(spark, base_dir, "facilities").select(*dict.fromkeys([*keep, "extracted_at"]))
    return current_facilities(rows).select(*keep)


def facilities_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the register's extracts into the table of current facilities that the last run left, and
    return the new table.  Its folder has the counts of read, skipped and deleted rows in ``audit``."""
    target = new_result(spark, "facilities_current", base_dir)
    earlier = earlier_result(spark, "facilities_current", base_dir)
    audit = merge_extract(spark, earlier and f"{earlier}/table", read_table(spark, base_dir, "facilities"), f"{target}/table")
    audit.coalesce(1).write.parquet(f"{target}/audit")
    announce(spark, target)
    return spark.read.parquet(f"{target}/table")


def facilities_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return facilities_audit(read_table(spark, base_dir, "facilities"))


def facility_points(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = latest_facilities(spark, base_dir, ["facility_name", "zip_code", "longitude", "latitude"])
    points = cur.select("facility_id", "facility_name", "zip_code", make_point("longitude", "latitude").alias("geolocation"))
    return publish(points, "facility_points", base_dir)


def facility_zip5(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = latest_facilities(spark, base_dir, ["zip_code"])
    return cur.select("facility_id", "zip_code", zip5("zip_code").alias("zip5"))


def certifications_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct certification rows naming no facility of the register, set aside in a table; ``report``
    beside it has their number and that of the unknown facilities."""
    certs = read_table(spark, base_dir, "certifications")
    ids = facility_rows(spark, base_dir).select("facility_id")
    orphans = certs.join(ids, "facility_id", "left_anti").distinct().select(*certs.columns)
    target = new_result(spark, "certifications_orphans", base_dir)
    orphans.write.parquet(f"{target}/table")
    stored = spark.read.parquet(f"{target}/table")
    stored.agg(F.count(F.lit(1)).alias("orphans"), F.count_distinct("facility_id").alias("unknown_facilities")) \
        .write.parquet(f"{target}/report")
    announce(spark, target)
    return stored


def er_facility_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ids holding an emergency-department certification."""
    certs = read_table(spark, base_dir, "certifications")
    return certs.filter(F.col("attribute_value") == ER_SERVICE).select("facility_id").distinct()


def facility_service_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current facility: distinct services, beds over distinct bed rows, ER flag."""
    certs = read_table(spark, base_dir, "certifications").distinct()
    beds = F.col("attribute_type") == "Beds"
    per = certs.groupBy("facility_id").agg(
        F.count_distinct(F.when(~beds, F.col("attribute_value"))).alias("services"),
        F.sum(F.when(beds, F.col("measure_value"))).alias("beds"),
        F.max(F.col("attribute_value") == ER_SERVICE).alias("has_er"),
    )
    cur = latest_facilities(spark, base_dir, ["facility_id"])
    return cur.join(per, "facility_id", "left").select(
        "facility_id",
        F.coalesce("services", F.lit(0)).cast("bigint").alias("services"),
        F.coalesce("beds", F.lit(0)).cast("bigint").alias("beds"),
        F.coalesce("has_er", F.lit(False)).alias("has_er"),
    )


def facilities_per_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = latest_facilities(spark, base_dir, ["zip_code"]).select("facility_id", zip5("zip_code").alias("zip5"))
    er = er_facility_ids(spark, base_dir).withColumn("is_er", F.lit(True))
    j = cur.filter(F.col("zip5").isNotNull()).join(er, "facility_id", "left")
    return j.groupBy("zip5").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count_if(F.col("is_er").isNotNull()).alias("er_facilities"),
    )


def er_facilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current facilities with an emergency department and both coordinates."""
    cur = latest_facilities(spark, base_dir, ["facility_name", "longitude", "latitude"])
    return (
        cur.join(er_facility_ids(spark, base_dir), "facility_id", "left_semi")
        .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("facility_id", "facility_name", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    )


def _probe(spark: SparkSession, lon: float, lat: float) -> DataFrame:
    return spark.range(1).select(F.lit(lon).alias("plon"), F.lit(lat).alias("plat"))


def er_facilities_within_radius(spark: SparkSession, base_dir: str, lon: float = PROBE_LON,
                                lat: float = PROBE_LAT, radius: float = RADIUS_MILES) -> DataFrame:
    pairs = within_radius(_probe(spark, lon, lat), er_facilities(spark, base_dir), radius)
    return pairs.select("facility_id", "distance_miles")


def nearest_er_facility(spark: SparkSession, base_dir: str, lon: float = PROBE_LON,
                        lat: float = PROBE_LAT, radius: float = RADIUS_MILES) -> DataFrame:
    pairs = within_radius(_probe(spark, lon, lat), er_facilities(spark, base_dir), radius)
    return pairs.orderBy("distance_miles", "facility_id").limit(1).select(
        "facility_id", "facility_name", F.col("lon").alias("longitude"), F.col("lat").alias("latitude"),
        "distance_miles",
    )


def distinct_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call once.  Repeated deliveries are identical rows, so collapsing whole
    rows (a hash aggregate with partial aggregation) keeps one row per call_id."""
    return read_table(spark, base_dir, "incident_calls").distinct()


def nearest_er_for_calls(calls: DataFrame, sites: DataFrame, radius: float = RADIUS_MILES) -> DataFrame:
    """Per call, the nearest ER facility strictly within ``radius`` miles."""
    probes = calls.select("call_id", F.col("longitude").alias("plon"), F.col("latitude").alias("plat"))
    return nearest_in_rounds(probes, sites.select("facility_id", "lon", "lat"), ["call_id"], "facility_id", limit_miles=radius)


def nearest_er_per_call(spark: SparkSession, base_dir: str) -> DataFrame:
    return nearest_er_for_calls(distinct_calls(spark, base_dir), er_facilities(spark, base_dir)) \
        .select("call_id", "facility_id", "distance_miles")


HISTORY_COLUMNS = ["facility_id", "valid_from", "valid_to", "is_current", "facility_name", "zip_code",
                   "latitude", "longitude"]


def history_of(rows: DataFrame) -> DataFrame:
    """Versions with validity intervals from register rows (header rows dropped)."""
    h = history_intervals(rows.filter(F.col("facility_id") != HEADER_ID), ["facility_id"], "extracted_at")
    return h.select(*HISTORY_COLUMNS)


def merge_history(spark: SparkSession, history_path: str | None, extract: DataFrame, target: str) -> DataFrame:
    """Merge an extract into the history table at ``history_path`` and write the
    result to ``target``: new versions are added, the version they supersede gets
    its ``valid_to`` and stops being current.  Merging an extract twice changes
    nothing.  Returns the merged history."""
    incoming = extract.select("facility_id", F.col("extracted_at"), "facility_name", "zip_code",
                              "latitude", "longitude")
    if history_path is not None:
        old = spark.read.parquet(history_path).select(
            "facility_id", F.col("valid_from").alias("extracted_at"), "facility_name", "zip_code",
            "latitude", "longitude")
        incoming = old.unionByName(incoming)
    history_of(incoming).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def facilities_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each facility with the interval during which it was current: the extracts
    merged into the history that the last run left."""
    target = new_result(spark, "facilities_history", base_dir)
    earlier = earlier_result(spark, "facilities_history", base_dir)
    merged = merge_history(spark, earlier and f"{earlier}/table", read_table(spark, base_dir, "facilities"), f"{target}/table")
    announce(spark, target)
    return merged


CURRENT_FACILITIES_DUCKDB = """cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY extracted_at DESC) AS rn
                 FROM facilities WHERE facility_id <> 'Facility ID') WHERE rn = 1)"""

FACILITIES_CURRENT_SQL = f"""WITH {CURRENT_FACILITIES_DUCKDB}
SELECT facility_id, facility_name, description, address1, address2, city, state, zip_code, county_code,
       county, latitude, longitude, extracted_at FROM cur"""

FACILITIES_LOAD_AUDIT_SQL = """SELECT count(*) AS rows_read, count(*) FILTER (WHERE facility_id = 'Facility ID') AS rows_skipped,
  count(*) - count(*) FILTER (WHERE facility_id = 'Facility ID') AS rows_loaded, 0::BIGINT AS rows_rejected,
  count(*) - count(*) FILTER (WHERE facility_id = 'Facility ID')
    - count(DISTINCT facility_id) FILTER (WHERE facility_id <> 'Facility ID') AS rows_deleted,
  count(*) AS rows_committed FROM facilities"""

FACILITY_ZIP5_SQL = f"""WITH {CURRENT_FACILITIES_DUCKDB}
SELECT facility_id, zip_code, CASE WHEN regexp_full_match(substr(zip_code, 1, 5), '[0-9]{{5}}')
                                   THEN substr(zip_code, 1, 5) END AS zip5 FROM cur"""

CERTIFICATIONS_ORPHANS_SQL = """SELECT DISTINCT * FROM certifications c
WHERE NOT EXISTS (SELECT 1 FROM facilities f WHERE f.facility_id = c.facility_id AND f.facility_id <> 'Facility ID')"""

FACILITY_SERVICE_SUMMARY_SQL = f"""WITH {CURRENT_FACILITIES_DUCKDB},
c AS (SELECT DISTINCT * FROM certifications),
p AS (SELECT facility_id, count(DISTINCT CASE WHEN attribute_type <> 'Beds' THEN attribute_value END) AS services,
             sum(CASE WHEN attribute_type = 'Beds' THEN measure_value END) AS beds,
             bool_or(attribute_value = 'Emergency Department') AS has_er FROM c GROUP BY facility_id)
SELECT cur.facility_id, CAST(coalesce(services, 0) AS BIGINT) AS services, CAST(coalesce(beds, 0) AS BIGINT) AS beds,
       coalesce(has_er, false) AS has_er FROM cur LEFT JOIN p ON cur.facility_id = p.facility_id"""

FACILITIES_PER_ZIP_SQL = f"""WITH {CURRENT_FACILITIES_DUCKDB},
z AS (SELECT facility_id, CASE WHEN regexp_full_match(substr(zip_code, 1, 5), '[0-9]{{5}}')
                               THEN substr(zip_code, 1, 5) END AS zip5 FROM cur),
er AS (SELECT DISTINCT facility_id FROM certifications WHERE attribute_value = 'Emergency Department')
SELECT zip5, count(*) AS facilities, count(er.facility_id) AS er_facilities
FROM z LEFT JOIN er ON z.facility_id = er.facility_id WHERE zip5 IS NOT NULL GROUP BY zip5"""

ER_FACILITIES_DUCKDB = f"""{CURRENT_FACILITIES_DUCKDB},
er AS (SELECT facility_id, facility_name, longitude AS lon, latitude AS lat FROM cur
       WHERE facility_id IN (SELECT facility_id FROM certifications WHERE attribute_value = 'Emergency Department')
         AND latitude IS NOT NULL AND longitude IS NOT NULL)"""


def _haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    r = 6371008.8 / 1609.344
    return (f"2 * {r!r} * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


ER_FACILITIES_WITHIN_RADIUS_SQL = f"""WITH {ER_FACILITIES_DUCKDB},
d AS (SELECT facility_id, {_haversine_sql(str(PROBE_LON), str(PROBE_LAT), 'lon', 'lat')} AS distance_miles FROM er)
SELECT * FROM d WHERE distance_miles < 100"""

NEAREST_ER_FACILITY_SQL = f"""WITH {ER_FACILITIES_DUCKDB},
d AS (SELECT facility_id, facility_name, lon AS longitude, lat AS latitude,
             {_haversine_sql(str(PROBE_LON), str(PROBE_LAT), 'lon', 'lat')} AS distance_miles FROM er)
SELECT * FROM d WHERE distance_miles < 100 ORDER BY distance_miles, facility_id LIMIT 1"""

NEAREST_ER_PER_CALL_SQL = f"""WITH {ER_FACILITIES_DUCKDB},
calls AS (SELECT DISTINCT call_id, longitude, latitude FROM incident_calls WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
d AS (SELECT call_id, facility_id, {_haversine_sql('longitude', 'latitude', 'lon', 'lat')} AS distance_miles FROM calls, er),
r AS (SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY distance_miles, facility_id) AS rn FROM d WHERE distance_miles < 100)
SELECT call_id, facility_id, distance_miles FROM r WHERE rn = 1"""

FACILITIES_HISTORY_SQL = """WITH v AS (SELECT DISTINCT ON (facility_id, extracted_at) * FROM facilities WHERE facility_id <> 'Facility ID')
SELECT facility_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY facility_id ORDER BY extracted_at) AS valid_to,
       lead(extracted_at) OVER (PARTITION BY facility_id ORDER BY extracted_at) IS NULL AS is_current,
       facility_name, zip_code, latitude, longitude FROM v"""


def calls_per_zip_per_capita(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct emergency calls per ZIP and per thousand residents.  A call belongs
    to a ZIP when its zip text is exactly five digits."""
    calls = distinct_calls(spark, base_dir).filter(F.col("zip").rlike(r"^[0-9]{5}$")) \
        .select("call_id", F.col("zip").cast("int").alias("zip"))
    per = calls.groupBy("zip").agg(F.count_distinct("call_id").alias("calls"))
    pop = read_table(spark, base_dir, "zip_population").groupBy("zip").agg(F.max("zpop").alias("population")) \
        .filter(F.col("population").isNotNull() & (F.col("population") != 0))
    j = per.join(pop, "zip")
    return j.select("zip", "calls", F.col("population").cast("bigint"),
                    (F.col("calls") * F.lit(1000.0) / F.col("population")).alias("rate"))


CALLS_PER_ZIP_PER_CAPITA_SQL = """WITH c AS (SELECT DISTINCT call_id, CAST(zip AS INTEGER) AS zip FROM incident_calls
                                  WHERE regexp_full_match(zip, '[0-9]{5}')),
p AS (SELECT zip, max(zpop) AS population FROM zip_population GROUP BY zip
      HAVING max(zpop) IS NOT NULL AND max(zpop) <> 0)
SELECT c.zip, count(DISTINCT call_id) AS calls, p.population, count(DISTINCT call_id) * 1000.0 / p.population AS rate
FROM c JOIN p ON c.zip = p.zip GROUP BY c.zip, p.population"""


def zips_surely_without_er(spark: SparkSession, base_dir: str) -> DataFrame:
    """County and ZIP code of the places with health facilities that certainly have no emergency
    department.  A department whose county or ZIP code is unknown may be at any place that agrees
    with what is known of it."""
    places = latest_facilities(spark, base_dir, ["county", "zip_code"]).select("facility_id", "county", zip5("zip_code").alias("zip5"))
    departments = places.join(er_facility_ids(spark, base_dir), "facility_id", "left_semi")
    return surely_not_in(places.select("county", "zip5").dropna().distinct(), departments, ["county", "zip5"])


ZIPS_SURELY_WITHOUT_ER_SQL = f"""WITH current AS ({FACILITY_ZIP5_SQL}),
latest AS ({FACILITIES_CURRENT_SQL}),
place AS (SELECT l.facility_id, l.county, c.zip5 FROM latest l JOIN current c ON l.facility_id = c.facility_id),
er AS (SELECT DISTINCT county, zip5 FROM place WHERE facility_id IN
         (SELECT facility_id FROM certifications WHERE attribute_value = 'Emergency Department'))
SELECT DISTINCT p.county, p.zip5 FROM place p WHERE p.county IS NOT NULL AND p.zip5 IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM er WHERE (er.county IS NULL OR er.county = p.county) AND (er.zip5 IS NULL OR er.zip5 = p.zip5))"""
