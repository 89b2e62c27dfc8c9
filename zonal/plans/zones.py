"""ZIP area jobs: touching areas, neighbour lists, grid cells, populations,
emergency-department coverage gaps, hop distances and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.columns import zip5
from zonal.operators.containment import with_area
from zonal.operators.covering import greedy_cover
from zonal.operators.graph import bfs_hops, connected_components
from zonal.operators.polygons import adjacency_edges, grid_cells
from zonal.operators.proximity import nearest_in_rounds
from zonal.plans.facilities import er_facilities, er_facility_ids, latest_facilities
from zonal.plans.shipments import load_shipments
from zonal.session import run_dir
from zonal.sources.sinks import export_csv, publish
from zonal.sources.tables import read_table, table_path

KEY = "zcta5ce10"
GRID_SIZE = 0.85


def zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "zip_zones")


# Adjacency tables already computed in this application: version of the zone
# table -> stored location.
_STORED_EDGES: dict[tuple, str] = {}


def table_version(spark: SparkSession, path: str) -> tuple:
    """Identity of a stored table's content: qualified path, modification time,
    total size and file count, from the file system (works for any Hadoop path)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(p)
    summary = fs.getContentSummary(p)
    return (fs.makeQualified(p).toString(), status.getModificationTime(), summary.getLength(),
            summary.getFileCount())


def edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The touching pairs of ZIP areas, both directions.

    The adjacency depends only on the zone table, so it is computed once per
    version of that table within an application and stored in the work folder;
    later jobs read the stored table (as a database reuses a spatial index)."""
    version = (spark.sparkContext.applicationId, table_version(spark, table_path(base_dir, "zip_zones")))
    path = _STORED_EDGES.get(version)
    if path is None:
        path = run_dir(spark, "zone-edges")
        adjacency_edges(zones(spark, base_dir).select(KEY, "shape"), KEY, "shape") \
            .write.mode("overwrite").parquet(path)
        _STORED_EDGES[version] = path
    return spark.read.parquet(path)


def zip_adjacency_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered pair of distinct touching ZIP areas, both directions."""
    return edges(spark, base_dir)


def neighbor_lists(e: DataFrame) -> DataFrame:
    """Per area, its touching areas ascending, joined by ', '.  A list holds one
    area's neighbours, which the geometry bounds, not the table size."""
    return e.groupBy(F.col("src").alias("zip")).agg(
        F.array_join(F.array_sort(F.collect_set("dst")), ", ").alias("neighbors"))


def zip_neighbor_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbor_lists(edges(spark, base_dir))


def zone_grid_cells(spark: SparkSession, base_dir: str, size: float = GRID_SIZE) -> DataFrame:
    g = grid_cells(zones(spark, base_dir), KEY, "shape", size)
    return g.select(F.col(KEY).alias("zip"), F.col("cell_x").cast("bigint"), F.col("cell_y").cast("bigint"))


def zone_pop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area with the largest non-null population of its ZIP (NULL if none).
    Population rows are reduced to one per ZIP before the join, so duplicate ZIP rows
    never multiply areas."""
    pop = read_table(spark, base_dir, "zip_population").groupBy("zip").agg(F.max("zpop").alias("pop"))
    z = zones(spark, base_dir).select(F.col(KEY).alias("zip"), F.col(KEY).try_cast("int").alias("zip_num"))
    return z.join(pop, z["zip_num"] == pop["zip"], "left").select(z["zip"], F.col("pop").cast("bigint"))


def zone_populations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of areas with their populations, stored for later jobs."""
    return publish(zone_pop(spark, base_dir), "zone_populations", base_dir)


def served_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """ZIP codes (five digits) of current facilities with an emergency department,
    whatever their coordinates."""
    cur = latest_facilities(spark, base_dir, ["zip_code"]).select("facility_id", zip5("zip_code").alias("code"))
    return cur.join(er_facility_ids(spark, base_dir), "facility_id", "left_semi") \
        .filter(F.col("code").isNotNull()).select("code").distinct()


def uncovered(spark: SparkSession, base_dir: str, candidates: DataFrame) -> DataFrame:
    """Candidate areas whose code is not served and that touch no served area."""
    served = served_codes(spark, base_dir)
    e = edges(spark, base_dir)
    touching_served = e.join(served, e["src"] == served["code"], "left_semi").select(F.col("dst").alias("code"))
    covered = served.unionByName(touching_served).distinct()
    return candidates.join(covered, candidates["zip"] == covered["code"], "left_anti").select("zip").distinct()


def uncovered_facility_zips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas holding a current facility with no emergency department inside or in a
    touching area (membership by ZIP text)."""
    codes = latest_facilities(spark, base_dir, ["zip_code"]).select(zip5("zip_code").alias("code")).distinct()
    z = zones(spark, base_dir).select(F.col(KEY).alias("zip"))
    cand = z.join(codes, z["zip"] == codes["code"], "left_semi")
    return publish(uncovered(spark, base_dir, cand), "uncovered_facility_zips", base_dir, export_csv)


def uncovered_zips_in_range(spark: SparkSession, base_dir: str, lo: int = 10000, hi: int = 14975) -> DataFrame:
    """Areas with ``lo < code <= hi`` with no emergency department inside or in a
    touching area."""
    z = zones(spark, base_dir).select(F.col(KEY).alias("zip"))
    n = F.col("zip").try_cast("int")
    found = uncovered(spark, base_dir, z.filter((n > lo) & (n <= hi)))
    return publish(found, f"uncovered_zips_in_range/{lo}_{hi}", base_dir, export_csv)


def er_hops_per_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    z = zones(spark, base_dir).select(F.col(KEY).alias("zip"))
    served = served_codes(spark, base_dir)
    sources = z.join(served, z["zip"] == served["code"], "left_semi")
    return bfs_hops(z, edges(spark, base_dir), sources, key="zip", out="hops")


def zone_components(spark: SparkSession, base_dir: str) -> DataFrame:
    z = zones(spark, base_dir).select(F.col(KEY).alias("zip"))
    comp = connected_components(z, edges(spark, base_dir), key="zip")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("zip", "component", "component_size")


def er_distance_per_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area, the nearest emergency-department facility to its interior point."""
    z = zones(spark, base_dir).select(
        F.col(KEY).alias("zip"),
        F.col("intptlon10").try_cast("double").alias("plon"),
        F.col("intptlat10").try_cast("double").alias("plat"),
    )
    sites = er_facilities(spark, base_dir).select("facility_id", "lon", "lat")
    best = nearest_in_rounds(z, sites, ["zip"], "facility_id")
    return best.select("zip", "facility_id", "distance_miles")


def coverage_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every area with its population (NULL as 0) and whether an emergency
    department is inside it or in a touching area."""
    served = served_codes(spark, base_dir)
    e = edges(spark, base_dir)
    near = e.join(served, e["src"] == served["code"], "left_semi").select(F.col("dst").alias("code"))
    covered = served.unionByName(near).distinct().withColumn("covered", F.lit(True))
    z = zone_pop(spark, base_dir)
    return z.join(covered, z["zip"] == covered["code"], "left").select(
        "zip", F.coalesce(F.col("pop"), F.lit(0)).alias("pop"), F.coalesce("covered", F.lit(False)).alias("covered"))


def uncovered_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many areas and residents have no emergency department inside their ZIP area
    or a touching one: one row with totals and the uncovered share."""
    c = coverage_by_zone(spark, base_dir)
    a = c.agg(
        F.count(F.lit(1)).alias("zones"),
        F.count_if(~F.col("covered")).alias("zones_uncovered"),
        F.sum("pop").cast("bigint").alias("population"),
        F.sum(F.when(~F.col("covered"), F.col("pop")).otherwise(F.lit(0))).cast("bigint").alias("population_uncovered"),
    )
    share = F.when(F.col("population") > 0, F.col("population_uncovered") / F.col("population"))
    return a.select("*", share.alias("uncovered_share"))


def call_zip_from_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every emergency call with the ZIP area in which its position lies, to fill in missing ZIP codes
    and show wrong ones: ``agrees`` is NULL where the call names no ZIP or no area is found."""
    calls = read_table(spark, base_dir, "incident_calls").select("call_id", "zip", "longitude", "latitude").distinct()
    found = with_area(calls, "longitude", "latitude", zones(spark, base_dir), KEY, "shape")
    return found.select("call_id", "zip", "area", F.when(F.col("zip") != "", F.col("zip") == F.col("area")).alias("agrees"))


def er_site_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ZIP areas to equip with an emergency department, in which order, until all residents have
    one in their area or in a touching one.  The next area is always the one that newly reaches the
    most residents."""
    all_zones = zones(spark, base_dir).select(F.col(KEY).alias("zip"))
    people = zone_pop(spark, base_dir).filter("pop > 0").join(uncovered(spark, base_dir, all_zones), "zip", "left_semi")
    reach = edges(spark, base_dir).toDF("site", "place").union(all_zones.select("zip", "zip"))
    plan = greedy_cover(reach, people.select(F.col("zip").alias("place"), F.col("pop").alias("weight")))
    return publish(plan.select(F.col("place").alias("site"), F.col("site").alias("zip"), "gained", F.col("left").alias("uncovered")),
                   "er_site_plan", base_dir)


def dosage_versus_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dosage units per resident of each ZIP area beside those of the areas that touch it, taken
    together: a high ``ratio`` marks a local hot spot of drug supply.

    Shipments are summed per ZIP before any join, so a buyer with a tenth of all rows does no harm."""
    supplied = (load_shipments(spark, base_dir).groupBy(F.substring("buyer_zip", 1, 5).alias("zip"))
                .agg(F.sum("dosage_unit").cast("bigint").alias("dosage")))
    area = zone_pop(spark, base_dir).filter("pop > 0").join(supplied, "zip", "left").select(
        "zip", "pop", F.coalesce("dosage", F.lit(0)).cast("bigint").alias("dosage"))
    around = (edges(spark, base_dir).join(area.withColumnRenamed("zip", "dst"), "dst").groupBy(F.col("src").alias("zip"))
              .agg((F.sum("dosage").cast("double") / F.sum("pop")).alias("neighbor_rate")))
    rate = F.col("dosage").cast("double") / F.col("pop")
    return area.join(around, "zip", "left").select(
        "zip", "dosage", rate.alias("rate"), "neighbor_rate",
        F.when(F.col("neighbor_rate") != 0, rate / F.col("neighbor_rate")).alias("ratio"))
