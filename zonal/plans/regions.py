"""Merging small ZIP areas with their neighbours.

Two jobs over the touching graph of ZIP areas and their populations:

* :func:`absorb_small_neighbors` -- the greedy merge as a sequential procedure would
  run it: taking areas in ascending code order, an area not yet absorbed pairs with
  each touching area below the average population.  The sequential order reduces
  to a recurrence (an area is *active* unless it is small and touches an active
  area with a lower code), which is solved in rounds of joins; the rounds are
  bounded by the longest ascending chain of small areas.
* :func:`merge_regions` -- the stated goal: disjoint contiguous regions, each above
  the average population where possible, by Boruvka-style contraction: every small
  region points at its smallest neighbour, chains are resolved by pointer jumping,
  and regions reaching the same root merge.

Both fail rather than return a partial answer when their round limit is hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.operators.graph import _ensure_checkpoint_dir, resolve_roots
from zonal.operators.keys import update_by_key
from zonal.operators.outlines import dissolved
from zonal.plans.zones import KEY, neighbor_lists, zone_pop, zones
from zonal.plans.zones import edges as zone_edges
from zonal.session import RoundState, materialize
from zonal.sources.sinks import announce, new_result
from zonal.sources.tables import read_table


def average_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """T: mean zpop over all non-null population rows (duplicates and zeros count),
    truncated toward zero, as a one-row DataFrame."""
    pop = read_table(spark, base_dir, "zip_population")
    return pop.agg(F.avg("zpop").alias("a")).select(
        F.when(F.col("a") >= 0, F.floor("a")).otherwise(F.ceil("a")).cast("bigint").alias("T"))


def threshold_value(spark: SparkSession, base_dir: str) -> int | None:
    row = average_population(spark, base_dir).first()
    return None if row is None else row["T"]


def _decide_step(state: DataFrame, lower: DataFrame) -> DataFrame:
    """Decide the undecided areas whose lower neighbours allow it: one active lower
    neighbour makes an area inactive, all lower neighbours inactive make it active."""
    pending = state.filter(F.col("active").isNull()).select("zip")
    looks = lower.join(pending, "zip", "left_semi").join(
        state.select(F.col("zip").alias("lo"), F.col("active").alias("lo_active")), "lo")
    decided = looks.groupBy("zip").agg(
        F.max(F.coalesce(F.col("lo_active"), F.lit(False))).alias("any_active"),
        F.count_if(F.col("lo_active").isNull() | F.col("lo_active")).alias("not_inactive"),
    ).select(
        "zip",
        F.when(F.col("any_active"), F.lit(False)).when(F.col("not_inactive") == 0, F.lit(True)).alias("new"),
    )
    return state.join(decided, "zip", "left").select(
        "zip", "pop", "small", F.coalesce("active", "new").alias("active"))


def active_areas(nodes: DataFrame, e: DataFrame, threshold: int, max_rounds: int = 100000,
                 steps_per_round: int = 2) -> DataFrame:
    """``(zip, pop, small, active)`` for every area.

    An area is active unless it is small and touches an active area with a lower
    code.  Non-small areas and small areas without lower neighbours are decided
    first; then each step decides the small areas whose lower neighbours are
    decided enough (one active makes it inactive; all inactive make it active).
    ``steps_per_round`` steps run in one plan between stored states, which halves
    the checkpoints while keeping plans short.
    """
    spark = nodes.sparkSession
    _ensure_checkpoint_dir(spark)
    small = F.col("pop").isNotNull() & (F.col("pop") < F.lit(threshold))
    n = nodes.withColumn("small", small)
    lower = e.filter(F.col("dst") < F.col("src")).select(F.col("src").alias("zip"), F.col("dst").alias("lo")) \
        .transform(materialize)
    rounds = RoundState()
    has_lower = lower.select("zip").distinct().withColumn("has_lower", F.lit(True))
    state = n.join(has_lower, "zip", "left").select(
        "zip", "pop", "small",
        F.when(~F.col("small") | F.col("has_lower").isNull(), F.lit(True)).alias("active"),
    ).transform(rounds.keep)
    for _ in range(max_rounds):
        if state.filter(F.col("active").isNull()).isEmpty():
            return state
        for _ in range(steps_per_round):
            state = _decide_step(state, lower)
        state = state.transform(rounds.keep)
    raise RuntimeError(f"greedy merge did not finish in {max_rounds} rounds")


def absorb_pairs(nodes: DataFrame, e: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """(state, pairs) of the greedy merge over ``nodes (zip, pop)`` and symmetric
    ``edges (src, dst)``: pairs are the edges from an active area to a small one."""
    state = active_areas(nodes, e, threshold)
    act = state.filter("active").select(F.col("zip").alias("src"))
    sm = state.filter("small").select(F.col("zip").alias("dst"))
    pairs = e.join(act, "src", "left_semi").join(sm, "dst", "left_semi") \
        .select(F.col("src").alias("zip"), F.col("dst").alias("absorbed"))
    return state, pairs


def absorb_report(state: DataFrame, pairs: DataFrame, e: DataFrame, threshold: int) -> DataFrame:
    """Areas ending above ``threshold`` with their neighbour lists.  Each pairing
    overwrites the area's population with its own plus the absorbed area's, so the
    last (highest-code) absorbed area decides."""
    pops = state.select(F.col("zip").alias("absorbed"), F.col("pop").alias("bpop"))
    last = pairs.groupBy("zip").agg(F.max("absorbed").alias("absorbed")).join(pops, "absorbed")
    final = state.join(last, "zip", "left").select(
        "zip",
        F.when(F.col("absorbed").isNotNull(), F.coalesce(F.col("pop"), F.lit(0)) + F.col("bpop"))
        .otherwise(F.col("pop")).cast("bigint").alias("final"),
    )
    lists = neighbor_lists(e)
    out = final.join(lists, "zip").filter(F.col("final").isNotNull() & (F.col("final") > F.lit(threshold)))
    return out.select("zip", F.col("final").alias("pop"), "neighbors", F.lit(threshold).cast("bigint").alias("aver"))


def _absorption(spark: SparkSession, base_dir: str):
    T = threshold_value(spark, base_dir)
    if T is None:
        raise ValueError("the population table has no population values")
    e = zone_edges(spark, base_dir)
    state, pairs = absorb_pairs(zone_pop(spark, base_dir), e, T)
    return state, pairs, e, T


def absorb_small_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs (zip, absorbed): an active area and a touching area below average.  The neighbour lists
    and the merged populations are stored beside them."""
    target = new_result(spark, "absorb_small_neighbors", base_dir)
    write_absorption(spark, base_dir, target)
    announce(spark, target)
    return spark.read.parquet(f"{target}/pairs")


def absorb_small_neighbors_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas ending above the average population, with their neighbour lists."""
    state, pairs, e, T = _absorption(spark, base_dir)
    return absorb_report(state, pairs, e, T)


def contract_regions(nodes: DataFrame, e: DataFrame, threshold: int, max_rounds: int = 64) -> tuple[DataFrame, int]:
    """Membership ``(zip, region_id)`` after merging, and the number of rounds.

    Regions start as single areas.  Each round every region with population at most
    ``threshold`` that touches another points at the touching region with the least
    (population, id); of two regions pointing at each other the lower id points
    nowhere; pointer chains are resolved to their roots and all regions reaching a
    root merge, taking the lowest member code as id.
    """
    spark = nodes.sparkSession
    _ensure_checkpoint_dir(spark)
    pops = nodes.select("zip", F.coalesce(F.col("pop"), F.lit(0)).cast("bigint").alias("pop")).transform(materialize)
    member = pops.select("zip", F.col("zip").alias("rid")).transform(materialize)
    node_edges = e.select("src", "dst").transform(materialize)
    state = RoundState()
    for rounds in range(max_rounds + 1):
        regions = member.join(pops, "zip").groupBy("rid").agg(F.sum("pop").alias("rpop"))
        m1 = member.select(F.col("zip").alias("src"), F.col("rid").alias("a"))
        m2 = member.select(F.col("zip").alias("dst"), F.col("rid").alias("b"))
        redges = node_edges.join(m1, "src").join(m2, "dst").filter(F.col("a") != F.col("b")) \
            .select("a", "b").distinct()
        nb = redges.join(regions.select(F.col("rid").alias("b"), F.col("rpop").alias("bpop")), "b")
        small = regions.filter(F.col("rpop") <= F.lit(threshold)).select(F.col("rid").alias("a"))
        choice = nb.join(small, "a", "left_semi").groupBy("a").agg(
            F.min(F.struct("bpop", "b")).alias("c")).select(F.col("a").alias("v"), F.col("c.b").alias("p")) \
            .transform(state.keep)
        if choice.isEmpty():
            return member, rounds
        if rounds == max_rounds:
            raise RuntimeError(f"region merge did not finish in {max_rounds} rounds")
        back = choice.select(F.col("v").alias("p"), F.col("p").alias("v"))
        mutual_low = choice.join(back, ["v", "p"], "left_semi").filter(F.col("v") < F.col("p")).select("v")
        parent = choice.join(mutual_low.withColumn("drop", F.lit(True)), "v", "left") \
            .select("v", F.when(F.col("drop").isNull(), F.col("p")).alias("p"))
        all_regions = regions.select(F.col("rid").alias("v")).join(parent, "v", "left")
        roots = resolve_roots(all_regions)
        new_id = roots.groupBy("r").agg(F.min("v").alias("nid"))
        remap = roots.join(new_id, "r").select(F.col("v").alias("rid"), "nid")
        member = member.join(remap, "rid").select("zip", F.col("nid").alias("rid")).transform(state.keep)
    raise RuntimeError(f"region merge did not finish in {max_rounds} rounds")


def region_table(nodes: DataFrame, e: DataFrame, threshold: int) -> tuple[DataFrame, int]:
    """``(zip, region_id, region_pop, members, meets_threshold)`` and the rounds."""
    member, rounds = contract_regions(nodes, e, threshold)
    pops = nodes.select("zip", F.coalesce(F.col("pop"), F.lit(0)).alias("pop"))
    rp = member.join(pops, "zip").groupBy("rid").agg(F.sum("pop").cast("bigint").alias("region_pop"),
                                                     F.count(F.lit(1)).alias("members"))
    out = member.join(rp, "rid").select(
        "zip", F.col("rid").alias("region_id"), "region_pop", "members",
        (F.col("region_pop") > F.lit(threshold)).alias("meets_threshold"))
    return out, rounds


def regions_of(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int, int]:
    T = threshold_value(spark, base_dir)
    if T is None:
        raise ValueError("the population table has no population values")
    out, rounds = region_table(zone_pop(spark, base_dir), zone_edges(spark, base_dir), T)
    return out, rounds, T


def merge_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's region, the region's population and whether it passes.  The number of rounds that
    the merge took is stored beside them."""
    target = new_result(spark, "merge_regions", base_dir)
    write_regions(spark, base_dir, target)
    announce(spark, target)
    return spark.read.parquet(f"{target}/regions").select("zip", "region_id", "region_pop", "meets_threshold")


def region_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per region: members, population, whether it passes."""
    r = regions_of(spark, base_dir)[0]
    return r.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("members"), F.first("region_pop").alias("region_pop"),
        F.first("meets_threshold").alias("meets_threshold"))


def region_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outline of every merged region, with the borders between its areas dissolved, the numbers of
    its separate parts and holes, and its area in square degrees."""
    member = regions_of(spark, base_dir)[0].select("zip", "region_id")
    areas = zones(spark, base_dir).select(F.col(KEY).alias("zip"), "shape").join(member, "zip")
    return dissolved(areas.select("region_id", "shape"), "region_id", "shape")


def write_absorption(spark: SparkSession, base_dir: str, target: str) -> None:
    """Run the greedy merge and write its tables: the neighbour list of every area
    (``target/neighbors``), the pairs (``target/pairs``) and the area populations
    with the merged values written back by key (``target/populations``)."""
    state, pairs, e, T = _absorption(spark, base_dir)
    lists = state.select("zip").join(neighbor_lists(e), "zip", "left")
    lists.fillna("", "neighbors").write.mode("overwrite").parquet(f"{target}/neighbors")
    pairs.write.mode("overwrite").parquet(f"{target}/pairs")
    pops = state.select(F.col("zip").alias("absorbed"), F.col("pop").alias("bpop"))
    last = pairs.groupBy("zip").agg(F.max("absorbed").alias("absorbed")).join(pops, "absorbed")
    merged = last.join(state.select("zip", "pop"), "zip").select(
        "zip", (F.coalesce(F.col("pop"), F.lit(0)) + F.col("bpop")).cast("bigint").alias("pop"))
    update_by_key(zone_pop(spark, base_dir), merged, ["zip"]).write.mode("overwrite").parquet(f"{target}/populations")


def write_regions(spark: SparkSession, base_dir: str, target: str) -> int:
    """Run the region merge, write the membership table (``target/regions``) and a
    run record with the round count and threshold (``target/run``); returns the
    round count."""
    out, rounds, T = regions_of(spark, base_dir)
    out.write.mode("overwrite").parquet(f"{target}/regions")
    spark.createDataFrame([(rounds, T)], "rounds int, threshold bigint").write.mode("overwrite").parquet(f"{target}/run")
    return rounds
