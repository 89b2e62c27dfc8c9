"""Iterative graph operators over edge DataFrames ``(src, dst)``.

Each round is a few distributed joins; the driver only learns a convergence count.
Round state is persisted every round and reliably checkpointed to the session's
checkpoint folder every few rounds (:class:`zonal.session.RoundState`), so lineage
stays short and a lost executor only costs the rounds since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.session import RoundState, materialize, work_dir


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark))


def bfs_hops(nodes: DataFrame, edges: DataFrame, sources: DataFrame, key: str = "node",
             out: str = "hops", max_rounds: int = 100000) -> DataFrame:
    """Fewest edges from any source to each node (0 for sources, NULL when
    unreachable).  One frontier expansion per round."""
    spark = nodes.sparkSession
    _ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst").transform(materialize)
    state = RoundState()
    frontier = state.keep(sources.select(F.col(key).alias("v")).distinct())
    # Each level is stored once; the visited set is the union of the stored levels.
    levels = [frontier.withColumn("h", F.lit(0))]
    level = 0
    while level < max_rounds:
        reached = edges.join(frontier, edges["src"] == frontier["v"]).select(F.col("dst").alias("v")).distinct()
        seen = levels[0].select("v")
        for lv in levels[1:]:
            seen = seen.unionByName(lv.select("v"))
        new = state.keep(reached.join(seen, "v", "left_anti"))
        if new.isEmpty():
            break
        level += 1
        levels.append(new.withColumn("h", F.lit(level)))
        frontier = new
    else:
        raise RuntimeError(f"breadth-first search did not finish in {max_rounds} rounds")
    visited = levels[0]
    for lv in levels[1:]:
        visited = visited.unionByName(lv)
    return nodes.select(F.col(key).alias("v")).join(visited, "v", "left").select(
        F.col("v").alias(key), F.col("h").cast("int").alias(out))


def connected_components(nodes: DataFrame, edges: DataFrame, key: str = "node",
                         max_rounds: int = 1000) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Every node points at the root of its tree (initially itself).  Each round, every
    root whose tree touches a tree with a smaller root hooks onto the smallest such
    root, then pointers are shortened by pointer jumping until every node points at
    a root again.  Roots only decrease and pointers never form cycles, so when no
    tree touches a smaller one, each component is one tree rooted at its minimum.
    Trees merge along whole frontiers at once, so a long path does not cost one
    round per hop.
    """
    spark = nodes.sparkSession
    _ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst").transform(materialize)
    state = RoundState()
    parent = state.keep(nodes.select(F.col(key).alias("v")).distinct().withColumn("p", F.col("v")))
    for _ in range(max_rounds):
        ps = parent.select(F.col("v").alias("src"), F.col("p").alias("ps"))
        pd = parent.select(F.col("v").alias("dst"), F.col("p").alias("pd"))
        hooks = (edges.join(ps, "src").join(pd, "dst").filter(F.col("ps") < F.col("pd"))
                 .groupBy(F.col("pd").alias("v")).agg(F.min("ps").alias("m"))).transform(state.keep)
        if hooks.isEmpty():
            return parent.select(F.col("v").alias(key), F.col("p").alias("component"))
        hooked = parent.join(hooks, "v", "left").select("v", F.least("p", F.coalesce("m", "p")).alias("p"))
        roots = resolve_roots(hooked.select("v", F.when(F.col("p") != F.col("v"), F.col("p")).alias("p")))
        parent = roots.select("v", F.col("r").alias("p"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def _jump(cur: DataFrame) -> DataFrame:
    look = cur.select(F.col("v").alias("rv"), F.col("r").alias("rr"))
    return cur.join(look, cur["r"] == look["rv"], "left").select("v", F.coalesce("rr", "r").alias("r"))


def resolve_roots(parent: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow ``(v, p)`` pointers (``p`` NULL at a root) to the root of each chain by
    pointer jumping: each jump replaces a pointer by its pointer's pointer, so a
    chain of length n needs about log2(n) jumps.  Two jumps run in one plan between
    stored states.  Pointers must form no cycles."""
    state = RoundState()
    cur = parent.select("v", F.coalesce("p", "v").alias("r")).transform(state.keep)
    for _ in range(max_rounds):
        nxt = _jump(_jump(cur)).transform(state.keep)
        changed = nxt.join(cur.select("v", F.col("r").alias("old")), "v").filter(F.col("r") != F.col("old")) \
            .limit(1).count()
        cur = nxt
        if changed == 0:
            return cur
    raise RuntimeError(f"pointer chains did not resolve in {max_rounds} rounds")
