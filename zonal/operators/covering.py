"""Choosing sites one after another so that each covers the most of what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonal.session import RoundState


def greedy_cover(covers: DataFrame, open_places: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """``place`` in the order (from 1), ``site``, ``gained`` and ``left`` (weight still open after it).

    ``covers``: ``site`` and the ``place`` it covers; ``open_places``: ``place`` and its ``weight``, above 0.  The
    next site is always the one that newly covers the most weight, the lowest of equal ones.

    The order need not be followed site by site.  A site's gain only changes when another covers
    one of its open places, so a site that leads at all of them is certain to be chosen with the gain
    it has now.  Each round settles all such sites at once, wherever they are; as gains never rise,
    sorting by gain gives the order in which they would have been chosen one by one."""
    state = RoundState()
    rest = state.keep(covers.join(open_places, "place").distinct())
    chosen = None
    for _ in range(max_rounds):
        if rest.isEmpty():
            break
        gains = rest.groupBy("site").agg(F.sum("weight").alias("gained"), F.count(F.lit(1)).alias("places"))
        ranked = rest.join(gains, "site")
        lead = ranked.groupBy("place").agg(F.min(F.struct((-F.col("gained")).alias("gain"), "site", "places")).alias("lead"))
        new = state.keep(lead.groupBy(F.col("lead.site").alias("site"), (-F.col("lead.gain")).alias("gained"), F.col("lead.places").alias("places"))
                         .count().filter("count = places").select("site", "gained"))
        chosen = new if chosen is None else chosen.unionByName(new)
        covered = rest.join(new, "site", "left_semi").select("place").distinct()
        rest = state.keep(rest.join(covered, "place", "left_anti"))
    else:
        raise RuntimeError(f"sites were not settled in {max_rounds} rounds")
    if chosen is None:
        return covers.select(F.lit(0).alias("place"), "site", F.lit(0).cast("long").alias("gained"), F.lit(0).cast("long").alias("left")).limit(0)
    # One window over all sites: at most one for each open place.
    order = Window.orderBy(F.desc("gained"), "site")
    total = F.sum("gained").over(Window.partitionBy())
    return chosen.select(F.row_number().over(order).alias("place"), "site", F.col("gained").cast("long"),
                         (total - F.sum("gained").over(order.rowsBetween(Window.unboundedPreceding, 0))).cast("long").alias("left"))
