"""Reply trees as training conversations: the best branches, each formatted as one text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.session import materialize

#: Marks of the template.  All begin with ``<|``, which no escaped text contains.
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def turns_as_tree(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """A table of plain conversations as reply trees: each row answers the one before it.
    Rows with equal or null turns are ordered by role and text."""
    order = Window.partitionBy(conversation).orderBy(turn, "role", "text")
    return turns.select(F.col(conversation).alias("tree"), F.row_number().over(order).cast("long").alias("message"),
                        "role", "text", F.lit(0.0).alias("score")).withColumn("parent", F.col("message") - 1)


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` root-to-leaf paths of each tree by mean score, a row for each message on
    them: ``tree``, ``branch`` (rank from 1), ``leaf``, ``message`` and ``up`` (steps from the
    leaf).

    Self-joins find the ancestors 1, 2, 4, ... steps up in turn, so a path of n messages takes
    about log2(n) rounds.  A message whose parent is null or absent is a root; of equal
    scores the smaller leaf ranks first.  ValueError where messages answer in a circle."""
    nodes = materialize(messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score")))
    known = nodes.select("tree", F.col("message").alias("parent"))
    hops = materialize(nodes.join(known, ["tree", "parent"], "left_semi").select("tree", "message", F.col("parent").alias("above")))
    leaves = nodes.join(hops.select("tree", F.col("above").alias("message")), ["tree", "message"], "left_anti")
    paths = materialize(leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("up")))
    step, most = 1, nodes.count()
    parts = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        higher = materialize(paths.join(hops, ["tree", "message"]).select(
            "tree", "leaf", F.col("above").alias("message"), (F.col("up") + step).alias("up")))
        if higher.isEmpty():
            break
        if step > most:
            raise ValueError("messages answer each other in a circle")
        paths = paths.unionByName(higher).coalesce(parts)  # or each round would double their number
        hops = materialize(hops.join(hops.select("tree", F.col("message").alias("above"), F.col("above").alias("top")),
                                     ["tree", "above"]).select("tree", "message", F.col("top").alias("above")))
        step *= 2
    scores = paths.join(nodes.select("tree", "message", "score"), ["tree", "message"]).groupBy("tree", "leaf").agg(
        F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = scores.withColumn("branch", rank).filter(F.col("branch") <= best).select("tree", "leaf", "branch")
    return paths.join(chosen, ["tree", "leaf"])


def format_branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """Each chosen branch of ``messages`` (tree, message, parent, role, text, score) as one text:
    ``tree``, ``branch``, ``formatted`` and ``loss``, the parts that a model is to learn
    (``start`` from 1 and ``length``, in characters): the assistant's texts.

    Marks inside texts and roles are escaped and come back by :func:`read_back`.  Null roles
    and texts are empty.  ``message`` is unique in a tree."""
    rows = branches(messages, best).join(messages.select("tree", "message", "role", "text"), ["tree", "message"])
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(ROLE), role, F.lit(TEXT))
    rows = rows.withColumns({"head": head, "body": text, "from": -F.col("up")})
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("tree", "branch").orderBy("from").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0)) + F.char_length("head") + 1
    turn = F.struct("from", "piece", start.cast("int").alias("start"), F.char_length("body").alias("length"), "role")
    turns = rows.withColumn("turn", turn).groupBy("tree", "branch").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    learned = F.filter("turns", lambda t: (t["role"] == "assistant") & (t["length"] > 0))
    return turns.select("tree", "branch", F.array_join("turns.piece", "").alias("formatted"), F.transform(
        learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role and text, as they were) and ``learned`` (all text under
    the loss marks, as it was)."""
    pieces = F.filter(F.split("formatted", r"<\|end\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        parts = F.split(F.substr(piece, F.lit(len(ROLE) + 1)), r"<\|text\|>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    learned = F.transform("loss", lambda s: unescape(F.substr("formatted", s["start"], s["length"])))
    return formatted.withColumns({"turns": F.transform(pieces, turn), "learned": F.array_join(learned, "")})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) formatted, read back and summed up, a row
    for each."""
    back = read_back(format_branches(turns_as_tree(turns)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
