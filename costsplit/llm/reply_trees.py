"""Training conversations from trees of replies.

Self-joins on doubling distances enumerate every path from a leaf to its root,
so a thread of a thousand turns takes ten joins. Branches of a tree are ranked
by the sum of their messages' scores, and each chosen one becomes a single
conversation with a loss mask over the assistant's texts. All of it is DataFrame
work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costsplit.llm.work import WorkFolder

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Put one more backslash into anything that could start a marker: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def paths_to_leaves(messages: DataFrame, work: WorkFolder) -> DataFrame:
    """``tree, leaf, node, above``: every message on the way from each leaf to its root, ``above`` steps from the leaf.

    ``messages`` has ``tree, node, parent``. A message whose parent is null or
    missing is a root. Raises ``ValueError`` when replies form a circle.
    """
    nodes = messages.select("tree", "node", "parent")
    answered = nodes.select("tree", F.col("parent").alias("node")).where("node IS NOT NULL").distinct()
    leaves = nodes.join(answered, ["tree", "node"], "left_anti")
    paths = work.save(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above")), "paths")
    known = nodes.select("tree", F.col("node").alias("parent"))
    jumps = work.save(nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up")), "jumps")
    distance, count = 1, messages.count()
    while jumps.take(1):
        if distance > count:
            raise ValueError("a message is among its own ancestors")
        higher = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), (F.col("above") + distance).alias("above"))
        paths = work.save(paths.union(higher), "paths")
        onward = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        jumps = work.save(jumps.join(onward, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")), "jumps")
        work.drop("paths", keep_last=True)
        work.drop("jumps", keep_last=True)
        distance *= 2
    return paths


def format_reply_trees(messages: DataFrame, branches: int | None = None, work: WorkFolder | None = None) -> DataFrame:
    """``tree, branch, score, parts``: one conversation for each of a tree's best paths.

    ``messages`` has ``tree, node, parent, role, text, score``; ``tree`` and
    ``node`` identify a message. ``branch`` ranks the tree's paths from 1 by
    falling score, ties by leaf; with ``branches`` only so many are kept.
    ``parts`` are pieces of text in order, each with ``loss``, which is true for
    the assistant's texts alone; joined, they are the formatted conversation.
    Null texts and roles count as empty, null scores as 0.
    """
    work = work or WorkFolder(messages.sparkSession, "reply-trees")
    paths = paths_to_leaves(messages, work).join(messages.drop("parent"), ["tree", "node"])
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct((-F.col("above")).alias("place"), role.alias("role"), text.alias("text"))
    if branches is not None:
        scores = paths.groupBy("tree", "leaf").agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("total"))
        rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "leaf"))
        paths = paths.join(scores.withColumn("rank", rank).where(F.col("rank") <= branches).select("tree", "leaf"), ["tree", "leaf"])
    talks = paths.groupBy("tree", "leaf").agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("score"), F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column) -> Column:
        def piece(value: Column, loss: Column) -> Column:
            return F.struct(value.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))
        return F.array(piece(head, F.lit(False)), piece(escape(t["text"]), t["role"] == "assistant"), piece(F.lit(END), F.lit(False)))

    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    return talks.select("tree", rank.alias("branch"), "score", F.flatten(F.transform("turns", pieces)).alias("parts"))


def formatted_text(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def loss_text(parts: Column) -> Column:
    """The original texts under the loss mask, joined."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    turns = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda t: t != "")

    def parse(turn: Column) -> Column:
        halves = F.split(F.substring(turn, len(TURN) + 1, 2**31 - 1), r"<\|text\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(turns, parse)
