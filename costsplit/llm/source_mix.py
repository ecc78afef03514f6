"""Mixing documents to target weights, by hierarchical budgets over a tree of sources.

The token budget flows down the tree (by default domain, language, source).
Siblings share their parent's budget by weight; what a small one cannot use
goes to its siblings first, because a parent only passes a shortage up when all
its children are exhausted. Each leaf then reads whole epochs of its documents
and a prefix of one more, each epoch in its own seeded order. All of it is
DataFrame work; a leaf of any size is cut by bucket sums, never sorted as one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costsplit.llm.work import WorkFolder

LEVELS = ("domain", "lang", "source")
WORD = r"[^\x20\x09-\x0D]+"
BUCKET_DOCUMENTS = 4096
BROADCAST_LEAVES = 50_000


def _weight(weights: Mapping[tuple[str, ...], float], path: Sequence[str]) -> Column:
    own = {key: float(value) for key, value in weights.items() if len(key) == len(path)}
    found = F.lit(1.0)
    for key, value in own.items():
        found = F.when(F.array(*[F.col(p) for p in path]) == F.array(*[F.lit(k) for k in key]), value).otherwise(found)
    return found


def leaf_budgets(
    supply: DataFrame, weights: Mapping[tuple[str, ...], float], budget: float, epochs: float = 1.0, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """``supply(*levels, tokens, ...)``, one row per leaf, with the ``budget`` that each leaf gets.

    ``weights`` maps a node's path to its weight among its siblings; others weigh
    1, and nodes of weight 0 get nothing. No leaf gets more than ``epochs``
    times its tokens. The budgets add up to ``budget`` unless every leaf is full.
    """
    levels = list(levels)
    open_path = F.lit(True)
    for depth in range(1, len(levels) + 1):
        open_path &= _weight(weights, levels[:depth]) > 0
    leaves = supply.withColumn("capacity", F.when(open_path, F.col("tokens") * F.lit(float(epochs))).otherwise(0.0))
    given = None
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[: depth - 1]
        nodes = leaves.where("capacity > 0").groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(weights, path))
        nodes = nodes.join(given, parent) if parent else nodes.withColumn("budget", F.lit(float(budget)))
        fullest = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), *path)
        filled = F.sum("capacity").over(fullest.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("capacity")
        waiting = F.sum("weight").over(fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("budget") - filled) / waiting)
        level = F.greatest(F.max("level").over(Window.partitionBy(*parent)), F.lit(0.0))
        given = nodes.select(*path, F.least("capacity", F.col("weight") * level).alias("budget"))
    return leaves.drop("capacity").join(given, levels, "left").fillna(0.0, ["budget"])


def mix_sources(
    docs: DataFrame,
    weights: Mapping[tuple[str, ...], float],
    domain: Column | None = None,
    share: float = 1.0,
    epochs: float = 1.0,
    seed: int = 0,
    levels: Sequence[str] = LEVELS,
    work: WorkFolder | None = None,
) -> DataFrame:
    """The chosen rows of ``docs``, once per epoch in which they are read, with ``n_words`` and ``epoch`` (from 1).

    The budget is ``share`` times all words of ``docs``. ``domain`` computes the
    first level where the table has no such column. A document is taken into the
    last, partial epoch of its leaf when at least half of it fits, so each leaf
    meets its budget to within half a document. Null levels count as the empty
    string and keep their null in the result; texts that are null or have no
    words are never chosen. Columns named ``n_words`` or ``epoch`` are replaced.
    """
    work = work or WorkFolder(docs.sparkSession, "source-mix")
    path = [f"mix_{name}" for name in levels]
    columns = [c for c in docs.columns if c not in ("n_words", "epoch")]
    values = [domain if name == "domain" and domain is not None else F.col(name) for name in levels]
    keyed = docs.select(*columns, *[F.coalesce(v.cast("string"), F.lit("")).alias(p) for v, p in zip(values, path, strict=True)])
    keyed = keyed.withColumn("n_words", F.regexp_count("text", F.lit(WORD)).cast("long"))
    rows = work.save(keyed.where("n_words > 0").select("doc_id", "n_words", *path), "rows")

    supply = rows.groupBy(*path).agg(F.sum("n_words").alias("tokens"), F.count("*").alias("documents"))
    total = rows.agg(F.sum("n_words")).first()[0] or 0
    plan = leaf_budgets(supply, weights, share * total, epochs, path)
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = plan.select(
        *path,
        whole.cast("int").alias("whole"),
        (F.col("budget") - whole * F.col("tokens")).alias("rest"),
        F.ceil(F.col("documents") / BUCKET_DOCUMENTS).alias("buckets"),
    )
    plan = work.save(plan, "plan")

    def placed(frame: DataFrame, leaves: DataFrame) -> DataFrame:
        """Each row with its leaf's plan and its place in the leaf's partial epoch."""
        joined = frame.join(leaves, path)
        order = F.xxhash64(F.lit(seed), "whole", "doc_id")
        return joined.withColumn("order", order).withColumn("bucket", F.pmod("order", "buckets"))

    leaves = F.broadcast(plan) if plan.count() <= BROADCAST_LEAVES else plan
    sums = placed(rows, leaves).groupBy(*path, "rest", "bucket").agg(F.sum("n_words").alias("held"))
    upto = F.sum("held").over(Window.partitionBy(*path).orderBy("bucket"))
    cut = sums.withColumn("before", upto - F.col("held")).where("before <= rest")
    cut = cut.groupBy(*path).agg(F.max(F.struct("bucket", "before")).alias("cut")).select(*path, "cut.*").withColumnRenamed("bucket", "cut_bucket")
    last = placed(rows, leaves).join(cut, path).where("bucket = cut_bucket")
    running = F.sum("n_words").over(Window.partitionBy(*path).orderBy("order", "doc_id"))
    last = last.withColumn("middle", F.col("before") + running - F.col("n_words") / 2).where("middle <= rest")
    last = last.groupBy(*path).agg(F.max(F.struct("order", "doc_id")).alias("last"))
    final = work.save(plan.join(cut.drop("before"), path, "left").join(last, path, "left"), "cut")

    leaves = F.broadcast(final) if final.count() <= BROADCAST_LEAVES else final
    inside = (F.col("bucket") < F.col("cut_bucket")) | (
        (F.col("bucket") == F.col("cut_bucket")) & (F.struct("order", "doc_id") <= F.col("last"))
    )
    copies = F.col("whole") + F.coalesce(inside, F.lit(False)).cast("int")
    chosen = placed(keyed.where("n_words > 0"), leaves).withColumn("copies", copies).where("copies > 0")
    return chosen.select(*columns, "n_words", F.explode(F.sequence(F.lit(1), "copies")).alias("epoch"))
