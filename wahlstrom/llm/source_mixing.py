"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of times the mix takes it. Of all rates that give
every source its target number of words, entropy balancing takes those nearest to one in relative
entropy. They have the form ``exp(tilt * size)``, with one tilt per source and an upper limit, and
the tilts solve a convex dual problem, here by Newton steps that Spark aggregates. The rates are then
rounded to copies.

A rate depends only on the source and size of a document, so the steps run over counts of documents
by source and size. Their number is bounded by the length of the longest text, not by the corpus.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.sources.files import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: A source counts as solved when its words are within this share of the target.
TOLERANCE = 1e-6
MOST_STEPS = 60
#: A size that very many documents of a source share is ranked in this many parts.
RANK_PARTS = 1024


def word_count(text_col: str) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (one row per source: ``source_key``, ``source_size``) with the ``target`` words of each.

    Sources in the order of their keys take the weights in turn and share all words by them. No
    target exceeds ``most_copies`` times its source; what is above is shared anew by weight. That
    ends at one level: sources with little room per weight get their limit, the others the level
    times their weight.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy("source_key")) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1)
    limited = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(most_copies))
        .withColumn("room", F.col("limit") / F.col("weight"))
    )
    by_room = Window.orderBy("room", "source_key")
    spent = F.coalesce(F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = limited.withColumn("level", (F.sum("source_size").over(everything) - spent) / sharing)
    # The first source that stays under its limit fixes the level for itself and all after it.
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"]
    return levels.select("source_key", "source_size", F.least("limit", F.coalesce(level * F.col("weight"), "limit")).alias("target"))


def solve_tilts(cells: DataFrame, targets: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Tilt per source, from the number ``n`` of documents by ``source_key`` and ``size``.

    Newton steps on the logarithm of the words taken, which grow with the tilt. Every step narrows a
    bracket around the solution; a step that leaves it is replaced by its middle. Sizes count in
    means of their source. A source at its limit needs no tilt (NULL): all its rates are the limit.
    The state has one row per source and is checkpointed at each step.
    """
    means = cells.groupBy("source_key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean_size"))
    solvable = (F.col("target") > 0) & (F.col("target") < F.col("source_size") * float(most_copies) * (1 - TOLERANCE))
    state = targets.join(means, "source_key").select(
        "source_key",
        "target",
        "mean_size",
        F.when(solvable, 0.0).alias("tilt"),
        F.lit(-1e4).alias("low"),
        (F.log(F.lit(float(most_copies))) * F.col("mean_size") + 1).alias("high"),
        (~solvable).alias("solved"),
    ).checkpoint()
    for _ in range(MOST_STEPS):
        if state.where(~F.col("solved")).isEmpty():
            break
        relative = F.col("size") / F.col("mean_size")
        rate = F.exp(F.col("tilt") * relative)
        words = F.col("n") * F.col("size")
        sums = (
            cells.join(state.where(~F.col("solved")), "source_key")
            .groupBy("source_key")
            .agg(
                F.sum(words * F.least(rate, F.lit(float(most_copies)))).alias("taken"),
                F.sum(F.when(rate < most_copies, words * relative * rate).otherwise(0.0)).alias("slope"),
            )
        )
        excess = F.log(F.col("taken") / F.col("target"))
        low = F.when(excess < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(excess < 0, F.col("high")).otherwise(F.col("tilt"))
        step = F.col("tilt") - excess * F.col("taken") / F.nullif("slope", F.lit(0.0))
        moved = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        done = F.col("solved") | (F.abs(excess) <= TOLERANCE)
        state = (
            state.join(sums, "source_key", "left")
            .select(
                "source_key",
                "target",
                "mean_size",
                F.when(done, F.col("tilt")).otherwise(moved).alias("tilt"),
                F.when(done, F.col("low")).otherwise(low).alias("low"),
                F.when(done, F.col("high")).otherwise(high).alias("high"),
                done.alias("solved"),
            )
            .checkpoint()
        )
    return state.select("source_key", "target", "mean_size", "tilt")


def round_copies(cells: DataFrame, tilts: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Copies ``copies`` that all documents of a source and size get together.

    From the longest size to the shortest, each takes the copies that bring the words so far nearest
    to what the rates ask for, so short documents even out what long ones leave. One task handles
    the sizes of one source, whose number the longest text bounds.
    """

    def one_source(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ascending=False)
        wanted = taken = 0.0
        copies = []
        for size, n, rate in zip(rows["size"], rows["n"], rows["rate"], strict=True):
            wanted += size * n * rate
            copies.append(min(most_copies * n, max(0, round((wanted - taken) / size))) if size else n)
            taken += size * copies[-1]
        return rows[["source_key", "size", "n"]].assign(copies=copies)

    rate = F.least(F.exp(F.col("tilt") * F.col("size") / F.col("mean_size")), F.lit(float(most_copies)))
    limit = F.when(F.col("target") > 0, float(most_copies)).otherwise(0.0)
    rated = cells.join(tilts, "source_key").select("source_key", "size", "n", F.coalesce(F.when(F.col("tilt").isNotNull(), rate), limit).alias("rate"))
    return rated.groupBy("source_key").applyInPandas(one_source, "source_key string, size long, n long, copies long")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most_copies: int = MOST_COPIES,
) -> DataFrame:
    """``docs`` with ``mix``: ``size``, ``source_size``, ``target`` and ``copies`` of each row.

    A document without words takes no part in the targets and has one copy. Documents of one source
    and size share their copies evenly, in an order drawn from the id, so reruns agree. NULL is a
    source of its own, after all others. Repeated rows count as documents of their own. A column
    already called ``mix`` is replaced.
    """
    session.checkpoint_dir(docs.sparkSession)
    order = F.xxhash64(id_col)
    keyed = (
        docs.withColumn("__key", F.coalesce(F.concat(F.lit("a"), source_col), F.lit("b")))
        .withColumn("__size", word_count(text_col))
        .withColumn("__part", F.pmod(order, F.lit(RANK_PARTS)))
    )
    parts = keyed.groupBy(F.col("__key").alias("source_key"), F.col("__size").alias("size"), F.col("__part").alias("part")).agg(F.count("*").alias("in_part")).checkpoint()
    cells = parts.groupBy("source_key", "size").agg(F.sum("in_part").alias("n"))
    sizes = cells.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights, most_copies).checkpoint()
    copies = round_copies(cells, solve_tilts(cells, targets, most_copies), most_copies)
    earlier = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        parts.withColumn("before", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)))
        .join(copies, ["source_key", "size"])
        .join(targets, "source_key")
        .select(
            F.col("source_key").alias("__own_key"),
            F.col("size").alias("__own_size"),
            F.col("part").alias("__own_part"),
            F.struct("size", "source_size", "target", "n", "copies", "before").alias("__share"),
        )
    )
    ranked = keyed.withColumn("__rank", F.row_number().over(Window.partitionBy("__key", "__size", "__part").orderBy(order)))
    same = [F.col(f"__{name}") == F.col(f"__own_{name}") for name in ("key", "size", "part")]
    rank = F.col("__share.before") + F.col("__rank")
    due = [F.floor(at * F.col("__share.copies") / F.col("__share.n")) for at in (rank, rank - 1)]
    mix = F.struct("__share.size", "__share.source_size", "__share.target", (due[0] - due[1]).alias("copies"))
    return ranked.join(shares, same).select(*[c for c in docs.columns if c != "mix"], mix.alias("mix"))


def repeat_by_mix(docs: DataFrame, **options: object) -> DataFrame:
    """``docs`` with each row as many times as the mix takes it, without a column called ``mix``."""
    mixed = mix_sources(docs, **options)
    times = F.explode(F.sequence(F.lit(1), F.col("mix.copies")))
    return mixed.where("mix.copies > 0").select(*[c for c in docs.columns if c != "mix"], times.alias("__copy")).drop("__copy")


def run_mixed_sources(spark: SparkSession, tables_root: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )
