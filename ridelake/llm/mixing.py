"""Mixing of sources to target weights by Pareto order sampling.

A source that shall give more words than it has repeats all of its documents a whole number of
times. What is left over comes from a sample without replacement: documents are ranked by random
odds divided by the odds of their inclusion, and taken in this order if they still fit the target.
The odds differ within a source: they grow with a preference, by default for longer documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The ranks of a source are counted in so many steps; only a step with a document that doesn't fit is sorted.
STEPS = 4096
LEAST_PREFERENCE = 1e-6


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Adds `target` to rows (source, source_size): the words that each source gives to a mix of the same total.

    `weights` hold for the sources in the order of their code points, null last, over and over.
    No target exceeds `most` times its source; the others share the rest by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*map(F.lit, map(float, weights)))
    # Sources reach their limit in the order of limit by weight, so running sums tell which do.
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    limit, everything = F.col("source_size") * F.lit(float(most)), Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(table, (F.row_number().over(order) - 1) % len(weights) + 1))
        .withColumn("open", F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        .withColumn("share", F.col("open") / F.sum("weight").over(rest))
        .withColumn("capped", F.col("share") * F.col("weight") >= limit)
        .withColumn("level", F.max(F.when(~F.col("capped"), F.col("share"))).over(everything))
        .withColumn("target", F.when(F.col("capped"), limit).otherwise(F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _runs(ranked: DataFrame, gaps: DataFrame) -> DataFrame:
    """Which ranked documents (of, place, step, size) fill the gaps (of, gap), taken by place if they still fit.

    Returns a row (of, runs) for each gap. In each run (after, until, gap) the documents between both
    places go in if they are no larger than the gap at its begin; the one at `until` was too large for the rest.
    """
    place = ranked.schema["place"].dataType.simpleString()
    state = gaps.select("of", "gap", F.expr(f"cast(null as {place})").alias("after"), F.expr(f"cast(array() as array<struct<after:{place},until:{place},gap:bigint>>)").alias("runs"))
    done = []
    while True:
        state = state.checkpoint()
        now = state.select(F.col("of").alias("at"), "gap", "after")
        fit = ranked.join(now, F.col("of").eqNullSafe(F.col("at")) & (F.col("size") <= F.col("gap")) & (F.isnull("after") | (F.col("place") > F.col("after"))))
        steps = fit.groupBy("of", "step").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
        before = F.sum("words").over(Window.partitionBy("of").orderBy("step")) - F.col("words")
        cuts = steps.withColumn("before", before).where("before <= gap and before + words > gap").select(F.col("of").alias("cut_of"), F.col("step").alias("cut"), "before")
        inside = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
        ends = (
            fit.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("step") == F.col("cut")))
            .withColumn("inside", inside)
            .where("inside > gap")
            .groupBy(F.col("of").alias("end_of"))
            .agg(F.min(F.struct("place", (F.col("gap") - F.col("inside") + F.col("size")).alias("left"))).alias("end"))
        )
        run = F.struct("after", F.col("end.place").alias("until"), "gap")
        state = state.join(ends, F.col("of").eqNullSafe(F.col("end_of")), "left").select("of", "gap", "after", F.concat("runs", F.array(run)).alias("runs"), "end").checkpoint()
        done.append(state.where("end is null").select("of", "runs"))
        state = state.where("end is not null").select("of", F.col("end.left").alias("gap"), F.col("end.place").alias("after"), "runs")
        if state.isEmpty():
            return reduce(DataFrame.union, done)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3,
    seed: int = 0,
    preference: Column | None = None,
) -> DataFrame:
    """How often each document goes into a mix whose sources have given weights.

    Returns a row (id_col, source, size, source_size, target, copies) for every row; `copies` times
    `size` words are taken of it. No source gives more than its target, and what is missing is less
    than any document that could be taken once more: one that is too large for the rest is passed
    over for those ranked after it. A null source is a source of its own. A document without words
    is taken as often as its source's whole copies. `preference`, a column of `docs`, multiplies the
    odds that a document is taken once more than the others of its source; by default it is the
    root of its size. Null, or what isn't above 0, counts as the least preference. The same rows give the same mix in every run;
    repeated ids are sampled together or, at the end of a source's target, apart.
    """
    size = word_count(text_col)
    liked = F.sqrt(size) if preference is None else preference.cast("double")
    liked = F.when((liked > LEAST_PREFERENCE) & (liked < float("inf")), liked).otherwise(LEAST_PREFERENCE)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"), size.alias("size"), liked.alias("liked"), F.monotonically_increasing_id().alias("row")
    ).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    # In whole numbers, so that the order of the rows doesn't change the sum.
    usual = rows.groupBy(F.col("source").alias("liked_of")).agg((F.sum(F.round(F.log("liked") * 1000).cast("long")) / F.count("*") / 1000).alias("usual"))
    plan = (
        source_targets(sizes, weights, most)
        .join(usual, F.col("source").eqNullSafe(F.col("liked_of")))
        .drop("liked_of")
        .withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.floor(F.col("ratio") + 1e-9))
        .withColumn("chance", F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0)))
        .withColumn("gap", F.floor(F.col("target") - F.col("whole") * F.col("source_size") + 1e-6))
        .withColumnRenamed("source", "of")
        .checkpoint()
    )
    draw = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = F.col("chance") / (1 - F.col("chance")) * F.col("liked") / F.exp("usual")
    rank = (draw / (1 - draw)) / odds
    # Rows that only differ in their number are alike in the result too, so it doesn't depend on the numbering.
    place = F.when((F.col("chance") > 0) & (F.col("size") > 0), F.struct(rank.alias("rank"), "id", "size", "row"))
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("place", place)
    step = F.floor(F.col("place.rank") / (1 + F.col("place.rank")) * STEPS)
    ranked = placed.where("place is not null").select("of", "place", step.alias("step"), "size").checkpoint()
    runs = _runs(ranked, plan.where("chance > 0 and gap > 0").select("of", "gap")).withColumnRenamed("of", "run_of")
    taken = F.expr("exists(runs, x -> size <= x.gap and (x.after is null or place > x.after) and (x.until is null or place < x.until))")
    return placed.join(runs, F.col("of").eqNullSafe(F.col("run_of")), "left").select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", (F.col("whole") + F.coalesce(taken, F.lit(False)).cast("long")).alias("copies")
    )
