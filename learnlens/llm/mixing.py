"""Mixing sources to target weights: whole copies first, then Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlens.llm.tables import WORD, join_groups, written

_BUCKET_ROWS = 10_000


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    # Null is a source of its own, so it needs a key that joins.
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _shared_out(groups: DataFrame, cap: Column, weight: Column, total: Column, within: list[str], order: str) -> DataFrame:
    """Adds ``given``: ``total`` shared out by ``weight``, with no group above its ``cap``; what is cut goes to the others.

    That is the level L at which the sum of least(cap, weight * L) meets the total, and L is the largest of
    (total - caps of the fullest groups) / (weight of the rest). ``within`` names the columns that set apart shared totals.
    """
    everything = Window.partitionBy(*within)
    groups = groups.withColumns({"_cap": cap, "_weight": weight, "_total": total})
    rising = everything.orderBy(F.col("_cap") / F.col("_weight"), order).rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("_cap").over(rising), F.lit(0.0))
    others = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(rising), F.lit(0.0))
    groups = groups.withColumn("_level", (F.col("_total") - full) / others)
    level = F.max("_level").over(everything)
    return groups.withColumn("given", F.least(F.col("_cap"), F.col("_weight") * level)).drop("_cap", "_weight", "_total", "_level")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    Sources, by code point with null last, get ``weights`` in turn and share ``share`` times all words; no target
    exceeds ``most`` times its source. The windows run over one row per source.
    """
    sources = sizes.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"),
                                              F.count(F.lit(1)).alias("rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    total = share * F.sum("source_size").over(Window.partitionBy())
    sources = _shared_out(sources.withColumn("weight", weight), most * F.col("source_size"), F.col("weight"), total, [], "source_key")
    return sources.select("source_key", "source_size", "rows", F.col("given").alias("target"))


def _length(size: Column) -> Column:
    """The length class of a text: its words' number of binary digits."""
    return F.length(F.bin(size)).cast("int")


def _ranked(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Adds the Pareto rank, a document's random odds divided by its odds of inclusion, and the slice of ranks it is in.

    Slices are cut by the share of a source's documents that is expected below a rank, so all hold about as many.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11)
    random = (bits + 0.5) / float(1 << 53)
    rows = rows.withColumns({"_random": random, "_class": F.when(F.col("size") > 0, F.element_at(
        "classes", _length(F.col("size"))))})
    rows = rows.withColumns({"copies": F.col("_class.copies"), "chance": F.col("_class.chance")})
    rows = rows.withColumn("_rank", F.when(F.col("chance") > 0, F.col("_random") / (1 - F.col("_random")) * (
        1 - F.col("chance")) / F.col("chance")))
    below = F.aggregate(F.map_values("classes"), F.lit(0.0), lambda n, c: n + F.when(c.chance > 0, c.rows * F.col("_rank") * c.chance / (
        1 - c.chance + F.col("_rank") * c.chance)).otherwise(0.0))
    return rows.withColumn("_slice", F.when(F.col("_rank").isNotNull(), F.floor(below / _BUCKET_ROWS))).drop("_random", "_class")


def inclusion(sizes: DataFrame, sources: DataFrame, most: float, lean: float) -> DataFrame:
    """Adds to each source the certain copies and the chance of one more for its documents of each length.

    The expected copies grow with the length class's words to the power ``lean`` up to ``most``, and meet the source's target.
    """
    some = sizes.where("size > 0").groupBy("source_key", _length(F.col("size")).alias("length")).agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).join(sources.select("source_key", "target"), "source_key")
    some = _shared_out(some, most * F.col("words"), F.col("words") * F.pow(F.lit(2.0), lean * F.col("length")), F.col("target"),
                       ["source_key"], "length")
    # Rounding keeps whole copies whole.
    expected = F.round(F.col("given") / F.col("words"), 9)
    some = some.select("source_key", "length", "words", F.struct(
        F.floor(expected).alias("copies"), (expected - F.floor(expected)).alias("chance"), F.col("n").alias("rows")).alias("class"))
    found = some.groupBy("source_key").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("length", "class")))).alias("classes"), F.sum(
        F.col("words") * F.col("class.copies")).alias("certain"))
    # Half a word is as near to a target as one can get.
    return sources.join(found, "source_key", "left").withColumn("rest", F.round("target").cast("long") - F.coalesce("certain", F.lit(0)))


def _fill(gap: Column, left: Column) -> Column:
    """The documents that close a gap: in order, each that still fits, then one more if that brings the sum nearer.

    ``left`` is an array of (document, size).
    """
    def last(s: Column) -> Column:
        over = F.filter(left, lambda d: (d["size"] > s.gap) & (d["size"] < 2 * s.gap) & ~F.array_contains(s.taken, d.document))
        nearest = F.array_min(F.transform(over, lambda d: F.struct(d["size"], d.document.alias("document"))))
        return F.when(nearest.isNull(), s.taken).otherwise(F.concat(s.taken, F.array(nearest.document)))

    start = F.struct(gap.alias("gap"), F.slice(F.transform(left, lambda d: d.document), 1, 0).alias("taken"))
    return F.aggregate(left, start, lambda s, d: F.when(d["size"] <= s.gap, F.struct(
        (s.gap - d["size"]).alias("gap"), F.concat(s.taken, F.array(d.document)).alias("taken"))).otherwise(s), last)


def mixing_plan(sizes: DataFrame, key: str, weights: tuple[float, ...], share: float, most: float, lean: float,
                seed: int) -> DataFrame:
    """One row per source: target, copies and chances by length, and which documents get one copy more.

    ``sizes`` has ``key``, ``source``, ``source_key`` and ``size``. Documents are taken in Pareto order until the next one
    would exceed the target. That rank is found from sums over slices of the ranks and then inside one slice of about ten
    thousand documents, so no source is ever sorted whole. The documents that follow in that slice and the next close the gap,
    and one exchange brings the sum nearer still.
    """
    sources = written(inclusion(sizes, source_targets(sizes, weights, share, most), most, lean), "mix_sources")
    ranked = _ranked(join_groups(sizes, sources, "source_key", "rows", key), key, seed).where("chance > 0")
    ranked = written(ranked.select("source_key", key, "size", "rest", "_rank", "_slice"), "mix_ranks")

    ordered = Window.partitionBy("source_key").orderBy("_slice")
    slices = ranked.groupBy("source_key", "_slice").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    slices = slices.withColumn("until", F.sum("words").over(ordered)).withColumn("before", F.col("until") - F.col("words"))
    edge = written(slices.where("before <= rest").groupBy("source_key").agg(F.max(F.struct("_slice", "before")).alias("e")).select(
        "source_key", F.col("e._slice").alias("edge_slice"), "e.before"), "mix_slices")

    # Rows that share a key share its rank, and are taken together.
    near = ranked.join(edge, "source_key").where("_slice between edge_slice and edge_slice + 1").groupBy(
        "source_key", "_rank", key, "rest", "before").agg(F.sum("size").alias("size"))
    ranks = Window.partitionBy("source_key").orderBy("_rank", key)
    near = near.withColumn("until", F.col("before") + F.sum("size").over(ranks))
    document = F.struct(F.col("_rank").alias("rank"), F.col(key).alias("key"))
    taken = F.col("until") <= F.col("rest")
    last = near.groupBy("source_key").agg(F.max(F.when(taken, document)).alias("last"), F.first("rest").alias("rest"), F.coalesce(
        F.max(F.when(taken, F.col("until"))), F.first("before")).alias("sum"), F.array_sort(F.collect_list(F.when(
            ~taken, F.struct(document.alias("document"), "size")))).alias("left"))
    filled = written(last.select("source_key", "last", _fill(F.col("rest") - F.col("sum"), F.col("left")).alias("more")), "mix_filled")
    near = near.join(filled, "source_key").select("source_key", "size", "rest", "before", document.alias("document"), F.coalesce(
        (document <= F.col("last")) | F.array_contains("more", document), F.lit(False)).alias("taken"))
    swap = _swap(near).select("source_key", F.array("swap.out", "swap.in").alias("swap"))
    # Documents whose turn the order alone would decide otherwise.
    changed = F.coalesce(F.concat(F.array_except("more", "swap"), F.array_except("swap", "more")), "more")
    closing = filled.join(swap, "source_key", "left").select("source_key", "last", changed.alias("changed"))
    return written(sources.join(edge.drop("before"), "source_key", "left").join(closing, "source_key", "left"), "mix_plan")


def _swap(near: DataFrame) -> DataFrame:
    """Per source the taken document and the one left over whose exchange brings the sum nearest to the target, if nearer."""
    gaps = near.groupBy("source_key").agg((F.first("rest") - F.first("before") - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(
        0))).alias("gap")).where("gap != 0")
    # A taken document looks for one that is larger by the gap: the nearest in a common order.
    near = near.join(gaps, "source_key").withColumn("value", F.col("size") + F.when(F.col("taken"), F.col("gap")).otherwise(0))
    other = F.when(~F.col("taken"), F.struct("value", "document"))

    def nearest(*order: Column) -> Column:
        return F.last(other, ignorenulls=True).over(Window.partitionBy("source_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))

    # Both windows only look back, which takes one step a row.
    near = near.withColumns({"under": nearest(F.asc("value"), F.asc("taken"), F.asc("document")),
                             "over": nearest(F.desc("value"), F.asc("taken"), F.desc("document"))}).where("taken")
    pairs = near.select("source_key", "gap", "value", "document", F.explode(F.array("under", "over")).alias("other")).where("other is not null")
    miss = F.abs(F.col("value") - F.col("other.value"))
    return pairs.where(miss < F.abs("gap")).groupBy("source_key").agg(F.min(F.struct(
        miss.alias("miss"), F.col("document").alias("out"), F.col("other.document").alias("in"))).alias("swap"))


def _taken(key: str) -> Column:
    """Whether a document gets one copy more than the certain ones."""
    mine = F.struct(F.col("_rank").alias("rank"), F.col(key).alias("key"))
    behind = F.col("_slice") - F.col("edge_slice")
    in_turn = F.coalesce(mine <= F.col("last"), F.lit(False))
    taken = (behind < 0) | ((behind <= 1) & (in_turn != F.array_contains("changed", mine)))
    return F.coalesce((F.col("chance") > 0) & taken, F.lit(False))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, lean: float = 0.1, seed: int = 11) -> DataFrame:
    """How many copies of each document a mix with given source weights takes.

    Returns the rows of ``docs`` with one struct, ``mix``, which replaces a column of that name: ``size`` (words),
    ``source_size``, ``target`` (both of the source) and ``copies``. Every document gets the certain copies of its
    source and length, longer ones more by ``lean`` (0: all alike); a Pareto sample, whose fixed size is counted in words, gets one
    more. Null texts have size 0 and texts without words no copies, null sources form one source, rows that share a key
    and length are taken or left together, and reruns agree.
    """
    kept = [c for c in docs.columns if c.lower() != "mix"]
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("key"), F.col(source).alias("source"),
                       _source_key(F.col(source)).alias("source_key"), n_words(F.col(text)).alias("size"))
    sizes = written(rows.drop("row"), "mix_sizes")
    plan = mixing_plan(sizes, "key", weights, share, most, lean, seed)
    ranked = _ranked(join_groups(rows, plan, "source_key", "rows", "key"), "key", seed)
    copies = F.coalesce("copies", F.lit(0)) + _taken("key").cast("long")
    return ranked.select(*[F.col("row")[c].alias(c) for c in kept], F.struct("size", "source_size", "target", copies.alias("copies")).alias("mix"))
