"""Mix sources to target token counts by entropy balancing.

Each source is to contribute a given number of words. Among all ways to repeat or
thin out its documents that reach this number, entropy balancing takes the one that
departs least from "every document once": document rates exp(l * size), with one
multiplier ``l`` per source, here never above a given number of copies. The
multipliers solve a convex dual problem. Newton steps find them, each one aggregation
over the distinct document sizes. The rates are then rounded into whole copies so that
each source's total stays next to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.graph import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
STEPS_AT_ONCE = 4
MAX_STEPS = 80
TOLERANCE = 1e-7  # of a source's target
CORRECTIONS = 6
UNITS_PER_WINDOW = 4096


def _source_key(source: Column) -> Column:
    """The source as a join key in which null is a value of its own."""
    return F.coalesce(F.concat(F.lit("s"), source), F.lit("n"))


def source_sizes(units: DataFrame) -> DataFrame:
    """``source_key``, ``source`` and ``source_size`` (words) of each source."""
    return units.groupBy("source_key").agg(F.first("source").alias("source"),
                                           F.sum("unit_size").alias("source_size"))


def repeating_weights(sources: DataFrame) -> DataFrame:
    """``sources`` with weights 1, 2, 3, 1, ... by code point of the name, null last.

    The window holds one row per source, not per document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (place - 1) % 3 + 1)


def share_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target``: all words shared by ``weight``, at most ``max_copies`` sizes each.

    What a source can't take is shared among the others by weight until none is above
    its limit, so every target is the smaller of the limit and ``level * weight``. With
    the sources in the order in which they reach their limits, the level is the
    largest of those that follow from taking a first few as full.
    """
    limit = F.col("source_size") * max_copies
    order = Window.orderBy(limit / F.col("weight"), "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before),
                                                              F.lit(0))
    leveled = sources.withColumn("level", left / open_weight)
    return (leveled.withColumn("level", F.max("level").over(everyone))
            .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight")))
            .drop("level"))


def _rate(max_copies: int) -> Column:
    tilt = F.exp(F.least(F.col("l") * F.col("unit_size") / F.col("unit_mean"), F.lit(50.0)))
    return F.least(F.lit(float(max_copies)), tilt)


def _newton_step(cells: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """One Newton step of every source's multiplier, kept inside its bracket."""
    words = F.col("units") * F.col("unit_size") * _rate(max_copies)
    free = F.when(_rate(max_copies) < max_copies,
                  words * F.col("unit_size") / F.col("unit_mean")).otherwise(0.0)
    kept = ["target", "unit_mean", "l", "low", "high"]
    now = (cells.join(state, "source_key").groupBy("source_key")
           .agg(F.sum(words).alias("reached"), F.sum(free).alias("slope"),
                *[F.first(c).alias(c) for c in kept]))
    gap = F.col("reached") - F.col("target")
    now = (now.withColumn("low", F.when(gap < 0, F.col("l")).otherwise(F.col("low")))
           .withColumn("high", F.when(gap < 0, F.col("high")).otherwise(F.col("l")))
           .withColumn("off", F.abs(gap) / F.greatest("target", F.lit(1.0))))
    step = F.when(F.col("slope") > 0, F.col("l") - gap / F.col("slope"))
    inside = (step > F.col("low")) & (step < F.col("high"))
    moved = F.when(F.col("off") <= TOLERANCE, F.col("l")).when(inside, step) \
        .otherwise((F.col("low") + F.col("high")) / 2)
    return now.select("source_key", *[c for c in kept if c != "l"], "off", moved.alias("l"))


def solve_multipliers(cells: DataFrame, targets: DataFrame,
                      max_copies: int = MAX_COPIES) -> DataFrame:
    """``source_key``, ``target``, ``unit_mean`` and the multiplier ``l`` of each source.

    ``cells`` counts the ``units`` of each ``source_key`` and ``unit_size`` > 0. The
    first bracket is where every document is surely under, or surely over, the rate
    that reaches the target.
    """
    share = F.col("target") / F.col("size")
    smallest = F.col("smallest") / F.col("unit_mean")
    state = (cells.groupBy("source_key")
             .agg((F.sum(F.col("units") * F.col("unit_size"))).alias("size"),
                  F.min("unit_size").alias("smallest"),
                  (F.sum(F.col("units") * F.col("unit_size")) / F.sum("units")).alias("unit_mean"))
             .join(targets.select("source_key", "target"), "source_key")
             .where("target > 0")
             .select("source_key", "target", "unit_mean", F.lit(0.0).alias("l"),
                     F.least(F.lit(0.0), F.log(share) / smallest - 1).alias("low"),
                     (F.log(F.lit(float(max_copies))) / smallest + 1).alias("high")))
    for _ in range(0, MAX_STEPS, STEPS_AT_ONCE):
        for _ in range(STEPS_AT_ONCE):
            state = _newton_step(cells, state, max_copies)
        state = materialize(state)
        if state.where(F.col("off") > TOLERANCE).isEmpty():
            break
    # Sums of floating-point numbers depend on the order of rows in the last digits.
    return state.select("source_key", "target", "unit_mean", F.round("l", 9).alias("l"))


def _whole_copies(cells: DataFrame) -> DataFrame:
    """Round each cell's ``units * rate`` to ``copies``, near the target in sum.

    Running totals are rounded from the largest size down, which leaves an error of
    up to half the largest document. A few single copies, each of the size nearest to
    what is missing or too much, take most of that away. No document moves further than
    to the whole number next to its rate. A window holds one row per distinct size of a
    source.
    """
    source = Window.partitionBy("source_key")
    running = source.orderBy(F.desc("unit_size")).rowsBetween(Window.unboundedPreceding, 0)
    total = F.round(F.sum(F.col("units") * F.col("rate")).over(running)).cast("long")
    cells = cells.withColumn("total", total)
    before = F.lag("total", 1, 0).over(source.orderBy(F.desc("unit_size")))
    least, most = F.col("units") * F.floor("rate"), F.col("units") * F.ceil("rate")
    cells = cells.withColumn("copies", F.greatest(least, F.least(most, F.col("total") - before)))
    for _ in range(CORRECTIONS):
        missing = F.col("target") - F.sum(F.col("copies") * F.col("unit_size")).over(source)
        cells = cells.withColumn("missing", missing)
        can = F.when(F.col("missing") > 0, F.col("copies") < most).otherwise(
            F.col("copies") > least)
        after = F.abs(F.abs("missing") - F.col("unit_size"))
        pick = F.when(can & (after < F.abs("missing")), F.struct(after, "unit_size"))
        cells = cells.withColumn("pick", pick)
        chosen = F.col("pick") == F.min("pick").over(source)
        cells = cells.withColumn("copies", F.col("copies") + F.when(
            chosen, F.signum("missing").cast("long")).otherwise(0))
    return cells.select("source_key", "unit_size", "units", "copies")


def mix_units(docs: DataFrame, weigh=repeating_weights, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often each document goes into the mix.

    Reads ``doc_id``, ``text`` and ``source``. ``weigh`` adds a positive ``weight`` to
    the table of sources. Rows that are equal in these columns are one unit, whose rows all
    get the same number of copies. Returns one row per unit: ``doc_id``, ``source``,
    ``text_key`` (a hash of the text), ``rows``, ``size`` (words of one row),
    ``source_size``, ``target`` (the source's) and ``copies`` (0 to ``max_copies``; 0 if
    the text is null or has no word). An empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    units = materialize(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size"))
        .groupBy("doc_id", "source", "text_key", "size").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("unit_size", F.col("size") * F.col("rows"))
        .withColumn("source_key", _source_key(F.col("source"))))
    targets = materialize(share_targets(weigh(source_sizes(units)), max_copies))
    cells = materialize(units.where("unit_size > 0").groupBy("source_key", "unit_size")
                        .agg(F.count(F.lit(1)).alias("units")))
    solved = solve_multipliers(cells, targets, max_copies)
    rated = cells.join(solved, "source_key").withColumn("rate", _rate(max_copies))
    whole = materialize(_whole_copies(rated))

    # Spread a cell's copies evenly over its units: unit i of n gets
    # floor(i * copies / n) - floor((i - 1) * copies / n). Cells with very many units
    # are numbered in parts, so that no window holds them whole.
    part = F.pmod(F.xxhash64("doc_id", "text_key"), F.ceil(F.col("units") / UNITS_PER_WINDOW))
    placed = units.join(whole, ["source_key", "unit_size"]).withColumn("part", part)
    cell = ["source_key", "unit_size"]
    counts = placed.groupBy(*cell, "part").agg(F.count(F.lit(1)).alias("in_part"))
    running = Window.partitionBy(*cell).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.coalesce(F.sum("in_part").over(running), F.lit(0)))
    order = Window.partitionBy(*cell, "part").orderBy(F.xxhash64("doc_id", "text_key"), "doc_id",
                                                      "text_key")
    place = F.col("start") + F.row_number().over(order)
    upto = F.floor(place * F.col("copies") / F.col("units"))
    since = F.floor((place - 1) * F.col("copies") / F.col("units"))
    chosen = (placed.join(starts.drop("in_part"), [*cell, "part"])
              .select("source_key", "doc_id", "text_key", "source", "size", "rows",
                      (upto - since).alias("copies")))
    empty = (units.join(whole.select(*cell), cell, "left_anti")
             .select("source_key", "doc_id", "text_key", "source", "size", "rows",
                     F.lit(0).cast("long").alias("copies")))
    return (chosen.unionByName(empty)
            .join(targets.select("source_key", "source_size", "target"), "source_key")
            .drop("source_key"))


def mixed_sizes(docs: DataFrame, weigh=repeating_weights,
                max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per row of ``docs``: what it has and what the mix takes of it.

    ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words taken, repeats
    counted) and ``copies``.
    """
    units = mix_units(docs, weigh, max_copies)
    return (units.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mix_documents(docs: DataFrame, weigh=repeating_weights,
                  max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; 0 drops it."""
    taken = materialize(mix_units(docs, weigh, max_copies).where("copies > 0")
                        .select("doc_id", "text_key", F.col("source").alias("from"), "copies"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.col("source").alias("of"), F.xxhash64("text").alias("key"))
    match = (F.col("id").eqNullSafe(F.col("doc_id")) & F.col("of").eqNullSafe(F.col("from"))
             & (F.col("key") == F.col("text_key")))
    return (rows.join(taken, match)
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
            .select("row.*"))
