"""Mixing of sources to target weights by a low-discrepancy schedule of equal-token blocks.

The mix is a row of slots, as many as it has blocks.  Each slot's multiple of the golden ratio is a point between 0 and 1, and the source whose
share of the cumulative weights covers that point fills the slot, so every stretch of the mix has each source's share to within a few blocks.
A source's documents lie behind one another in a fixed random order, as often as its target needs.  That row is cut off at the target and
then into equal blocks, one for each of the source's slots in turn.  Blocks don't grow with the corpus, and a source too small
for any point has a slot of its own.  Running sums over buckets keep a large source out of a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import fresh_work_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 1024  # words that a block is to have, whatever the size of the mix
CELLS = 1024  # equal stretches of the cumulative weights in which slots look for their source
MOST = 3  # no document is taken more often
GOLDEN = 2654435769  # 2**32 divided by the golden ratio
BUCKETS = 1024


def running_total(rows: DataFrame, group: list[str], bucket: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all earlier rows of their group.

    Rows are in order of ``bucket``, then of ``order``.  Only the rows of a bucket meet in a task, and
    the buckets' own sums.
    """
    rows = rows.withColumn("_bucket", bucket).withColumn("_value", value)
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_sum"))
            .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    within = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*group, "_bucket"]]
    on = same[0]
    for term in same[1:]:
        on = on & term
    return (rows.alias("r").join(sums.alias("s"), on)
            .select("r.*", (F.col("_before") + F.col("_within")).alias(name)).drop("_bucket", "_value", "_within"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets for ``source`` and ``source_size``: weights 1, 2, 3 in turn by source, null last.

    The targets share the words of all sources by weight.  None is above ``MOST`` times its source's size;
    what is cut off goes to the others by weight.  Sources are filled up in order of size to weight, which
    finds in one pass where the limits end.
    """
    line = Window.orderBy(F.asc_nulls_last("source"))
    sizes = sizes.withColumn("place", F.row_number().over(line)).withColumn("weight", (F.col("place") - 1) % 3 + 1)
    limit = MOST * F.col("source_size")
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest)
    # While a source's share is above its limit it is full; the first that isn't sets the level for all after it.
    sizes = sizes.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") <= limit)
    common = F.min(F.when(F.col("free"), F.struct(F.col("source_size") / F.col("weight"), F.col("place"), F.col("level")).alias("s"))).over(Window.partitionBy())
    target = F.when(F.col("free"), common.getField("level") * F.col("weight")).otherwise(limit.cast("double"))
    return sizes.withColumn("target", target).select("place", "source", "source_size", "target")


def golden_point(number: Column) -> Column:
    """The fraction that a number's multiple of the golden ratio leaves."""
    return (number.bitwiseAND((1 << 31) - 1) * F.lit(GOLDEN)).bitwiseAND((1 << 32) - 1) / float(1 << 32)


def fill_slots(sources: DataFrame, total: int, block: int) -> DataFrame:
    """Which source fills each slot of the mix.

    ``sources`` has ``place`` and ``words``, ``total`` words altogether.  Returns ``place``, ``number`` (0 for a source's first slot) and ``at``, the
    slot's point of the mix, which goes from 0 to 1.  Each source has at least one slot.
    """
    slots = -(-total // block)
    upto = F.sum("words").over(Window.orderBy("place")) / float(max(total, 1))
    shares = sources.select("place", upto.alias("upto"))
    shares = shares.withColumn("above", F.coalesce(F.lag("upto").over(Window.orderBy("place")), F.lit(0.0)))
    cells = F.sequence(F.floor(F.col("above") * CELLS), F.floor(F.col("upto") * CELLS))
    shares = shares.select("place", "above", "upto", F.explode(cells).alias("cell"))
    points = sources.sparkSession.range(slots).select("id", golden_point(F.col("id")).alias("point"))
    points = points.withColumn("of_cell", F.floor(F.col("point") * CELLS))
    filled = points.join(shares, (F.col("of_cell") == F.col("cell")) & (F.col("point") >= F.col("above")) & (F.col("point") < F.col("upto")))
    filled = running_total(filled.select("place", "id"), ["place"], F.floor(F.col("id") * (BUCKETS / max(slots, 1))), [F.col("id")], F.lit(1), "number")
    filled = filled.select("place", F.col("number").cast("long").alias("number"), (F.col("id") / float(max(slots, 1))).alias("at"))
    alone = sources.join(filled.select("place").distinct(), "place", "left_anti")
    return filled.unionByName(alone.select("place", F.lit(0).cast("long").alias("number"), golden_point(F.col("place").cast("long")).alias("at")))


def schedule_mix(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """The documents with sizes, targets and the pieces of them that the mix takes.

    ``docs`` has ``source``, ``size`` (words), ``shuffled`` (a random number that depends on the document alone) and
    ``row`` (a struct of what the caller wants back).  Returns ``row``, ``size``, ``source``, ``source_size``, ``target``, ``place``
    (the source's number) and ``pieces``, an array of structs: ``taken`` words from word ``start`` on lie at the point ``at``
    of the mix, which goes from 0 to 1.  Blocks at the same point are in order of ``place``.  A source's pieces have as
    many words as its target, rounded.  The same rows give the same mix.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = fresh_work_dir(spark, "mixing")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    # A key without nulls lets the running sums use one shuffle of the documents.
    docs = docs.withColumn("of", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    placed = running_total(docs, ["of"], F.shiftrightunsigned("shuffled", 54), [F.col("shuffled"), F.col("size")], F.col("size"), "start")
    placed = stored(placed.drop("shuffled"))

    sources = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = stored(sources.withColumn("words", F.round("target").cast("long")))
    total = sources.agg(F.sum("words")).first()[0] or 0
    slots = stored(fill_slots(sources.where("words > 0"), total, block))
    counts = slots.groupBy(F.col("place").alias("in_place")).agg(F.count("*").alias("blocks"))
    sources = sources.join(counts, F.col("place") == F.col("in_place"), "left").withColumn(
        "block", F.greatest(F.ceil(F.col("words") / F.col("blocks")), F.lit(1)))
    sources = sources.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("of"), "place", "source_size", "target", "words", "block")

    # Each turn of a document through the mix falls into the blocks that its words lie in.
    turn = F.explode(F.array(*(F.lit(turn).cast("long") for turn in range(MOST)))).alias("turn")
    turns = placed.where("size > 0").select("of", "start", "size", turn).join(sources, "of")
    turns = turns.withColumn("begin", F.col("turn") * F.col("source_size") + F.col("start")).where("begin < words")
    turns = turns.withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("words")))
    parts = turns.select("*", F.explode(F.sequence(F.floor(F.col("begin") / F.col("block")), F.floor((F.col("end") - 1) / F.col("block")))).alias("number"))
    first = F.greatest("begin", F.col("number") * F.col("block"))
    parts = parts.select("of", "place", "number", F.col("start").alias("of_start"), (first - F.col("begin")).alias("start"),
                         (F.least("end", (F.col("number") + 1) * F.col("block")) - first).alias("taken"))
    pieces = parts.join(slots, ["place", "number"]).groupBy(F.col("of").alias("in_source"), "of_start").agg(
        F.sort_array(F.collect_list(F.struct("at", "start", "taken"))).alias("pieces"))

    # Documents with words have different starts within their source.
    same = (F.col("of") == F.col("in_source")) & (F.col("start") == F.col("of_start")) & (F.col("size") > 0)
    none = F.array().cast("array<struct<at: double, start: bigint, taken: bigint>>")
    return placed.join(pieces, same, "left").join(sources, "of").select(
        "row", "size", "source", "source_size", "target", "place", F.coalesce("pieces", none).alias("pieces"))


def mixed_words(docs: DataFrame, keep: list[str]) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Returns ``row`` (a struct of the columns in ``keep``), ``size``,
    ``source``, ``source_size``, ``target`` (words that the mix is to take of the source), ``taken`` and ``at``, the first point of the
    mix (from 0 to 1) that holds the document.  A null or empty text has no words and isn't taken; a null source is a source of its own; each row is a document of its
    own, even where ids or whole rows repeat.
    """
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("doc_id", "text").alias("shuffled"))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["taken"])
    return schedule_mix(docs).withColumn("taken", taken).withColumn("at", F.array_min("pieces.at")).drop("place", "pieces")
