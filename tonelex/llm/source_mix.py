"""Mixing sources to target weights by a low-discrepancy schedule, in DataFrame operations only.

Each source's documents, in a shuffled order, form a line of words that is cut into
equal blocks.  The schedule has a slot per block to take: golden-ratio points, mapped
through the sources' cumulative shares, name the source of each slot, so that every
stretch of the schedule holds the sources in nearly their target proportions.  The
n-th slot of a source takes its n-th block, starting over when its line ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonelex.session import work_dir

GOLDEN = 0.6180339887498949
CELLS = 1024           # cells of [0, 1) that let points meet their source by an equality join
STRETCHES = 1024       # parts of a source's line that are summed separately
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str) -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), volume: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has a ``source`` and a ``size`` per document.  Sources in code-point
    order, null last, take the weights in turn and share ``volume`` times all words
    by weight.  No target exceeds ``most`` times its source; what is above goes to
    the other sources by weight.  That level is found in one pass: with sources
    ordered by the level at which they fill up, it is the highest of the levels that
    the sources from each one on could share.
    """
    in_turn, by_level = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("full_at", F.asc_nulls_last("source"))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(turn, (F.row_number().over(in_turn) - 1) % len(weights) + 1))
            .withColumn("most", F.col("source_size") * F.lit(most))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * F.lit(volume)
                                  - F.sum("most").over(everything) + F.sum("most").over(rest))
                        / F.sum("weight").over(rest))
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def running_total(rows: DataFrame, group: str, stretch: str, order: list[str], amount: str, name: str) -> DataFrame:
    """Sum of ``amount`` over the earlier rows of the group, as column ``name``.

    Rows are ordered by ``stretch``, then ``order``.  Stretches are summed on their
    own and then offset, so no task holds a whole group.
    """
    totals = rows.groupBy(group, stretch).agg(F.sum(amount).alias("stretch_total"))
    before = Window.partitionBy(group).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, stretch, F.coalesce(F.sum("stretch_total").over(before), F.lit(0)).alias("offset"))
    return (rows.join(offsets, [group, stretch])
            .withColumn(name, F.col("offset") + F.coalesce(F.sum(amount).over(within), F.lit(0))).drop("offset"))


def schedule(sources: DataFrame) -> DataFrame:
    """Slots of the mix: ``slot``, ``source_no`` and ``turn``, the number of earlier slots of that source.

    ``sources`` has ``source_no`` and ``turns``, the slots that each source needs.
    The few that the golden-ratio points leave it short of follow at the end.
    """
    spark = sources.sparkSession
    everything = Window.orderBy("source_no")
    shares = (sources.where("turns > 0").withColumn("upto", F.sum("turns").over(everything))
              .withColumn("all_turns", F.sum("turns").over(Window.orderBy(F.lit(1)).rowsBetween(
                  Window.unboundedPreceding, Window.unboundedFollowing)))
              .withColumn("high", F.col("upto") / F.col("all_turns"))
              .withColumn("low", (F.col("upto") - F.col("turns")) / F.col("all_turns"))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS).cast("int"),
                                                       F.least(F.floor(F.col("high") * CELLS).cast("int"), F.lit(CELLS - 1))))))
    slots = sources.agg(F.sum("turns")).first()[0] or 0
    # The point is built from two parts of the slot number, so that it stays exact for very long schedules.
    upper, lower = F.floor(F.col("slot") / 1048576), F.col("slot") % 1048576
    point = (upper * F.lit(1048576 * GOLDEN % 1) + lower * F.lit(GOLDEN)) % 1
    points = (spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
              .withColumn("cell", F.floor(F.col("point") * CELLS).cast("int")))
    named = (points.join(shares.select("cell", "low", "high", "source_no", "turns"), "cell")
             .where("point >= low and point < high")
             .select("slot", "source_no", "turns", F.lit(1).alias("one"), F.floor(F.col("slot") / 65536).alias("stretch")))
    ranked = running_total(named, "source_no", "stretch", ["slot"], "one", "turn").where("turn < turns")
    had = ranked.groupBy("source_no").agg(F.count("*").alias("had"))
    short = (sources.join(had, "source_no", "left").withColumn("had", F.coalesce("had", F.lit(0))).where("had < turns")
             .select("source_no", F.explode(F.sequence("had", F.col("turns") - 1)).alias("turn")))
    return (ranked.select("slot", "source_no", "turn")
            .unionByName(short.select((F.lit(slots) + F.col("turn")).alias("slot"), "source_no", "turn")))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                block_words: int = 2048, weights: tuple[float, ...] = (3, 1, 2), volume: float = 1.5,
                most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Choose what to take of every document so that each source meets its target (see ``source_targets``).

    Returns the documents (``key``, ``copy``, ``row``, ``size``, ``source_size``,
    ``target``) and the pieces of the mix (``slot``, ``row``, ``round``, ``start``,
    ``length``): in the order of ``slot``, each is the words ``start`` to ``start +
    length`` of a document, taken in that round through its source.  Reruns give the
    same mix.  Null text has no words, and documents without words have no pieces; a
    null source is a source of its own; ``copy`` tells rows with the same key apart.
    """
    work_dir(docs.sparkSession)
    small = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.xxhash64(text).alias("print"),
                        count_words(text).alias("size"))
    same_key = Window.partitionBy("key").orderBy("source", "print")
    sized = (small.withColumn("copy", F.row_number().over(same_key)).withColumn("place", F.xxhash64("key", F.lit("mix")))
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    line = F.greatest("source_size", F.lit(1))
    sources = (source_targets(sized, weights, volume, most)
               .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
               .withColumn("words", F.round("target").cast("long"))
               .withColumn("blocks", F.ceil(line / block_words))
               .withColumn("turns", F.floor(F.col("words") / line) * F.col("blocks")
                           + F.ceil(F.col("words") % line / block_words))
               .checkpoint())
    rows = (sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .drop("of", "print"))
    placed = running_total(rows.where("size > 0").withColumn("stretch", F.pmod("place", F.lit(STRETCHES))),
                           "source_no", "stretch", ["place", "copy", "row"], "size", "at")
    end = F.col("at") + F.col("size")
    in_blocks = (placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block_words),
                                                                 F.floor((end - 1) / block_words))))
                 .select("row", "source_no", "block", "source_size", "words", "at",
                         F.greatest("at", F.col("block") * block_words).alias("from"),
                         F.least(end, (F.col("block") + 1) * block_words).alias("to")))
    slots = (schedule(sources.select("source_no", "turns")).join(sources.select("source_no", "blocks"), "source_no")
             .select("slot", "source_no", (F.col("turn") % F.col("blocks")).alias("block"),
                     F.floor(F.col("turn") / F.col("blocks")).alias("round")))
    pieces = (in_blocks.join(slots, ["source_no", "block"])
              # A source's last block stops where its target is met.
              .withColumn("to", F.least("to", F.col("words") - F.col("round") * F.col("source_size")))
              .where(F.col("to") > F.col("from"))
              .select("slot", "row", "round", (F.col("from") - F.col("at")).alias("start"),
                      (F.col("to") - F.col("from")).alias("length")))
    return rows.select("key", "copy", "row", "size", "source_size", "target"), pieces


def take_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: a row of ``docs`` for each round that takes the document.

    A document at which a source meets its target is cut after its last word taken;
    all others come whole.  Documents that the mix does not take are absent.
    ``options`` are those of ``mix_sources``.
    """
    rows, pieces = mix_sources(docs, key, text, source, **options)
    taken = (pieces.groupBy("row", "round").agg(F.sum("length").alias("taken"))
             .join(rows.select("row", "key", "copy", "size"), "row").drop("row", "round"))
    # A row is kept as one value, so that its columns cannot clash with these.
    own_key, own_text, own_source = (F.col("doc")[c] for c in (key, text, source))
    same_key = Window.partitionBy(own_key).orderBy(own_source, F.xxhash64(own_text))
    numbered = docs.select(F.struct("*").alias("doc")).withColumn("number", F.row_number().over(same_key))
    space = r"[\x20\x09-\x0D]+"
    words = F.split(F.regexp_replace(own_text, "^" + space, ""), space)
    cut = F.when(F.col("taken") < F.col("size"), F.array_join(F.slice(words, 1, F.col("taken").cast("int")), " "))
    return (numbered.join(taken, own_key.eqNullSafe(F.col("key")) & (F.col("number") == F.col("copy")))
            .select(F.col("doc").withField(text, F.coalesce(cut, own_text)).alias("doc")).select("doc.*"))


def source_mix_digest(spark, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    rows, pieces = mix_sources(docs)
    taken = pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    return rows.join(taken, "row", "left").select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
