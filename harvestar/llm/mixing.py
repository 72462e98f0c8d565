"""Mixes documents of many sources to target weights, with Spark expressions only.

The mix is a schedule of slots. Slot i has the i-th van der Corput point, and the source whose
part of the cumulative weights holds that point fills the slot. These points spread evenly, so any
stretch of the schedule has the sources in their shares. Each source's documents are shuffled (by a
hash of their id) into one stream, which starts over when it ends, and the stream is cut into blocks
of equally many words. The source's n-th slot takes its n-th block. A source's blocks are as long as
its target asks for, so every source meets its target to the word, however small it is beside the
others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestar.llm.components import stored
from harvestar.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MIX_PERCENT = 150  # size of the mix, of the size of all documents
MAX_EPOCHS = 2  # a source is taken this often at most
BLOCK_WORDS = 1000  # about the most words of a slot
EVEN_SHARE = 0.125  # part of the slots that all sources share evenly, so that none is without
SLOTS_PER_PART = 1 << 16  # slots that one task numbers at a time


def word_count(text: str = "text") -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from rows of (source, size).

    Sources in code point order, null last, weigh 5, 2, 1 and so on again. The mix is shared by
    weight, but no source gets more than twice its size; what it can't take is shared again
    among the others. Returns source, source_size, target. There is one row per source, so one
    task can order them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(order) - 1) % len(WEIGHTS) + 1))
               .withColumn("limit", F.col("source_size") * MAX_EPOCHS))
    # Sources fill up in this order as the words per unit of weight rise. The level is right
    # where all sources before a row are full and the row itself isn't.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = ((F.sum("source_size").over(everything) * MIX_PERCENT / 100 - full)
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def schedule(targets: DataFrame) -> DataFrame:
    """Slots of the mix for sources with a ``source_key`` and the words ``wanted`` of each.

    Returns source_key, block (0, 1, ... within the source), block_words and place (0 to 1, where in
    the mix the slot lies). Sources that want no words have no slots. The number of slots is a power
    of two, 2^bits. The first 2^bits van der Corput points are then all multiples of 2^-bits, each
    one once, and point and slot number are each other's bits in reverse. So the points in a source's
    part of the weights can be listed without looking at any others.
    """
    everything, order = Window.partitionBy(), Window.orderBy("source_key")
    total, sources = F.sum("wanted").over(everything), F.count("*").over(everything)
    share = F.col("wanted") / total * (1 - EVEN_SHARE) + EVEN_SHARE / sources
    # With two slots or more in its even share, a source has at least one after rounding.
    bits = F.ceil(F.log2(F.greatest(total / BLOCK_WORDS, 2 * sources / EVEN_SHARE))).cast("int")
    edges = (targets.where("wanted > 0").withColumns({"bits": bits, "share": share})
             .withColumn("upper", F.round(F.sum("share").over(order) * F.pow(F.lit(2.0), "bits")).cast("bigint"))
             .withColumn("lower", F.coalesce(F.lag("upper").over(order), F.lit(0)))
             .withColumn("block_words", F.ceil(F.col("wanted") / (F.col("upper") - F.col("lower")))))
    last = F.least(F.col("first") + SLOTS_PER_PART, "upper") - 1
    point = F.explode(F.sequence("first", last))
    slots = (edges.withColumn("first", F.explode(F.sequence("lower", F.col("upper") - 1, F.lit(SLOTS_PER_PART).cast("bigint"))))
             .repartition("source_key", "first").select("source_key", "block_words", "bits", point.alias("point"))
             .withColumn("slot", F.conv(F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0"))), 2, 10).cast("bigint"))
             .withColumn("part", F.floor(F.col("slot") / SLOTS_PER_PART)))
    # A source's slots are numbered in parts, as one source may have most of them.
    parts = slots.groupBy("source_key", "part").agg(F.count("*").alias("slots"))
    parts = parts.select("source_key", "part", (F.sum("slots").over(Window.partitionBy("source_key").orderBy("part")) - F.col("slots")).alias("before"))
    within = F.row_number().over(Window.partitionBy("source_key", "part").orderBy("slot")) - 1
    return (slots.withColumn("number", within).join(parts, ["source_key", "part"])
            .select("source_key", (F.col("before") + F.col("number")).alias("block"), "block_words", (F.col("slot") / F.pow(F.lit(2.0), "bits")).alias("place")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """How much the mix takes of each row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size, source_size, target, taken (words that the mix takes of the
    document, repeats counted), copies (how often it takes the document's start: a way to mix
    whole documents) and place (0 to 1, where in the mix the first copy starts; null without a
    copy). A null source is a source of its own. Documents without words take part with 0. Equal
    input gives equal results. Other columns are ignored.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))
    shuffled = F.xxhash64("doc_id")
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size"), key.alias("source_key"), shuffled.alias("shuffled"),
                               F.shiftrightunsigned(shuffled, 52).alias("part")), "sizes")
    targets = stored(source_targets(sizes).withColumns({"source_key": key, "wanted": F.round("target").cast("bigint")}), "targets")
    slots = stored(schedule(targets.select("source_key", "wanted")), "slots")
    lengths = slots.groupBy("source_key").agg(F.max("block_words").alias("block_words"))
    # Where each document begins in its source's stream: parts first, then within a part.
    parts = sizes.groupBy("source_key", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_key").orderBy("part")
    parts = parts.select("source_key", "part", (F.sum("words").over(before) - F.col("words")).alias("part_start"))
    within = Window.partitionBy("source_key", "part").orderBy("shuffled", "doc_id", "size")
    placed = (sizes.withColumns({"number": F.row_number().over(within),
                                 "start": F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")})
              .join(parts, ["source_key", "part"]).withColumn("start", F.col("start") + F.col("part_start"))
              .join(F.broadcast(targets.drop("source").join(lengths, "source_key", "left")), "source_key"))  # a row per source
    # Each time the stream passes a document, it lies in one or more blocks. Of the stream, only the wanted words are cut into blocks.
    begin = F.col("start") + F.col("epoch") * F.col("source_size")
    end = F.least(F.col("begin") + F.col("size"), "wanted")
    first = F.floor(F.col("begin") / F.col("block_words"))
    last = F.greatest("first", F.floor((F.col("end") - 1) / F.col("block_words")))
    pieces = (placed.withColumn("epoch", F.explode(F.array(*map(F.lit, range(MAX_EPOCHS))))).withColumn("begin", begin)
              .where("begin < wanted or epoch = 0").withColumn("end", end).withColumn("first", first)
              # Documents that the mix doesn't reach have no block; numbers below 0 keep them spread over the tasks.
              .withColumn("block", F.explode(F.when(F.col("begin") < F.col("wanted"), F.sequence("first", last)).otherwise(F.array(-1 - F.col("part"))))))
    words = F.least("end", (F.col("block") + 1) * F.col("block_words")) - F.greatest("begin", F.col("block") * F.col("block_words"))
    starts = F.col("place").isNotNull() & (F.col("block") == F.col("first"))
    return (pieces.withColumn("words", words).join(slots.select("source_key", "block", "place"), ["source_key", "block"], "left")
            .groupBy("source_key", "part", "number")
            .agg(*[F.first(c).alias(c) for c in ("doc_id", "source", "size", "source_size", "target")],
                 F.coalesce(F.sum(F.when(F.col("place").isNotNull(), F.col("words"))), F.lit(0)).alias("taken"),
                 F.count_if(starts).cast("int").alias("copies"), F.min(F.when(starts, F.col("place"))).alias("place"))
            .drop("source_key", "part", "number"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    return mix_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
