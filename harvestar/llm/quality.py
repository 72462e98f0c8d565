"""Quality rules for whole texts, with Spark expressions only.

Two verdicts are combined. The base rules reject texts that are short or repeat themselves.
The other compares words and word pairs (n-grams, hashed to ``BUCKETS`` places) with two
multinomials, one of trusted documents and one of the raw corpus. The mean log ratio per
n-gram tells whether a text reads like the trusted ones; every document is held against the
same threshold, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.llm.components import broadcast_if_small, stored
from harvestar.sources.tables import read_table

BUCKETS = 1 << 16
THRESHOLD = -0.2  # mean log ratio (natural) below which a text is unlike the trusted ones
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def n_grams(hashes: Column) -> Column:
    """Places of all words and pairs of neighbouring words, from the words' hashes."""
    place = lambda h: h.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
    left, right = F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), F.slice(hashes, 2, F.size(hashes))
    return F.concat(F.transform(hashes, lambda h: place(h)),
                    F.zip_with(left, right, lambda a, b: place(a.bitwiseXOR(F.shiftrightunsigned(b, 7)))))


def _covered_words(runs: Column) -> Column:
    """Words covered by runs that occur twice or more. ``runs`` holds the hash of the run that
    starts at each word. Sorting brings equal runs together, so the work is n log n."""
    ordered = F.array_sort(F.arrays_zip(runs.alias("hash"), F.sequence(F.lit(1), F.size(runs)).alias("at")))
    pairs = F.zip_with(F.slice(ordered, 1, F.size(runs) - 1), F.slice(ordered, 2, F.size(runs) - 1),
                       lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    repeated = F.array_sort(F.array_distinct(F.flatten(F.array_compact(pairs))))
    # Each repeated run adds its words behind the end of the one before.
    return F.aggregate(repeated, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda s, at: F.struct(
        (at + WINDOW).alias("end"), (s["n"] + at + WINDOW - F.greatest(at, s["end"])).alias("n")))["n"]


def base_rules(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and the
    array ``hashes``, one for each word, to every row."""
    text = F.coalesce("text", F.lit(""))
    runs = F.when(F.size("hashes") > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    return (docs.withColumn("words", words_of(F.col("text")))
            .withColumn("lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
            .withColumn("hashes", word_hashes(F.col("words")))
            .withColumn("runs", runs)
            .withColumn("n_words", F.size("words").cast("bigint"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("bigint"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint"))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"))
            .withColumn("n_repeat_words", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), _covered_words(F.col("runs")))
                        .otherwise(0).cast("bigint"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .drop("words", "lines", "runs"))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each n-gram place, the log of its share in trusted documents over its share in all. ``trusted`` holds their ids as doc_id. Each place counts
    once more than found, so unseen n-grams are neutral."""
    marked = docs.select("doc_id", word_hashes(words_of(F.col("text"))).alias("hashes")).join(
        broadcast_if_small(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1))), "doc_id", "left")
    counts = (marked.select("trusted", F.explode(n_grams(F.col("hashes"))).alias("place"))
              .groupBy("place").agg(F.count("place").alias("raw"), F.count("trusted").alias("target")))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("place"))
    counts = stored(every.join(F.broadcast(counts), "place", "left").fillna(0), "counts")  # BUCKETS rows at most
    total = counts.agg((F.sum("raw") + BUCKETS).alias("raw"), (F.sum("target") + BUCKETS).alias("target")).first()
    ratio = F.log((F.col("target") + 1) / total["target"]) - F.log((F.col("raw") + 1) / total["raw"])
    return [r["ratio"] for r in counts.orderBy("place").select(F.round(ratio, 4).alias("ratio")).collect()]


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Adds the base figures, ``likeness`` (mean log ratio per n-gram, null without words) and
    ``kept`` to every row of ``docs`` (doc_id, text). Without trusted documents, likeness says
    little, and the base rules decide nearly alone. Columns of these names are replaced."""
    # As one string, which the planner turns into an array once.
    ratios = F.split(F.lit(" ".join(map(str, log_ratios(docs, trusted)))), " ").cast("array<double>")
    grams = n_grams(F.col("hashes"))
    total = F.aggregate(grams, F.lit(0.0), lambda s, place: s + F.get(ratios, place))
    return (base_rules(docs).withColumn("likeness", total / F.nullif(2 * F.size("hashes") - 1, F.lit(-1)))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("likeness", F.lit(0.0)) >= threshold)).drop("hashes"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document; those labelled as good are trusted."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return judge_quality(read_table(spark, folder, "documents").select("doc_id", "text"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")
