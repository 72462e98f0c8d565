"""Language of documents by string kernels.

Two texts are alike when they share many short byte sequences (n-grams of 1 to 4 bytes,
each counted as present or absent, hashed to 2**14 places): a blended-spectrum presence
kernel, normalised by text size. A few hundred labelled texts serve as landmarks (Nyström
approximation): every text is described by its likeness to them. Kernel ridge regression then
learns one score per language against the rest. As the kernel is linear in the presence rows, the
landmarks fold into one weight matrix, and a block of texts is scored by a single matrix product.

The fit learns from every labelled text. Its equations are sums over texts, so each task adds up
its own, and only these sums, whose size depends on the landmarks alone, are shuffled. Scoring
reads every document once, without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.llm.components import broadcast_if_small, stored
from harvestar.llm.words import NOT_ALPHANUMERIC, slices
from harvestar.sources.tables import read_table

UNDETERMINED = "und"
LANDMARKS_PER_LANGUAGE = 80
_BITS = 14
_SIZES = (1, 2, 3, 4)
_ROWS = 256
_WINDOW = 1 << 16  # bytes whose n-grams are hashed at once
_STEPS = 10_000  # the floor is a multiple of 1 / _STEPS

# Upper case counts as lower case; digits, punctuation and white space all count as a blank.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[list(NOT_ALPHANUMERIC + b"0123456789")] = 32


class LanguageModel(NamedTuple):
    """Languages, the weight of each n-gram place for each language, and the score below which
    a text is in none of them."""

    languages: list[str]
    weights: np.ndarray
    floor: float = 0.0


def _presence(texts: pa.Array):
    """Blocks of (first row, matrix of texts by n-gram places with 1 where present)."""
    for part in slices(texts):
        for first in range(0, len(part.offsets) - 1, _ROWS):
            ends = part.offsets[first:first + _ROWS + 1]
            count = len(ends) - 1
            block = np.zeros((count, 1 << _BITS), np.float32)
            # A window at a time, so that memory doesn't grow with the texts.
            for start in range(int(ends[0]), int(ends[-1]), _WINDOW):
                end = min(start + _WINDOW + max(_SIZES) - 1, int(ends[-1]))
                codes = _FOLDED[part.data[start:end]]
                row = np.repeat(np.arange(count), np.diff(np.clip(ends, start, end)))
                for size in _SIZES:
                    length = max(0, len(codes) - size + 1)
                    rolled = np.full(length, size * 0x01000193, np.uint32)
                    for k in range(size):
                        rolled = (rolled ^ codes[k:k + length]) * np.uint32(0x9E3779B1)
                        rolled ^= rolled >> np.uint32(15)
                    # An n-gram that runs on into the next text belongs to neither.
                    whole = row[:length] == row[size - 1:]
                    block[row[:length][whole], rolled[whole] >> np.uint32(32 - _BITS)] = 1
            yield part.first + first, block


def _presence_bits(batches):
    for batch in batches:
        bits = [np.packbits(row.astype(bool)).tobytes() for _, block in _presence(batch["text"]) for row in block]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(bits, pa.binary())], ["lang", "bits"])


def _each_id_once(docs: DataFrame) -> DataFrame:
    """One row of each doc_id. Only rows of repeated ids are shuffled."""
    repeated = broadcast_if_small(stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids"))
    return (docs.join(repeated, "doc_id", "left_anti")
            .unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])))


def fit_languages(docs: DataFrame, landmarks: int = LANDMARKS_PER_LANGUAGE, ridge: float = 1e-2,
                  below_floor: float | None = None) -> LanguageModel:
    """Learns from the columns doc_id, text and lang. Rows where one of them is null are left
    out, and a document listed several times counts once. About ``landmarks`` texts of each language,
    picked by a hash of their id, are the landmarks. Without any label, the model has no
    language and every text is undetermined. With ``below_floor``, the model's floor is set so that
    this share of the texts held out from a second fit, one in four, scores below it; otherwise it is 0."""
    known = _each_id_once(docs.select("doc_id", "text", "lang").dropna())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << _BITS, 0), np.float32))
    languages = sorted(counts)
    folded = _landmarks(known, {lang: landmarks / n for lang, n in counts.items()})
    # Copies of a text fall on the same side, as those of learned texts tell nothing about new ones.
    held_out = F.lit(False) if below_floor is None else F.pmod(F.xxhash64("text"), F.lit(4)) == 3
    sums = _sums(known.select("text", "lang", held_out.alias("held_out")), folded, counts)
    model = _solved(languages, folded, sum(sums.values()), ridge)
    if below_floor is None or True not in sums or False not in sums:
        return model
    steps = (_best_scores(known.where(held_out), _solved(languages, folded, sums[False], ridge))
             .groupBy(F.floor(F.col("score") * _STEPS).alias("step")).count().orderBy("step").collect())  # at most _STEPS + 1 rows
    if not steps:
        return model
    up_to = np.cumsum([r["count"] for r in steps])
    return model._replace(floor=steps[int(np.searchsorted(up_to, int((up_to[-1] - 1) * below_floor), "right"))]["step"] / _STEPS)


def _landmarks(known: DataFrame, shares: dict[str, float]) -> np.ndarray:
    """The matrix that turns presence rows into likeness to the landmarks, made uncorrelated."""
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    bits = (known.where(draw < share[F.col("lang")]).select("text", "lang")
            .mapInArrow(_presence_bits, "lang string, bits binary").toArrow())
    marks = _normalised(bits.sort_by([("lang", "ascending"), ("bits", "ascending")])["bits"].to_pylist())
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    return (marks.T.astype(np.float64) @ (vectors[:, keep] / np.sqrt(values[keep]))).astype(np.float32)


def _normalised(bits: list[bytes]) -> np.ndarray:
    rows = np.unpackbits(np.frombuffer(b"".join(bits), np.uint8)).reshape(len(bits), -1).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def _sums(known: DataFrame, folded: np.ndarray, counts: dict[str, int]) -> dict[bool, np.ndarray]:
    """Sums over the texts (text, lang, held_out) of the products of their features with each other
    and with each language's marks, for those held out and the others. Each language weighs the same."""
    size, languages = folded.shape[1], sorted(counts)
    weights = np.array([1 / counts[lang] for lang in languages])
    shared = known.sparkSession.sparkContext.broadcast(folded)  # 2**14 values per landmark

    def added(batches):
        totals: dict[bool, np.ndarray] = {}
        for batch in batches:
            lang = pc.index_in(batch["lang"], pa.array(languages)).to_numpy(zero_copy_only=False)
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            for first, block in _presence(batch["text"]):
                features = ((block @ shared.value) / np.sqrt(np.maximum(block.sum(axis=1, keepdims=True), 1))).astype(np.float64)
                of, side = lang[first:first + len(block)], held_out[first:first + len(block)]
                right = np.hstack([features, np.eye(len(languages))[of]]) * weights[of][:, None]
                for value in np.unique(side).tolist():
                    totals[value] = totals.get(value, 0) + features[side == value].T @ right[side == value]
        # The first part is symmetric, so half of it is enough.
        for value, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([value] * size), pa.array(range(size), pa.int32()), pa.array([total[i, i:] for i in range(size)])],
                                             ["held_out", "row", "sums"])

    def together(part: pa.Table) -> pa.Table:
        values = np.array(part["sums"].to_pylist())
        values.sort(axis=0)  # the sum doesn't depend on the order in which tasks end
        return part.slice(0, 1).set_column(2, "sums", pa.array([values.sum(axis=0)]))

    schema = "held_out boolean, row int, sums array<double>"
    found: dict[bool, np.ndarray] = {}
    for r in known.mapInArrow(added, schema).groupBy("held_out", "row").applyInArrow(together, schema).collect():
        total = found.setdefault(r["held_out"], np.zeros((size, size + len(languages))))
        total[r["row"], r["row"]:] = r["sums"]
    for total in found.values():
        total[:, :size] += np.triu(total[:, :size], 1).T
    return found


def _solved(languages: list[str], folded: np.ndarray, sums: np.ndarray, ridge: float) -> LanguageModel:
    size = folded.shape[1]
    solved = np.linalg.solve(sums[:, :size] + ridge * np.eye(size) / len(languages), sums[:, size:])
    return LanguageModel(languages, (folded @ solved).astype(np.float32))


def _identified(texts: pa.Array, model: LanguageModel) -> pa.Array:
    best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for first, block in _presence(texts):
        values = (block @ model.weights) / np.sqrt(np.maximum(block.sum(axis=1, keepdims=True), 1))
        top = values.argmax(axis=1)
        best[first:first + len(top)] = top
        score[first:first + len(top)] = np.clip(values[np.arange(len(top)), top], 0, 1)
    return pa.StructArray.from_arrays([pa.array(model.languages).take(pa.array(best)), pa.array(score)], ["lang", "score"])


def has_letter(text: str = "text") -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` (0 to 1) to every row; columns of these names are
    replaced. A text that is null or has no letter is ``und`` with score 0."""
    lettered = has_letter()
    if not model.languages:
        return docs.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("lang_score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**14 weights per language

    @F.arrow_udf("struct<lang: string, score: double>")
    def identified(texts: pa.Array) -> pa.Array:
        return _identified(texts, shared.value)

    return (docs.withColumn("lang_score", identified("text"))
            .withColumn("lang_pred", F.when(lettered, F.col("lang_score.lang")).otherwise(UNDETERMINED))
            .withColumn("lang_score", F.when(lettered, F.col("lang_score.score")).otherwise(0.0)))


def _best_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One ``score`` for each distinct text that is in a language."""
    # A filter on the prediction would score every text twice, in two Python workers at once.
    score = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_score"))
    return identify_language(docs, model).groupBy(F.xxhash64("text")).agg(F.max(score).alias("score")).where("score is not null")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them; the rest
    (``held_out``) measures the accuracy."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
