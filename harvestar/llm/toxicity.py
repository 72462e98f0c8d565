"""Toxicity of documents by multiple-instance learning.

Labels exist for whole documents only, while a document is toxic because of single
sentences. So each sentence gets a logistic score from its words, and a document's score is
the noisy-or of its sentences: the chance that at least one of them is toxic. Fitting that
document score to the labels teaches the sentence scores, which then point at the offending
sentences.

The fit uses a bounded sample of labelled documents (``SAMPLE_PER_LABEL`` of each label). Spark
finds the telling words among all words of the sample, and the driver gets only the places of these
few. Scoring reads every document once, without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.llm.components import stored
from harvestar.llm.words import NOT_ALPHANUMERIC, Slice, byte_values, slices, words
from harvestar.sources.tables import read_table

SAMPLE_PER_LABEL = 3000
THRESHOLD = 0.7
SIGNIFICANCE = 2.5
_BIAS = -7.0  # score of a sentence without telling words, as log odds
_FLOOR = np.logaddexp(0, _BIAS)
_ENDS = np.isin(np.arange(256), list(b".!?\n"))
_VALUES = byte_values(NOT_ALPHANUMERIC, fold_case=True)


class ToxicityModel(NamedTuple):
    """Hashes of the telling words, in order, and their weights."""

    words: np.ndarray
    weights: np.ndarray

    def weights_of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.weights[at], 0.0)


class _Sentences(NamedTuple):
    """Sentences with a word: text row, first and last byte, first word; and all word hashes."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first_word: np.ndarray
    hashes: np.ndarray


def _sentences(part: Slice) -> _Sentences:
    found = words(part, _VALUES)
    number = np.cumsum(_ENDS[part.data])[found.start] if len(found.start) else found.start
    first = np.flatnonzero(np.append(True, (np.diff(found.row) != 0) | (np.diff(number) != 0))[:len(found.row)])
    last = np.append(first[1:], len(found.row)) - 1 if len(first) else first
    return _Sentences(found.row[first], found.start[first], found.end[last], first, found.hash)


def _evidence(z: np.ndarray) -> np.ndarray:
    """What sentences of log odds ``z`` add to the noisy-or: nothing without telling words, so
    that a text's length alone never makes it toxic."""
    return np.logaddexp(0, z) - _FLOOR


def _training_rows(batches):
    """Each text's hashed words and the position of each sentence's first word."""
    for batch in batches:
        labels, hashes, firsts = [], [], []
        for part in slices(batch["text"]):
            s = _sentences(part)
            count = len(part.offsets) - 1
            word_row = np.repeat(s.row, np.diff(np.append(s.first_word, len(s.hashes))))
            word_at = np.searchsorted(word_row, np.arange(count + 1))
            sentence_at = np.searchsorted(s.row, np.arange(count + 1))
            for i in range(count):
                labels.append(batch["toxic"][part.first + i].as_py())
                hashes.append(s.hashes[word_at[i]:word_at[i + 1]].view(np.int64))
                firsts.append((s.first_word[sentence_at[i]:sentence_at[i + 1]] - word_at[i]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(labels, pa.int32()), pa.array(hashes, pa.list_(pa.int64())), pa.array(firsts, pa.list_(pa.int32()))],
            ["toxic", "words", "firsts"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fits the sentence model to document labels.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1). Rows with a null id,
    text or label are not learned from; a document labelled both ways counts as toxic. At
    most ``per_label`` documents of each label are used, picked by a hash of their id.
    Without any toxic or any clean example, every score is near 0.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    picked = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        picked = part if picked is None else picked.union(part)
    # At most 2 * per_label ids, so the broadcast has a fixed bound.
    sample = stored(docs.select("doc_id", "text").where(F.col("text").isNotNull())
                    .join(F.broadcast(picked), "doc_id").select("toxic", "text")
                    .mapInArrow(_training_rows, "toxic int, words array<bigint>, firsts array<int>")
                    .where(F.size("firsts") > 0).withColumn("at", F.monotonically_increasing_id()), "toxicity-sample")
    telling = _telling(sample)
    if not len(telling):
        return ToxicityModel(telling, np.zeros(0))
    places = sample.mapInArrow(_places(telling), "at bigint, toxic int, sentences int, sentence array<int>, word array<int>")
    return _fit(telling, places.toArrow().sort_by("at"))


def _telling(sample: DataFrame) -> np.ndarray:
    """Hashes, in order, of the words found in clearly more toxic documents than their number of documents
    explains: by ``SIGNIFICANCE`` standard deviations, and by a quarter of what the best word
    reaches. None without any toxic or any clean document."""
    count, toxic = sample.agg(F.count("toxic"), F.sum("toxic")).first()
    if not toxic or toxic == count:
        return np.zeros(0, np.uint64)
    expected = F.col("docs") * F.lit(toxic / count)
    excess = stored(sample.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
                    .groupBy("word").agg(F.count("toxic").alias("docs"), F.sum("toxic").alias("toxic"))
                    .select("word", ((F.col("toxic") - expected) / F.sqrt(expected + 1)).alias("excess")), "toxicity-words")
    least = max(SIGNIFICANCE, excess.agg(F.max("excess")).first()[0] / 4)
    found = excess.where(F.col("excess") > least).select("word").toArrow()["word"]
    return np.sort(found.to_numpy().view(np.uint64))


def _places(telling: np.ndarray):
    """Task function: each document's number of sentences, and the sentence and number of each telling word."""
    def run(batches):
        for batch in batches:
            sentences, sentence, word = [], [], []
            for hashes, firsts in zip(batch["words"], batch["firsts"]):
                hashes, firsts = hashes.values.to_numpy().view(np.uint64), firsts.values.to_numpy()
                number = np.minimum(np.searchsorted(telling, hashes), len(telling) - 1)
                at = np.flatnonzero(telling[number] == hashes)
                sentences.append(len(firsts))
                sentence.append((np.searchsorted(firsts, at, "right") - 1).astype(np.int32))
                word.append(number[at].astype(np.int32))
            whole = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["at"], batch["toxic"], pa.array(sentences, pa.int32()), pa.array(sentence, whole), pa.array(word, whole)],
                ["at", "toxic", "sentences", "sentence", "word"])
    return run


def _fit(telling: np.ndarray, places: pa.Table, steps: int = 600, rate: float = 0.5, shrink: float = 1e-5) -> ToxicityModel:
    """Weights of the telling words, from their places in the sample's sentences."""
    toxic = places["toxic"].to_numpy() == 1
    sentence_counts = places["sentences"].to_numpy().astype(np.int64)
    sentence, local = (places[name].combine_chunks() for name in ("sentence", "word"))
    starts = np.cumsum(sentence_counts) - sentence_counts
    of_word = sentence.flatten().to_numpy() + np.repeat(starts, sentence.value_lengths().to_numpy())
    local = local.flatten().to_numpy()
    # Both labels weigh the same, whatever their share of the sample.
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    w = speed = np.zeros(len(telling))
    unit = 0.0
    # Gradient steps with momentum on the noisy-or likelihood. Once some words explain the
    # toxic documents, the pull on the others vanishes. A single document's pull is limited, as
    # some labels are wrong.
    for _ in range(steps):
        z = np.clip(_BIAS + np.bincount(of_word, w[local], sentence_counts.sum()), -30, 30)
        evidence = np.add.reduceat(_evidence(z), starts)
        pull = weight * np.where(toxic, -1 / np.expm1(np.clip(evidence, 0.4, 30)), 1.0)
        by_sentence = np.repeat(pull, sentence_counts) / (1 + np.exp(-z))
        slope = np.bincount(local, by_sentence[of_word], len(w)) + shrink * w
        unit = unit or np.abs(slope).max()
        speed = 0.9 * speed - 0.1 * rate * slope / unit
        w = np.maximum(w + speed, 0)
    return ToxicityModel(telling, w)


_SCORED = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
    [("text", pa.string()), ("score", pa.float64())])))])


def _scored(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    scores, offending = np.zeros(len(texts)), [[] for _ in range(len(texts))]
    for part in slices(texts):
        s = _sentences(part)
        if not len(s.row):
            continue
        z = np.clip(_BIAS + np.add.reduceat(model.weights_of(s.hashes), s.first_word), -30, 30)
        evidence = np.bincount(s.row, _evidence(z), len(part.offsets) - 1)
        scores[part.first:part.first + len(evidence)] = -np.expm1(-evidence)
        each = 1 / (1 + np.exp(-z))
        for i in np.flatnonzero(each >= threshold):
            sentence = part.data[s.start[i]:s.end[i]].tobytes().decode("utf-8", "replace")
            offending[part.first + s.row[i]].append({"text": sentence, "score": float(each[i])})
    return pa.StructArray.from_arrays([pa.array(scores), pa.array(offending, _SCORED.field(1).type)],
                                      fields=list(_SCORED))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) and ``toxic_sentences`` (text and score of each sentence
    that reaches ``threshold`` by itself) to every row; columns of these names are replaced.
    A null or wordless text scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # telling words of a bounded sample

    @F.arrow_udf("struct<score: double, sentences: array<struct<text: string, score: double>>>")
    def scored(texts: pa.Array) -> pa.Array:
        return _scored(texts, shared.value, threshold)

    return (docs.withColumn("toxicity", scored("text"))
            .withColumn("toxic_sentences", F.col("toxicity.sentences"))
            .withColumn("toxicity", F.col("toxicity.score")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two thirds of them; the
    rest (``held_out``) measures the accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    # Held-out labels are left out before the sample is picked, so they have no part in the choice.
    model = fit_toxicity(docs.where(~F.col("held_out")), read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "toxic_sentences")
