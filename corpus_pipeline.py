"""Turns raw documents into a tokenized training mix, one stage after another.

Each stage takes (spark, docs, folder of the input tables) and returns the documents it keeps;
the last returns their tokens. ``run`` stores every stage's result before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestar.llm.bpe import encode_documents
from harvestar.llm.components import broadcast_if_small, stored
from harvestar.llm.language_id import UNDETERMINED, fit_languages, has_letter, identify_language
from harvestar.llm.mixing import mix_documents
from harvestar.llm.near_duplicates import group_near_duplicates
from harvestar.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from harvestar.sources.tables import read_table

ROW = "_row"  # a whole input row, kept apart from the columns that an operator adds
BELOW_FLOOR = 0.005  # share of texts in a known language that may be taken for another


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns, and each input row as ``ROW``."""
    return docs.select(*columns, F.struct(*docs.columns).alias(ROW))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that score as toxic."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(_with_row(docs, "text"), model).where(F.col("toxicity") < THRESHOLD).select(f"{ROW}.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any letter, and those that look like none of the labelled
    languages. Without labels, every document with a letter stays."""
    model = fit_languages(docs, below_floor=BELOW_FLOOR)
    if not model.languages:
        return docs.where(has_letter())
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= model.floor)
    return identify_language(_with_row(docs, "text"), model).where(known).select(f"{ROW}.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of near duplicates, and
    one row of each id. Rows without an id stay."""
    kept = stored(group_near_duplicates(docs).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")), "kept")
    ids = lambda rows: broadcast_if_small(kept.where(rows).select("doc_id"))
    return (docs.join(ids("rows = 1"), "doc_id", "left_semi")
            .unionByName(docs.join(ids("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
            .unionByName(docs.where("doc_id is null")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as the mix reaches its start: not at all, once or twice. Rows without an id are taken once."""
    copies = stored(mix_documents(docs.where("doc_id is not null")).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
                    .where("copies > 0"), "copies")
    taken = _with_row(docs, "doc_id").join(broadcast_if_small(copies), "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select(f"{ROW}.*").unionByName(docs.where("doc_id is null"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, decoded text left out. A document that the mix repeats is encoded once."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    once = stored(docs.groupBy("doc_id", "source", "text").agg(F.count("*").cast("int").alias("copies")), "distinct-documents")
    return (encode_documents(once, path).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc_id", "source", "tokens.n_tokens", "tokens.ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", drop_unknown_language),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
