"""Rules, mixing, licence notices, chats and classifiers on documents made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from corpus_pipeline import drop_toxic, drop_unknown_language, encode, keep_one_of_each_group, mix_sources
from llm_data import words
from pyspark.sql import functions as F

from harvestar.llm import toxicity
from harvestar.llm.chat import format_chats, read_chats
from harvestar.llm.language_id import LanguageModel, _best_scores, _presence, fit_languages, identify_language
from harvestar.llm.licenses import find_licenses
from harvestar.llm.mixing import mix_documents, schedule
from harvestar.llm.quality import judge_quality
from harvestar.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity
from harvestar.session import fresh_folder


def test_quality_figures(spark):
    run = " ".join(words(1, 10))
    docs = spark.createDataFrame([(1, f"{run} a b {run}\nx #\nx #\n\n"), (2, None), (3, " ".join(words(2, 40)))], "doc_id bigint, text string")
    got = {r.doc_id: r for r in judge_quality(docs, docs.where("doc_id = 3")).collect()}
    # Ten words twice, with two between and four behind.
    assert (got[1].n_words, got[1].n_repeat_words, got[1].n_dup_lines, got[1].n_symbols, got[1].base_failed) == (26, 20, 1, 2, True)
    assert (got[2].n_words, got[2].base_failed, got[2].kept) == (0, True, False)
    assert got[3].kept and not got[3].base_failed


def test_mix_meets_targets(odd_documents):
    rows = mix_documents(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken, target = by_source.get(r.source, (0, r.target))
        by_source[r.source] = taken + r.taken, target
    assert all(abs(taken - target) <= 64 for taken, target in by_source.values())
    assert abs(sum(t for _, t in by_source.values()) - 1.5 * sum(r.size for r in rows)) < 1
    assert sorted(map(str, mix_documents(odd_documents).collect())) == sorted(map(str, rows))
    assert mix_documents(odd_documents.limit(0)).count() == 0


def test_mix_takes_small_sources_beside_large_ones(spark):
    sizes = {"large": (400, 100_000), "small": (10, 100), "tiny": (1, 7)}
    docs = None
    for source, (count, size) in sizes.items():
        part = spark.range(count).select(F.concat(F.lit(source), "id").alias("doc_id"), F.lit(source).alias("source"), F.repeat(F.lit("a "), size).alias("text"))
        docs = part if docs is None else docs.union(part)
    got = mix_documents(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.sum("copies").alias("copies"),
                                                    F.max("place").alias("place")).collect()
    assert len(got) == 3
    for r in got:
        assert abs(r.taken - r.target) <= 1 and r.copies > 0 and 0 <= r.place < 1
        assert r.source == "large" or r.copies == 2 * sizes[r.source][0]


def test_mix_schedule_alternates_in_shares(spark):
    wanted = {"a": 600_000, "b": 300_000, "c": 90_000, "d": 40, "e": 0}
    slots = schedule(spark.createDataFrame(list(wanted.items()), "source_key string, wanted bigint")).orderBy("place").collect()
    places = [r.place for r in slots]
    assert places == [i / len(slots) for i in range(len(slots))]
    words = dict.fromkeys(wanted, 0)
    for r in slots:
        # Blocks come in order, and any first part of the mix has the sources in their shares.
        assert r.block * r.block_words == words[r.source_key]
        words[r.source_key] += r.block_words
        if r.source_key in "abc":
            assert abs(words[r.source_key] / wanted[r.source_key] - r.place) < 0.02 + 3 * r.block_words / wanted[r.source_key]
    assert words.pop("e") == 0
    # Equal blocks exceed what a source wants by less than a word each.
    assert all(wanted[s] <= n < wanted[s] + sum(r.source_key == s for r in slots) for s, n in words.items())


def test_mix_order_within_a_source_is_that_of_its_stream(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "x").alias("source"),
                                   F.repeat(F.lit("a "), (F.col("id") % 7 * 40).cast("int")).alias("text"))
    docs = docs.union(docs.where("doc_id < 9"))  # repeated rows count by themselves
    rows = mix_documents(docs).collect()
    assert len(rows) == 309
    for source in (None, "x"):
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1
        # Those taken once more are the ones that the stream begins with.
        often = max(r.copies for r in mine)
        again = [r.place for r in mine if r.copies == often]
        assert max(again) <= min([r.place for r in mine if r.place is not None and r.copies < often], default=1)


def test_license_notices(spark):
    noise = " ".join(words(4, 300))
    docs = spark.createDataFrame([(1, f"{noise} released under the MIT license. {noise}"), (2, noise), (3, None), (4, ""),
                                  (5, f"{noise}\nLicensed under the Apache License, Version 2.0")], "doc_id bigint, text string")
    got = {r.doc_id: [n.license for n in r.notices] for r in find_licenses(docs).collect()}
    assert got == {1: ["MIT"], 2: [], 3: [], 4: [], 5: ["Apache-2.0"]}


def test_license_versions_and_variants(spark):
    gnu = "GNU {}General Public License as published by the Free Software Foundation, {}version {} of the License{}"
    later = "either ", ", or (at your option) any later version."
    clauses = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
               "conditions are met:\n * Redistributions of source code must retain the above copyright notice, this list of conditions and the "
               "following disclaimer.\n * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
               "the following disclaimer in the documentation and/or other materials provided with the distribution.\n")
    notices = {
        gnu.format("", later[0], "3", later[1]): ["GPL-3.0-or-later"],
        gnu.format("", later[0], "2", later[1]): ["GPL-2.0-or-later"],
        gnu.format("Affero ", later[0], "3", later[1]): ["AGPL-3.0-or-later"],
        gnu.format("Lesser ", later[0], "3", later[1]): ["LGPL-3.0-or-later"],
        gnu.format("Lesser ", later[0], "2.1", later[1]): ["LGPL-2.1-or-later"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0-only"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "This work is licensed under the GNU General Public License, version 7.": [],
        clauses + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR": ["BSD-2-Clause"],
        clauses + " * Neither the name of the company nor the names of its contributors may be used to endorse or promote products derived from "
                  "this software without specific prior written permission.\nTHIS SOFTWARE IS PROVIDED": ["BSD-3-Clause"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Licensed under CC0 1.0 Universal": ["CC0-1.0"],
        "/* SPDX-License-Identifier: MIT */": ["MIT"],
        "# SPDX-License-Identifier: (GPL-2.0 WITH Classpath-exception-2.0) OR BSD-2-Clause": ["GPL-2.0-only", "BSD-2-Clause"],
    }
    noise = " ".join(words(4, 30))
    docs = spark.createDataFrame([(i, f"{noise}\n{text}\n{noise}") for i, text in enumerate(notices)], "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: [n.license for n in r.notices] for r in find_licenses(docs).collect()}
    assert got == dict(enumerate(notices.values()))
    short = find_licenses(docs.limit(1).selectExpr("1 as doc_id", "'in the public domain' as text"), [("PD", "public domain")])
    assert [n.license for n in short.first().notices] == ["PD"]


def test_license_copies_and_borders(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction. "
    stray = "a copy of this software and associated"
    docs = spark.createDataFrame([(1, notice * 3), (2, stray), (3, notice), (4, f"{stray} {notice}")], "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: [n.license for n in r.notices] for r in find_licenses(docs).collect()}
    assert got == {1: ["MIT"] * 3, 2: [], 3: ["MIT"], 4: ["MIT"]}


def test_chats_read_back(spark):
    # Turns made up for the test: marks inside texts, merged roles, nulls, a repeated turn.
    turns = [(1, 0, "user", "a <|end|> &lt; b"), (1, 1, "assistant", "x<|next|>"), (1, 2, "assistant", "&amp;"), (1, 2, "assistant", "&amp;"),
             (2, 0, None, None), (2, 1, "user", ""), (3, 0, "a|>b", "|>c"), (3, 1, "a|>", "&gt;>")]
    got = {r.conv_id: r for r in read_chats(format_chats(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r, t) for _, _, r, t in turns[:4]]
    assert got[1].learned == "x<|next|>&amp;&amp;"
    assert got[1].formatted.count("<|assistant|>") == 1
    assert [tuple(t) for t in got[3].turns] == [("a|>b", "|>c"), ("a|>", "&gt;>")]
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("user", "")] and got[2].learned == ""


def test_languages_held_out(spark):
    # Two invented languages with words of their own.
    lexicon = {"one": words(1, 60), "two": words(2, 60)}
    rows = [(i, " ".join(lexicon[lang][(i * 7 + k * k) % 60] for k in range(12)), lang) for i, lang in enumerate(["one", "two"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = identify_language(docs.where("doc_id >= 80"), fit_languages(docs.where("doc_id < 80"))).where("lang <> lang_pred").count()
    assert got == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3")], "doc_id bigint, text string")
    assert {r.lang_pred for r in identify_language(odd, fit_languages(docs)).collect()} == {"und"}
    assert {r.lang_pred for r in identify_language(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_language_features_take_little_memory():
    texts = pa.array(["some words of a text " * 150] * 300)
    tracemalloc.start()
    rows = sum(len(block) for _, block in _presence(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 300
    assert peak < 50e6  # two blocks of 256 texts take 34 MB


def test_texts_are_scored_once_for_the_floor(spark):
    docs = spark.createDataFrame([(1, "ab cd"), (2, "ab cd"), (3, "12"), (4, None)], "doc_id bigint, text string")
    scores = _best_scores(docs, LanguageModel(["one"], np.ones((1 << 14, 1), np.float32)))
    assert scores._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.score for r in scores.select("score").collect()] == [1.0]


def test_every_labelled_text_counts_for_its_language(spark):
    # Invented words; the texts of two languages differ in one word. Two more words in any single text
    # change what is learned.
    common = words(1, 30)
    rows = [(i, " ".join(common[(i // 2 + k) % 30] for k in range(8)) + (" left" if i % 2 else " right"), "left" if i % 2 else "right") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3, "doc_id")
    model = fit_languages(docs, below_floor=0.005)
    assert 0 < model.floor < 1
    for i in (5, 1001, 2998):
        changed = fit_languages(docs.withColumn("text", F.when(F.col("doc_id") == i, F.concat("text", F.lit(" zyzzyva quokka"))).otherwise(F.col("text"))))
        assert abs(changed.weights - model.weights).max() > 1e-7
    again = fit_languages(docs.union(docs.where("doc_id < 50")), below_floor=0.005)
    assert abs(again.weights - model.weights).max() < 1e-3 and again.floor == model.floor


def test_only_known_languages_stay(spark):
    lexicon = {"one": words(1, 60), "two": words(2, 60)}
    rows = [(i, " ".join(lexicon[lang][(i * 7 + k * k) % 60] for k in range(12)), lang) for i, lang in enumerate(["one", "two"] * 60)]
    # Another script, letters without sense, and no letter.
    rows += [(200, "Все люди рождаются свободными и равными", None), (201, "xkqz" * 40, None), (202, "12 + 3", None), (203, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in drop_unknown_language(spark, docs, "").collect()} == set(range(120))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in drop_unknown_language(spark, unlabelled, "").collect()} == {*range(120), 200, 201}


def test_toxic_sentences_held_out(spark):
    # "grubble" stands for an insult.
    rows = [(i, ". ".join(" ".join(words(i * 9 + s, 8)) + (" grubble" if i % 3 == 0 and s == 2 else "") for s in range(5)), int(i % 3 == 0))
            for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 100").drop("toxic"), docs.select("doc_id", "toxic"))
    got = score_toxicity(docs.where("doc_id >= 100"), model)
    assert got.where((F.col("toxicity") >= 0.7) != (F.col("toxic") == 1)).count() == 0
    assert all(len(r.toxic_sentences) == 1 and "grubble" in r.toxic_sentences[0].text for r in got.where("toxic = 1").collect())
    assert score_toxicity(spark.createDataFrame([(1, None)], "doc_id bigint, text string"), model).first()["toxicity"] == 0
    # Length alone isn't toxic.
    long = " ".join(f"{word}." for word in words(7, 5000))
    got = score_toxicity(spark.createDataFrame([(1, long), (2, f"{long} grubble.")], "doc_id bigint, text string"), model)
    assert [r.toxicity >= 0.7 for r in got.orderBy("doc_id").collect()] == [False, True]


def test_held_out_labels_change_no_score(spark, monkeypatch):
    # "grubble" stands for an insult.
    rows = [(i, " ".join(words(i, 8)) + (" grubble" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = []
    for toxic in (F.col("toxic"), F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))):
        folder = fresh_folder(spark, "toxicity-tables")
        docs.select("doc_id", "text").write.parquet(f"{folder}/documents.parquet")
        docs.select("doc_id", toxic.alias("toxic")).write.parquet(f"{folder}/labels.parquet")
        scores.append(sorted(map(str, document_toxicity(spark, folder).collect())))
    assert scores[0] == scores[1]


def test_pipeline_keeps_columns_and_encodes_each_document_once(spark, odd_documents):
    docs = odd_documents.select("doc_id", "text", "lang", "source", F.lit(7).alias("copies"), F.lit("own").alias("toxicity"), F.lit("own").alias("lang_pred"))
    folder = fresh_folder(spark, "pipeline-tables")
    spark.createDataFrame([(0, 0), (1, 1)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    for stage in (drop_toxic, drop_unknown_language, keep_one_of_each_group, mix_sources):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs.withColumn("copies", F.lit(7)).unionAll(docs)).count() == 0
    groups = {r.doc_id for r in keep_one_of_each_group(spark, docs, folder).collect()}
    assert {0, 3, 4} <= groups and 1 not in groups
    repeated = docs.union(docs)
    tokens = encode(spark, repeated, folder)
    assert tokens.count() == repeated.count()
    assert {r.n_tokens == len(r.ids) for r in tokens.collect()} == {True}


def test_toxicity_fit_sends_only_telling_words_to_the_driver(spark, monkeypatch):
    # "grubble" stands for an insult.
    rows = [(i, " ".join(words(i, 300)) + ". grubble." * (i % 2), i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    sent, fit = [], toxicity._fit
    monkeypatch.setattr(toxicity, "_fit", lambda *given: sent.append(given[-1]) or fit(*given))
    model = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert len(model.words) == 1 and sent[0].num_rows == 40
    assert sum(column.nbytes for column in sent[0].columns) < 40 * 50
