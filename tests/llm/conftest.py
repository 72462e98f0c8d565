"""Small documents made up for these tests."""

from __future__ import annotations

import pytest
from llm_data import words

from harvestar.session import fresh_folder

@pytest.fixture(scope="session")
def odd_documents(spark):
    """Copies, near copies, a shared passage, a repeated id, nulls, empty and very long texts, and
    a column whose name an operator also uses."""
    base, passage = words(1, 200), " ".join(words(2, 60))
    near = base[:50] + ["changed"] + base[51:]
    texts = [" ".join(base), " ".join(base), " ".join(near).upper(), None, "", " \n\t ", "one", "One", "two words",
             "don't <|endoftext|> 12\x1c3  été 你好!", "x" * 20_000, " ".join(words(3, 8000)),
             *[f"{' '.join(words(10 + i, 100))} {passage} {' '.join(words(50 + i, 100))}" for i in range(6)]]
    rows = [(i, text, "en" if i % 5 else None, f"s{i % 3}" if i % 4 else None, "kept") for i, text in enumerate(texts)]
    rows += [rows[0], (7, "another text under a known id", "en", "s1", "kept"), (None, texts[0], None, None, None)]
    path = fresh_folder(spark, "odd-documents")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, tokens string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)
