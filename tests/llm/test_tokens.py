"""Encoding and counting agree with the tokenizers library on whole texts."""

from __future__ import annotations

import os
import tracemalloc

import pytest
from llm_data import by_id
from tokenizers import Tokenizer

from harvestar.llm.bpe import encode_documents
from harvestar.llm.pieces import PieceCodec
from harvestar.llm.token_counts import count_tokens


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_text(odd_documents, name):
    library = Tokenizer.from_file(_path(name))
    want = []
    for row in odd_documents.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want.append((row.doc_id, len(ids), ids, library.decode(ids, skip_special_tokens=False)))
    got = encode_documents(odd_documents, _path(name)).select("doc_id", "tokens.*").collect()
    assert by_id(got) == by_id(want)


@pytest.mark.parametrize("frequent", [0, 20, 1 << 17])
def test_counts_with_few_or_many_frequent_pieces(odd_documents, frequent):
    library = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids))
            for r in odd_documents.collect()]
    assert by_id(count_tokens(odd_documents, _path("byte_bpe_50k.json"), frequent).collect()) == by_id(want)


def test_no_documents(odd_documents):
    none = odd_documents.limit(0)
    assert encode_documents(none, _path("word_bpe_49k.json")).count() == 0
    assert count_tokens(none, _path("byte_bpe_50k.json")).count() == 0


def test_remembered_pieces_take_little_memory():
    pieces = PieceCodec(_path("word_bpe_49k.json"))
    tracemalloc.start()
    for i in range(300_000):
        pieces[f"{i:06d}".translate(str.maketrans("0123456789", "abcdefghij"))]  # invented words
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6  # all of them would take 109 MB
