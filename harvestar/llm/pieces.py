"""Texts in pieces that a tokenizer never joins, so that each distinct piece is encoded once.

A piece is a run of white space with the text up to the next white space. The tokenizers' own
split patterns never cross the border between two pieces, so a text's ids are its pieces' ids
in a row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# White space by the Unicode property, as the split patterns mean it.
_SPACE = "\t-\r \x85\xa0  -     　"
split_pieces = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
# A piece that is one word of Latin letters, with punctuation behind it or not.
_plain = re.compile(r"[ \n]?([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?]*)").fullmatch
# Python's split() also cuts at these, which are no white space to a tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
# A task remembers the last pieces and those before them, at most this many each, in about 65 MB. Longer
# pieces, such as whole sentences in scripts without spaces, seldom come again and are not kept.
REMEMBERED = 100_000
LONGEST_REMEMBERED = 64


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation or padding; loaded once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


class PieceCodec(dict):
    """Encodes and decodes texts piece by piece. It maps each piece it has seen to its ids (in
    decimal, joined by spaces) and its decoded text."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = tokenizer(path)
        decoder = self.tokenizer.decoder
        if decoder is not None and "ByteLevel" not in type(decoder).__name__:
            raise ValueError("only tokenizers that decode token by token are supported")
        self.between = " " if decoder is None else ""
        # Where the tokenizer lowers case and drops white space, plain words skip its slow
        # normaliser and splitter, and "Word," costs no more than "word".
        bare = [t.id for t in self.tokenizer.model.tokenize("tokenizer")]
        self.bare_words = all(self.tokenizer.encode(x, add_special_tokens=False).ids == bare for x in (" Tokenizer", "\ntokenizer"))
        self.words: dict[str, tuple[str, str]] = {}
        self.before: dict[str, tuple[str, str]] = {}

    def __missing__(self, piece: str) -> tuple[str, str]:
        if len(self) >= REMEMBERED:
            self.before = dict(self)
            self.clear()
            self.words.clear()
        found = self.before.get(piece) or self._encoded(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = found
        return found

    def _encoded(self, piece: str) -> tuple[str, str]:
        plain = self.bare_words and _plain(piece)
        if plain:
            (ids, text), (more, end) = self._word(plain[1].lower()), self._word(plain[2])
            return (f"{ids} {more}", f"{text}{self.between}{end}") if more else (ids, text)
        encoded = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return " ".join(map(str, encoded)), self.tokenizer.decode(encoded, skip_special_tokens=False)

    def _word(self, word: str) -> tuple[str, str]:
        found = self.words.get(word)
        if found is None:
            spelt = word if word.isascii() else _byte_level.pre_tokenize_str(word)[0][0]
            tokens = self.tokenizer.model.tokenize(spelt) if word else []
            found = " ".join([str(t.id) for t in tokens]), self.between.join([t.value for t in tokens])
            if len(word) <= LONGEST_REMEMBERED:
                self.words[word] = found
        return found

    def split(self, text: str) -> list[str]:
        """Pieces of a text. Where white space has no tokens, one space stands for any."""
        if not self.bare_words or _SEPARATORS.search(text):
            return split_pieces(text)
        pieces = text.split()
        if not pieces:
            return [" "] if text else []
        if text[0].isspace():
            pieces[0] = " " + pieces[0]
        if text[-1].isspace():
            pieces.append(" ")
        return pieces

    def encode(self, pieces: list[str]) -> tuple[str, str]:
        """Ids in decimal, joined by spaces, and the decoded text."""
        return self.joined(map(self.__getitem__, pieces))

    def joined(self, parts: Iterable[tuple[str, str]]) -> tuple[str, str]:
        """Results of neighbouring parts put together; a part may have no ids."""
        parts = [p for p in parts if p[0]]
        return " ".join([ids for ids, _ in parts]), self.between.join([text for _, text in parts])


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    """One codec per process, so that a worker's later tasks know the earlier ones' pieces."""
    return PieceCodec(path)
