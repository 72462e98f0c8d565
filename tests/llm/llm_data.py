"""Helpers for texts and rows made up for the tests."""

from __future__ import annotations

import random

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(LETTERS, k=draw.randint(2, 9))) for _ in range(count)]


def by_id(rows):
    """Rows as tuples in a fixed order, nulls included."""
    return sorted(map(tuple, rows), key=str)
