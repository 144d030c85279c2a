import random

import numpy as np
import pytest
from cases import prose

from tidemark.llm import suffixes


def shared(a, b, limit):
    n = 0
    while n < min(len(a), len(b), limit) and a[n] == b[n]:
        n += 1
    return n


def check(text, depth, **limits):
    symbols = np.frombuffer(text, np.uint8)
    blocks = list(suffixes.sorted_suffixes(symbols, depth, **limits))
    order = np.concatenate([b[0] for b in blocks]).tolist()
    common = np.concatenate([b[1] for b in blocks]).tolist()
    assert sorted(order) == list(range(len(text)))
    previous = None
    for at, length in zip(order, common):
        if previous is not None:
            assert text[at:at + depth] <= text[previous:previous + depth]
            assert length == shared(text[at:], text[previous:], depth), (text, at, previous)
        previous = at


@pytest.mark.parametrize("limits", [{}, {"memory": 200, "small": 2}])
def test_random_texts(limits):
    rng = random.Random(5)
    for _ in range(300):
        check(bytes(rng.choices(b"abcd\xff"[:rng.randint(1, 5)], k=rng.randint(1, 60))), rng.choice([3, 8, 100]), **limits)


@pytest.mark.parametrize("limits", [{}, {"memory": 20_000, "small": 50}])
def test_prose_with_repeats(limits, monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK", 300)
    passage = prose(1, 90)
    text = "\n".join(prose(i, 20 + i) + passage + prose(9, 15) for i in range(12)) + "a" * 500
    check(text.encode() + b"\xff", 400, **limits)


def test_empty_text():
    assert list(suffixes.sorted_suffixes(np.zeros(0, np.uint8), 5)) == []
