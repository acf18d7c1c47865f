import numpy as np
import pytest

from seatwise.llm.fm_index import FmIndex


def plain_cover(texts, numbers, own, number, length):
    earlier = {tuple(t[i:i + length]) for t, n in zip(texts, numbers) if n < number for i in range(len(t) - length + 1)}
    out = np.zeros(len(own), bool)
    for i in range(len(own) - length + 1):
        if tuple(own[i:i + length]) in earlier:
            out[i:i + length] = True
    return out


@pytest.mark.parametrize("words,length", [(2, 4), (3, 5), (50, 6), (5, 1)])
def test_covered_words_equal_plain_search(words, length):
    rng = np.random.default_rng(words)
    texts = [rng.integers(0, words, rng.integers(1, 40)).astype(np.uint64) for _ in range(60)]
    for i in range(10, 60, 2):
        at = rng.integers(0, len(texts[i]))
        texts[i] = np.concatenate([texts[i][:at], texts[rng.integers(0, 60)], texts[i][at:]])
    numbers = rng.integers(0, 30, 60)
    index = FmIndex(texts, numbers, length)
    queries = texts + [np.array([7, 99], np.uint64)]
    own = np.append(numbers, 40)
    for text, number, found in zip(queries, own, index.covered(queries, own, length)):
        assert (found == plain_cover(texts, numbers, text, number, length)).all()
