import random
import re

import numpy as np
import pyarrow as pa

from ticksmith.llm import text

TEXTS = [None, "", "   \n", "One two\tthree", "ONE two three", "é  x  ÀÉ", "a" * 300, " b " * 200, "x", "one"]


def plain_words(value):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", value or "")]


def test_equal_words_have_equal_hashes_wherever_they_stand():
    hashes, first = text.word_hashes(pa.array(TEXTS))
    words = [plain_words(t) for t in TEXTS]
    assert np.diff(first).tolist() == [len(w) for w in words]
    named = dict(zip(sum(words, []), hashes.tolist(), strict=True))
    assert [named[w] for w in sum(words, [])] == hashes.tolist()
    assert len(set(named.values())) == len(named)


def test_small_pieces_give_the_same_hashes(monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["ab", "c", "dé", "longer-word" * 3]) for _ in range(rng.randrange(60))) for _ in range(50)]
    whole = text.word_hashes(pa.array(texts))
    for size in (1, 7, 40):
        monkeypatch.setattr(text, "PIECE_BYTES", size)
        for a, b in zip(whole, text.word_hashes(pa.array(texts)), strict=True):
            assert (a == b).all()


def test_windows_stay_inside_a_text():
    words, first = text.word_hashes(pa.array(["a b c", "a b", None, "b c a b"]))
    pairs, starts = text.windows(words, first, 2)
    assert np.diff(starts).tolist() == [2, 1, 0, 3]
    assert pairs[0] == pairs[2] == pairs[5] and pairs[1] == pairs[3] != pairs[4]
