"""Words, shingles and window hashes against plain Python, on slices of Arrow arrays."""

import random
import re

import numpy as np
import pyarrow as pa

from costsplit.llm.words import shingle_sets, slices, split_words, window_hashes, word_hashes

WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_texts(n=400):
    rng = random.Random(1)
    letters = ["The", "the", "É", "é", "x\x1cy", " ", " z", "\x85", "a", "B", "b"]
    texts = ["".join(rng.choice(letters) + rng.choice([" ", "\n", "\t\t", "\x0b", ""]) for _ in range(rng.randrange(0, 60))) for _ in range(n)]
    return [None, "", " ", *texts, " lead", "trail "]


def test_words_and_hashes_of_slices():
    texts = made_up_texts()
    batch = pa.record_batch({"text": pa.array(texts)})
    parts = list(slices(batch, limit=2000))
    assert len(parts) > 5 and sum(p.num_rows for p in parts) == len(texts)
    at, known = 0, {}
    for part in parts:
        words, starts = split_words(part.column("text"))
        lower, _ = split_words(part.column("text"), lower=True)
        hashes, _ = word_hashes(part.column("text"), lower=True)
        sets, bounds = shingle_sets(part.column("text"))
        for i in range(part.num_rows):
            expected = WORD.findall(texts[at + i] or "")
            folded = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in expected]
            assert words[starts[i] : starts[i + 1]].to_pylist() == expected
            assert lower[starts[i] : starts[i + 1]].to_pylist() == folded
            for word, value in zip(folded, hashes[starts[i] : starts[i + 1]], strict=True):
                assert known.setdefault(word, value) == value
            shingles = {tuple(folded[k : k + 5]) for k in range(max(1, len(folded) - 4))} if folded else set()
            assert bounds[i + 1] - bounds[i] == len(shingles)
        at += part.num_rows
    assert len(set(known.values())) == len(known)


def test_equal_windows_have_equal_hashes():
    words = np.random.default_rng(1).integers(0, 3, 2000).astype(np.uint64)
    starts = np.array([0, 0, 900, 905, 2000])
    hashes, text, within = window_hashes(words, starts, 7)
    windows = [tuple(words[starts[t] + k : starts[t] + k + 7]) for t, k in zip(text, within, strict=True)]
    assert len(windows) == 894 + 1089
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes, strict=True)))


def test_fewer_words_in_all_than_a_shingle_has():
    for words in (["a"], ["a b"], ["a", None, "b c"]):
        sets, bounds = shingle_sets(pa.array(words, pa.string()))
        assert len(sets) == sum(w is not None for w in words) == bounds[-1]
