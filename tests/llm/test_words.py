"""Hashes of words, and sorted sets of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cinelake.llm.words import hash_words, sorted_distinct


def test_equal_words_alone_share_a_hash_wherever_they_stand():
    # Made-up words of all lengths around the borders of eight bytes and of long words, with zero bytes among them.
    words = ["", "a", "b", "ab", "ba", "a\0", "\0", "\0\0", "né", *("x" * n for n in range(2, 70)), *("\0" * n for n in range(3, 70))]
    hashes = hash_words(pa.array(words))
    assert len(set(hashes.tolist())) == len(words)
    assert hash_words(pa.array(["other", *words, "z"]).slice(1, len(words))).tolist() == hashes.tolist()
    assert hash_words(pa.array(words[::-1])).tolist() == hashes[::-1].tolist()
    assert [hash_words(pa.array([w]))[0] for w in words] == hashes.tolist()
    assert len(hash_words(pa.array([], pa.string()))) == 0


def test_many_words_do_not_collide():
    assert len(np.unique(hash_words(pa.array([f"word{i}" for i in range(300_000)])))) == 300_000


def test_sorted_distinct():
    assert sorted_distinct(np.array([3, 1, 3, 2, 1])).tolist() == [1, 2, 3]
    assert sorted_distinct(np.array([], int)).tolist() == []
