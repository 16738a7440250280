"""Spelling groups against a plain comparison of all pairs, on words made up for the tests."""

import random
import re
from collections import Counter

import pytest

from cinelake.llm import spelling
from cinelake.llm.spelling import count_words, group_spellings

KIND = "word string, n long"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def groups_of(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def found(words) -> dict[str, tuple]:
    rows = group_spellings(words).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    """Random words over few letters, so that many are near each other, and odd ones."""
    pick = random.Random(2)
    words = {"".join(pick.choices("abcé", k=pick.randint(1, 7))) for _ in range(700)}
    words |= {"x", "xy", "aaaa", "aaaaa", "aaaaaa", "𝒳bcde", "𝒳bcdf", "z" * 300, "z" * 301, "z" * 150 + "y" + "z" * 149}
    return {w: pick.choice([3, 3, 5, 6, 12, 25, 100, 10**9]) for w in sorted(words)}


def test_groups_equal_all_pairs(spark, counts):
    words = spark.createDataFrame(list(counts.items()), KIND).repartition(3)
    assert found(words) == groups_of(counts)


def test_halves_that_many_words_share_are_cut(spark, counts, monkeypatch):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", 16)
    assert found(spark.createDataFrame(list(counts.items()), KIND)) == groups_of(counts)


def test_chain_of_forms_is_followed_to_its_end(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb", "bbbbc", "bbbcc", "bbccc"]
    words = spark.createDataFrame([(w, 3 * 2**i) for i, w in enumerate(chain)], KIND)
    assert {w: row[1] for w, row in found(words).items()} == dict.fromkeys(chain, "bbccc")


def test_words_of_texts(spark):
    texts = ["Größe größe GRößE x1größe", None, "", " 1 ", "ÉTUDE étude,Étude", "naïve_naïve-naïve naïves", "日本größe", "lange " * 5000]
    docs = spark.createDataFrame([(t, "w", i) for i, t in enumerate(texts)], "text string, word string, n int")
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = Counter(w.translate(fold) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = {r["word"]: r["n"] for r in count_words(docs).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    assert got["lange"] == 5000 and "naïves" not in got


def test_no_words(spark):
    assert found(spark.createDataFrame([], KIND)) == {}
    assert found(count_words(spark.createDataFrame([(None,)], "text string"))) == {}
