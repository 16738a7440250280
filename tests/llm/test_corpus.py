"""Corpus operators against plain restatements, on small rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinelake.llm import suffix_tree
from cinelake.llm.decontaminate import common_subsequence, find_benchmark_items
from cinelake.llm.id_store import PerfectHash, read_ids, write_ids
from cinelake.llm.jaccard import _least_difference, _parities, _places, near_duplicates, sketch_keys
from cinelake.llm.language import BUCKETS, LanguageModel, _identify, identify_languages, train_language_model
from cinelake.llm.licenses import read_texts, scan_licenses
from cinelake.llm.neighbours import _plant, _probes, _with_length, nearest_neighbours
from cinelake.llm.packing import packing_plan, pack_documents
from cinelake.llm.queries import tokenizer_definition
from cinelake.llm.repeats import _pack, _repeats_of_part, _spans_of_texts, deal_out, remove_repeats
from cinelake.llm.suffix_model import score_texts, spell_words
from cinelake.llm.url_rules import judge_urls
from cinelake.session import new_run_dir

KIND = "doc_id long, text string, key long, carried string, hash long, spans string"


def words_of(text, lower=True):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


@pytest.fixture(scope="module")
def texts():
    """Ordinary texts, copies, near copies, a shared passage, and odd ones."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(400)]
    make = lambda n: " ".join(pick.choices(vocabulary, k=n))
    rows, passage = [make(pick.randint(1, 120)) for _ in range(40)], make(45)
    rows += [rows[3], rows[3].upper(), rows[7] + " new", f"{rows[9]} {passage}", f"{passage} {rows[11]}", f"{passage} {passage}"]
    for _ in range(12):
        changed = rows[5].split()
        changed[pick.randrange(len(changed))] = "other"
        rows.append(" ".join(changed))
    return [*rows, None, "", " \n\t ", "one", "a b c d", "a b c d", "x " * 60, "é ü\x1cñ z", make(9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, -i, "c", 1, "s") for i, t in enumerate(texts)], KIND).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], KIND)


def test_near_duplicates_equal_all_pairs(docs, texts, nothing):
    sets = []
    for text in texts:
        w = words_of(text)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    part = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = [new if p == old else p for p in part]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), part[i]) for i in range(len(texts))}
    assert near_duplicates(nothing).count() == 0


def test_only_similar_sets_share_a_sketch_key():
    pick = np.random.default_rng(3)
    keys = []
    for size in [*range(5, 60)] * 10:
        own = np.unique(pick.integers(0, 2**64, size, np.uint64))
        near = np.sort(np.append(own[1:], pick.integers(0, 2**64, 1, np.uint64))) if size > 9 else own[1:]
        keys.append(np.unique(sketch_keys(own, 80)))
        assert len(np.intersect1d(keys[-1], sketch_keys(near, 80)))
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys))


def test_sketches_tell_long_texts_apart_and_never_overstate_a_difference():
    pick = np.random.default_rng(4)
    for size in (1, 9, 300, 5000, 90_000):
        own = np.unique(pick.integers(0, 2**64, size, np.uint64))
        for kept in (size, size * 9 // 10, size * 3 // 5, 0):
            other = np.unique(np.append(own[:kept], pick.integers(0, 2**64, size * 6 // 5 - kept, np.uint64)))
            differ = len(np.setxor1d(own, other))
            least = _least_difference(*(np.frombuffer(_places(x), np.uint64) for x in (own, other)))
            assert least <= differ
            # Sets of 80 % similarity differ in a ninth of their members.
            assert kept > size * 3 // 5 or size < 9 or 9 * least > len(own) + len(other)


def test_languages_are_told_in_slices_of_two_megabytes():
    model = LanguageModel(["a", "b", "c", "d"], np.full((BUCKETS, 4), -1, np.float32))
    batch = pa.record_batch({"doc_id": range(6), "text": ["word " * 200_000] * 6})
    assert [len(found) for found in _identify(model, 1)(iter([batch]))] == [3, 2, 1]


def test_short_sketches_tell_apart_texts_that_share_two_thirds():
    pick = np.random.default_rng(6)
    for _ in range(50):
        # Of 390 members each, 322 are common: a similarity of 70 %.
        both, one, other = (pick.integers(0, 2**64, n, np.uint64) for n in (322, 68, 68))
        a, b = (np.array(_parities(np.append(both, x)), np.int64).view(np.uint64) for x in (one, other))
        differ = int(np.bitwise_count(a ^ b).sum())
        assert 9 * differ > 780 and differ <= 136


def test_a_part_gives_one_row_for_each_range_of_texts():
    doc = np.repeat(np.arange(500), 2)
    start = np.tile(np.array([3, 8], "<i4"), 500)
    leaves = _pack(np.tile(np.array([11, 12], "<u8"), 500), np.zeros(1000, "<u4"), doc, start)
    packed = _repeats_of_part(4)(pa.table({"leaves": [leaves], "spans": pa.array([None], pa.binary())}))
    assert sorted(packed["range"].to_pylist()) == [0, 1, 2, 3]
    found = pa.concat_tables(_spans_of_texts(packed.slice(i, 1)) for i in range(4)).to_pylist()
    # The first text has each window first.
    assert {r["doc_id"]: np.frombuffer(r["spans"], "<i4").tolist() for r in found} == {i: [3, 3, 8, 8] for i in range(1, 500)}


@pytest.mark.parametrize("part_suffixes", [1 << 21, 300, 20, 1])
def test_repeats_equal_a_scan_in_order(docs, texts, nothing, part_suffixes):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        w = words_of(text, lower=False)
        gone = [False] * len(w)
        for p in range(len(w) - 19):
            if (window := tuple(w[p : p + 20])) in seen:
                gone[p : p + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(w), sum(gone), [x for x, g in zip(w, gone) if not g], "c")
    rows = remove_repeats(docs, carry=["carried"], part_suffixes=part_suffixes).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], words_of(r["text"], False), r["carried"]) for r in rows} == expected
    assert remove_repeats(nothing).count() == 0


def test_a_passage_of_very_many_texts_stays_in_the_first(spark):
    passage = " ".join(f"p{k}" for k in range(30))
    # Every text has words of its own around the passage.
    rows = [(i, f"a{i} b{i} {passage} c{i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    parts = deal_out(docs, 20, 1000)
    # Each of the passage's 11 windows is a node too common for one part.
    assert len(parts.nodes) == 11 and set(parts.first_doc) == {0}
    found = {r["doc_id"]: r["n_removed"] for r in remove_repeats(docs, part_suffixes=1000).collect()}
    assert found == {i: 30 if i else 0 for i in range(3000)}


def test_ids_come_back_as_the_tokenizer_gives_them(spark, docs, texts, nothing):
    definition = tokenizer_definition()
    tokenizer, start, expected = Tokenizer.from_str(definition), 0, {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i], start = (start, np.array(ids, "<u4").tobytes()), start + len(ids)
    store = write_ids(docs, new_run_dir(spark, "ids"), definition, 2)
    assert {r["doc_id"]: (r["start"], bytes(r["ids"])) for r in read_ids(spark, store, docs).collect()} == expected
    assert read_ids(spark, store, spark.createDataFrame([(10**9,), (None,)], "doc_id long")).count() == 0
    assert read_ids(spark, write_ids(nothing, new_run_dir(spark, "ids"), definition, 2), docs).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(5000))


def test_packing_places_every_id_once(docs, texts, nothing):
    definition = tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    by_doc, by_sequence = {}, {}
    for r in pack_documents(docs, definition, 1, window=256).collect():
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(by_doc[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids[at : at + r["length"]].tobytes()))
            at += r["length"]
        assert at == len(ids)
    for pieces in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert pack_documents(nothing, definition, 1).count() == 0


def test_packing_plan_wastes_little():
    counts = {32 * i: 1000 - 10 * i for i in range(1, 64)} | {i: 900 for i in range(1, 32)}
    plan, used = packing_plan(counts, 2048), Counter()
    for pattern, times in plan:
        assert sum(x * n for x, n in pattern.items()) <= 2048
        used.update({x: n * times for x, n in pattern.items()})
    assert used == counts
    assert sum(x * n for x, n in counts.items()) > 0.99 * 2048 * sum(times for _, times in plan)


def test_base_score_counts_training_words(docs, texts, nothing):
    training = docs.selectExpr("doc_id", "text", "doc_id % 3 > 0 training")
    known = Counter(w for i, t in enumerate(texts) if i % 3 for w in [*words_of(t), b""])
    n, v = sum(known.values()), len(known)
    for r in score_texts(training).collect():
        w = [*words_of(texts[r["doc_id"]]), b""]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(x in known for x in w), n)
        assert r["base_score"] == pytest.approx(sum(np.log10((known[x] + 1) / (n + v + 1)) for x in w))
        assert r["score"] < 0
    assert score_texts(nothing.selectExpr("doc_id", "text", "true training")).count() == 0


def test_scores_depend_on_the_order_of_words(spark):
    pick, rows = random.Random(4), []
    for i in range(300):
        # Made-up sentences in which each word sets the next.
        start = pick.randrange(20)
        rows.append((i, " ".join(f"w{(start + k) % 20}" for k in range(30)), True))
    ordered = rows[0][1].split()
    rows += [(1000, " ".join(ordered), False), (1001, " ".join(pick.sample(ordered, 30)), False)]
    score = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()}
    assert score[1000] > score[1001] + 10


def test_word_chances_after_a_context_add_up_to_one(spark):
    pick = random.Random(6)
    rows = [(i, " ".join(pick.choice(["a b", "a b", "a c", "d"]) for _ in range(20)), True) for i in range(200)]
    rows += [(1000, "a", False)] + [(1001 + i, f"a {w}", False) for i, w in enumerate("abcd")]
    score = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()}
    # With the end of the text after each, "a b" is by far the likeliest.
    assert max(range(1001, 1005), key=score.get) == 1002
    assert sum(10 ** score[i] for i in range(1000, 1005)) < 1


def test_rare_contexts_of_a_large_corpus_are_kept(spark):
    words = spark.createDataFrame([("aaaa", 10_000_000), ("qzvx", 50)], "word string, known long")
    score = {r["row"]: r["score"] for r in spell_words(words).collect()}
    assert score["qzvx"] == pytest.approx(np.log10(50 / 10_000_050), abs=0.5)


def test_languages_of_unseen_and_mixed_texts(spark, small, nothing):
    docs = spark.read.parquet(f"{os.path.dirname(small)}/sf0.01/documents.parquet")
    model = train_language_model(docs.where("doc_id % 3 <> 1"))
    asked = docs.where("doc_id % 3 = 1")
    right = identify_languages(asked, model).join(asked.select("doc_id", "lang"), "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.98
    by_lang = {r["lang"]: r["text"] for r in asked.where("n_chars between 1500 and 3000").collect()}
    odd = spark.createDataFrame([(1, None), (2, "12 34 !"), (3, ""), (4, by_lang["en"] + " " + by_lang["fr"])], "doc_id long, text string")
    found = {r["doc_id"]: r for r in identify_languages(odd, model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3
    assert {x["lang"] for x in found[4]["languages"]} == {"en", "fr"}
    assert identify_languages(nothing, model).count() == 0
    assert identify_languages(odd, LanguageModel([], np.zeros((0, 0)))).where("lang_pred = 'und'").count() == 4


def test_reworded_items_are_found_and_clean_texts_left(spark, small, nothing):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{small}/benchmark.parquet")
    pick, rows = random.Random(2), []
    for r in items.collect():
        kept = [w for w in r["text"].split() if pick.random() > 0.1]
        rows.append((10_000 + r["item_id"], " ".join(["before"] * 50 + kept + ["after"] * 50)))
    found = find_benchmark_items(docs.union(spark.createDataFrame(rows, docs.schema)), items).collect()
    planted = {r["item_id"] for r in found if r["doc_id"] == 10_000 + r["item_id"]}
    assert len(planted) >= 0.9 * len(rows)
    whole = {r["item_id"]: " ".join(r["text"].lower().split()) for r in items.collect()}
    plain = {r["doc_id"]: " ".join(r["text"].lower().split()) for r in docs.collect()}
    holding = {(d, i) for d, t in plain.items() for i, q in whole.items() if f" {q} " in f" {t} "}
    assert holding <= {(r["doc_id"], r["item_id"]) for r in found}
    assert find_benchmark_items(nothing, items).count() == 0
    assert find_benchmark_items(docs, items.limit(0)).count() == 0


def test_long_items_are_found_word_for_word(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    pick = random.Random(8)
    passages = [" ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(400)) for _ in range(3)]
    rows = [(10_000 + i, f"before {text} after") for i, text in enumerate(passages)]
    found = find_benchmark_items(docs.union(spark.createDataFrame(rows, docs.schema)), spark.createDataFrame(list(enumerate(passages)), "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["shared"]) for r in found.collect()) == [(10_000 + i, i, 1.0) for i in range(3)]


def test_common_subsequence():
    assert common_subsequence([1, 2, 3, 4, 2], [2, 9, 1, 3, 2, 4]) == 3
    assert common_subsequence([], [1]) == common_subsequence([1], []) == 0


def test_neighbours_reach_most_of_the_nearest(spark):
    random_ = np.random.default_rng(3)
    vectors = random_.standard_normal((3000, 16)).astype(np.float32) * random_.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[100:400] = vectors[100]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    exact, hits = vectors.astype(float), []
    for q in range(0, 3000, 20):
        scores = exact @ exact[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10].tolist()
        hits.append(len(set(best) & set(found[q].values())) / 10)
        if vectors[q] is not None and 100 <= q < 400 and scores[best[-1]] == scores[best[0]]:
            assert [found[q][k] for k in range(1, 11)] == best
    assert np.mean(hits) > 0.9 and len(found) == 150
    assert nearest_neighbours(table.limit(0), table, 10).count() == 0


def test_searched_leaves_do_not_depend_on_scale():
    random_ = np.random.default_rng(5)
    vectors = random_.standard_normal((4000, 16)) + 1
    searched = []
    for scale in (1 / 64, 1, 64):
        longest = scale * np.linalg.norm(vectors, axis=1).max()
        trees = _plant(_with_length(vectors * scale, longest), 7, 4)
        asked = pd.DataFrame({"first": range(50), "vector": list(vectors[:50] * scale)})
        # 20 of 512 leaves.
        searched.append(next(_probes(*trees, longest, 20)(iter([asked])))["leaf"].tolist())
    assert searched[0] == searched[1] == searched[2]


def test_url_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    urls = {
        "http://example.org/es/x?y": "block", "https://a.B.example.ORG/en/12#z": "block", "http://myexample.org/es/": "allow",
        "http://example.org": "allow", "http://x.com/org/": "allow", "example.org/es/": "allow", None: "allow", "": "allow",
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, word string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls)
    assert {r["page_id"]: r["verdict"] for r in found} == dict(enumerate(urls.values()))
    assert {r["page_id"]: r["rule"] for r in found}[2] == "org/"
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_licences_are_stated_or_inherited(spark):
    rows = [
        (1, "a/LICENSE", "Terms\nReleased under the MIT License."), (2, "a/b/c/x.txt", "code"), (3, "a/b/COPYING", "Licensed under CC BY 4.0."),
        (4, "a/y.txt", None), (5, "z.txt", "code"), (6, "q/w.txt", "Licensed under the Apache License, Version 2.0.\nmore"), (7, None, "code"), (4, "a/y.txt", None),
    ]
    fill = [(i, f"f/{i}.txt", "of the and this work") for i in range(100, 200)]
    found = scan_licenses(spark.createDataFrame(rows + fill, "doc_id long, path string, text string")).where("doc_id < 100").collect()
    assert sorted((r["doc_id"], r["license"], r["inherited_from"]) for r in found if r["license"]) == [
        (1, "MIT", None), (2, "CC-BY-4.0", "a/b"), (3, "CC-BY-4.0", None), (4, "MIT", "a"), (4, "MIT", "a"), (6, "Apache-2.0", None),
    ]
    assert len(found) == 8


def test_licences_are_found_however_common(spark):
    kind = "doc_id long, path string, text string"
    rows = [(i, f"d{i}/LICENSE", "code\nReleased under the MIT License." if i % 3 == 0 else "the code of this work") for i in range(300)]
    for table in (rows, rows[:3]):
        found = scan_licenses(spark.createDataFrame(table, kind)).collect()
        assert {r["doc_id"]: r["license"] for r in found} == {i: None if i % 3 else "MIT" for i, _, _ in table}


def test_whole_licence_files_and_headers_are_known(spark):
    # Made-up holders and code around the real licence texts.
    full = [(n, f"{n}/LICENSE", f"Copyright (c) 2020 Some Holder\nAll rights reserved.\n\n{t}") for n, t in read_texts("full")]
    heads = [(n, f"code/{n}.c", "/*\n" + "".join(f" * {x}\n" for x in t.splitlines()) + " */\n\n" + "int main() { return 0; }\n" * 9) for n, t in read_texts("headers")]
    inside = [(n, f"{n}/src/a.c", "int x;") for n, _ in read_texts("full")]
    fill = [(None, f"f/{i}.txt", "some other text of the corpus") for i in range(100)]
    found = scan_licenses(spark.createDataFrame(full + heads + inside + fill, "doc_id string, path string, text string")).collect()
    assert len(found) == len(full + heads + inside + fill)
    assert [tuple(r) for r in found if r["license"] != r["doc_id"]] == []


def test_kept_words_digest_matches_the_text(spark, small):
    from cinelake.llm.queries import documents_without_repeats

    row = documents_without_repeats(spark, small).where("n_removed = 0").orderBy("doc_id").first()
    text = spark.read.parquet(f"{small}/documents.parquet").where(f"doc_id = {row['doc_id']}").first()["text"]
    assert row["kept_sha256"] == hashlib.sha256(b" ".join(text.encode().split())).hexdigest()


def test_uncommon_runs_count_like_common_ones(spark, docs, monkeypatch):
    training = docs.selectExpr("doc_id", "text", "doc_id % 5 > 0 training")
    expected = {r["doc_id"]: r for r in score_texts(training).collect()}
    monkeypatch.setattr(suffix_tree, "COMMON_RUNS", 5)
    monkeypatch.setattr(suffix_tree, "PART_RUNS", 500)
    found = {r["doc_id"]: r for r in score_texts(training).collect()}
    assert found.keys() == expected.keys()
    for doc_id, row in found.items():
        assert tuple(row) == pytest.approx(tuple(expected[doc_id]), rel=1e-9)
