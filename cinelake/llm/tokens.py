"""Token ids of whole texts, with the words of a slice encoded once each.

Byte-pair encoding is slow on rare words and repeats itself on common ones. For
a tokenizer that drops white space, a text's ids are the ids of its words in a
row, so distinct words are encoded once and kept for later texts.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cinelake.llm.words import split_words

KEPT_WORDS = 500_000
_WORD_END = "</w>"
_MARKS = ".,;:!?"


class TextEncoder:
    """Encodes texts with a tokenizer given as the content of its JSON file; adds no special tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = self._drops_white_space()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends[[i for piece, i in vocabulary.items() if piece.endswith(_WORD_END)]] = True
        self._forget()

    def vocabulary_ids(self) -> list[int]:
        """All ids the tokenizer can give."""
        return list(self._tokenizer.get_vocab(with_added_tokens=True).values())

    def _drops_white_space(self) -> bool:
        words = ["the", "The", "it's", "a,b", "(x)", "42", "né", "é", "́e", "日本", "-", "..."]
        spaces = [" ", "\n", " \t\r\n ", "\x0b\x0c"]
        alone = {w: self._ids(w) for w in words}
        return all(self._ids(s + a + s + b + s) == alone[a] + alone[b] for s in spaces for a in words for b in words)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._known = {"": 0}
        self._flat, self._bounds = np.zeros(0, np.uint32), np.zeros(2, np.int32)

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units in a row, and how many each has. Units of letters only are encoded as one text, cut where a word ends."""
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(units)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self._ends[ids]) + 1
        if len(ends) == len(units) and (not len(ids) or ends[-1] == len(ids)):
            return ids, np.diff(ends, prepend=0)
        found = [x.ids for x in self._tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found])

    def _learn(self, units: list[str]) -> None:
        letters = [x for x in units if x.isalpha()]
        rest = [x for x in units if not x.isalpha()]
        for group in (letters, rest):
            if group:
                ids, sizes = self._encode_units(group)
                self._known.update(zip(group, range(len(self._known), len(self._known) + len(group))))
                self._flat = np.concatenate((self._flat, ids))
                self._bounds = np.concatenate((self._bounds, self._bounds[-1] + np.cumsum(sizes, dtype=np.int32)))

    def _places(self, units: pa.Array) -> np.ndarray:
        """Where the ids of each of ``units`` are kept; new ones are encoded."""
        coded = units.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [u for u in distinct if u not in self._known]:
            self._learn(new)
        return np.fromiter(map(self._known.__getitem__, distinct), np.int32, len(distinct))[np.asarray(coded.indices)]

    def _take(self, bounds: np.ndarray, flat: pa.Array, which: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The lists ``which`` of ``flat`` in a row, and where each begins."""
        lists = pa.ListArray.from_arrays(pa.array(bounds), flat).take(pa.array(which))
        return lists.flatten(), np.concatenate(([0], np.cumsum(np.diff(bounds)[which], dtype=np.int64)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``ids, starts``: text ``i`` has ``ids[starts[i]:starts[i + 1]]``. A null text has none."""
        if not self._by_word:
            found = [np.array(self._ids(t or ""), np.uint32) for t in texts.to_pylist()]
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.concatenate(([0], np.cumsum([len(x) for x in found], dtype=np.int64)))
        split = split_words(texts)
        if len(self._known) > KEPT_WORDS:
            self._forget()
        # Letters and the marks after them are encoded apart by such tokenizers: two units for each word.
        stems = pc.ascii_rtrim(split.distinct, characters=_MARKS)
        plain = pc.utf8_is_alpha(stems)
        marked = pc.and_(plain, pc.not_equal(stems, split.distinct))
        marks = pc.struct_field(pc.extract_regex(split.distinct.filter(marked), f"(?P<marks>[{_MARKS}]+)$"), "marks")
        own = np.zeros((len(split.distinct), 2), np.int32)
        own[:, 0] = self._places(pc.if_else(plain, stems, split.distinct))
        own[np.asarray(marked), 1] = self._places(marks)
        flat, starts = self._take(self._bounds, pa.array(self._flat), own.ravel())
        flat, starts = self._take(starts[::2].astype(np.int32), flat, split.codes)
        return np.asarray(flat), starts[split.starts]


def read_definition(path: str) -> str:
    """The content of a tokenizer file, read once by the caller so that executors need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return file.read()
