"""Licences of files: stated in their text, or inherited from the nearest folder that has one.

A whole text is compared with full licence texts, each of its blocks with licence
headers, and each line with one-line statements, all by TF-IDF cosine with weights
from the corpus itself. A licence file speaks for its folder and all
folders below, up to the next licence file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.decontaminate import document_counts, term_codes, terms_of
from cinelake.llm.words import slices, split_words
from cinelake.session import reliable_checkpoint

# Usual one-line statements of each licence, by its SPDX identifier.
STATEMENTS = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Proprietary": ["All rights reserved."],
}
# Full texts and standard headers of licences, in files named by identifier.
TEXTS = Path(__file__).with_name("license_texts")
# Signs without a letter or digit, such as those before comments, are no words.
SPOKEN = r"[\pL\pN]"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|copyright|notice)(\.[a-z]+)?$"


def read_texts(kind: str) -> list[tuple[str, str]]:
    """Identifier and text of each licence in the folder ``kind``."""
    return [(p.stem, p.read_text()) for p in sorted((TEXTS / kind).glob("*.txt"))]


def _find(vocabulary: np.ndarray, weight: np.ndarray, unknown: float, templates: list[list[tuple[str, np.ndarray]]], near: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``templates`` has those for whole texts, for blocks and for lines, each as words; the first kind with a match decides."""

    def scaled(codes: np.ndarray) -> np.ndarray:
        vector = np.bincount(codes[codes >= 0], minlength=len(vocabulary)) * weight
        return vector / np.linalg.norm(vector) * weight

    kinds = [[(name, scaled(codes)) for name, codes in kind] for kind in templates]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lines = pc.split_pattern(pc.fill_null(part.column("text"), ""), "\n")
            split = split_words(lines.flatten(), lower=True)
            codes = term_codes(split, vocabulary)
            spoken = np.asarray(pc.match_substring_regex(split.distinct, SPOKEN))[split.codes]
            counts = np.diff(split.starts)
            row = np.repeat(np.arange(len(part)), np.diff(np.asarray(lines.offsets)))
            # A block ends at an empty line and at the end of its text.
            block = np.cumsum((counts == 0) | (np.diff(row, prepend=-1) > 0))
            known, other = np.flatnonzero(codes >= 0), np.flatnonzero((codes < 0) & spoken)
            best, stated = np.zeros(len(part)), np.full(len(part), None, object)
            for kind, unit_of in zip(kinds, (row, block, np.arange(len(row)))):
                unit_of_word = np.repeat(unit_of, counts)
                units = int(unit_of.max(initial=0)) + 1
                row_of = np.zeros(units, np.int64)
                row_of[unit_of] = row
                pairs, times = np.unique(unit_of_word[known] * len(vocabulary) + codes[known], return_counts=True)
                # Words of no licence count towards the length, each as a word of its own.
                size = np.bincount(pairs // len(vocabulary), weights=(times * weight[pairs % len(vocabulary)]) ** 2, minlength=units)
                size = np.sqrt(size + np.bincount(unit_of_word[other], minlength=units) * unknown**2)
                open_ = best == 0
                for name, template in kind:
                    score = np.bincount(unit_of_word[known], weights=template[codes[known]], minlength=units) / np.maximum(size, 1e-12)
                    at = np.flatnonzero(score >= near)
                    own = np.zeros(len(part))
                    np.maximum.at(own, row_of[at], score[at])
                    better = open_ & (own > 0) & (own >= best - 1e-12)
                    best[better], stated[better] = own[better], name
            yield pa.record_batch([part.column("doc_id"), part.column("path"), pa.array(stated, pa.string()), pa.array(best, pa.float64(), mask=best == 0)], ["doc_id", "path", "stated", "similarity"])

    return run


def scan_licenses(files: DataFrame, statements: dict[str, list[str]] | None = None, near: float = 0.75) -> DataFrame:
    """``doc_id, path, license, similarity, inherited_from`` for every row of ``files`` (``doc_id, path, text``).

    ``license`` is the licence whose full text is nearest to the whole text, at a cosine
    of ``near`` or more. Without one it is that of the header or full text nearest to some
    block of lines, or else that of the statement nearest to some line. Of equally near
    ones the last in order speaks. A file without one takes
    that of the licence file (``LICENSE``, ``COPYING``, ...) in its own folder or
    the nearest above, and ``inherited_from`` names that folder (empty for the top).
    Where a folder has several licence files, the nearest match speaks, then the
    first in order. Files with neither have a null license. Null texts state nothing,
    null paths inherit nothing, repeated rows each get their answer, and an empty
    table gives no rows.
    """
    rows = files.select("doc_id", F.col("path").cast("string"), F.col("text").cast("string"))
    listed = [(name, line) for name, lines in sorted((statements or STATEMENTS).items()) for line in lines]
    full = read_texts("full")
    kinds = [full, sorted(full + read_texts("headers")), listed]
    split = split_words(pa.array([text for kind in kinds for _, text in kind]), lower=True)
    vocabulary = np.unique(terms_of(split.distinct.filter(pc.match_substring_regex(split.distinct, SPOKEN))))
    seen, total = document_counts(rows.where("text is not null"), vocabulary)
    weight = np.log((1 + total) / (1 + seen)) + 1
    codes = term_codes(split, vocabulary)
    words = iter(np.split(codes, split.starts[1:-1]))
    templates = [[(name, next(words)) for name, _ in kind] for kind in kinds]
    kind = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, path string, stated string, similarity double"
    stated = reliable_checkpoint(rows.mapInArrow(_find(vocabulary, weight, float(np.log(1 + total) + 1), templates, near), kind))

    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    speaks = stated.where(F.col("stated").isNotNull() & F.regexp_like(F.element_at(parts, -1), F.lit(LICENSE_FILE)))
    order = F.struct(-F.col("similarity"), "path", "stated")
    by_folder = reliable_checkpoint(speaks.groupBy(folder.alias("folder")).agg(F.min_by("stated", order).alias("given")))
    # Each folder looks up its ancestors once, however many files it has.
    folders = stated.where("stated is null and path is not null").select(folder.alias("own")).distinct()
    steps = F.split("own", "/")
    above = folders.select("own", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("folder"))
    nearest = above.distinct().join(by_folder, "folder").groupBy("own").agg(F.max_by(F.struct("given", "folder"), F.length("folder")).alias("from"))
    answered = stated.withColumn("own", F.when(F.col("stated").isNull(), folder)).join(reliable_checkpoint(nearest), "own", "left")
    return answered.select("doc_id", "path", F.coalesce("stated", "from.given").alias("license"), "similarity", F.col("from.folder").alias("inherited_from"))
