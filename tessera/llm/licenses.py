"""Licence scans: passages of a text that match a licence notice by Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.text import IS_GAP, TextBytes, bucket, text_slices, windows

MIN_DICE = 0.8

_GNU_NOTICE = (
    "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} Public License as "
    "published by the Free Software Foundation{3} version {4} of the License, or (at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _creative_commons() -> Iterator[tuple[str, str]]:
    """The short, the usual and the long notice of each Creative Commons licence."""
    for version, scope in (("4.0", "International"), ("3.0", "Unported")):
        for code, name in _CREATIVE_COMMONS.items():
            spdx, notice = f"CC-{code}-{version}", f"This work is licensed under {{}} Creative Commons {name} {version} {scope} License."
            yield spdx, f"Licensed under CC {code} {version}."
            yield spdx, notice.format("a")
            yield spdx, (
                f"{notice.format('the')} To view a copy of this license, visit http://creativecommons.org/licenses/{code.lower()}/{version}/ "
                "or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."
            )


def _full_texts() -> Iterator[tuple[str, str]]:
    for file in sorted(files("tessera.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


# Notices and full texts by SPDX identifier; one licence can have several.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU_NOTICE.format("program", ":", "General", ", either", 3)),
    ("GPL-2.0", _GNU_NOTICE.format("program", ";", "General", "; either", 2)),
    ("LGPL-3.0", _GNU_NOTICE.format("program", ":", "Lesser General", ", either", 3)),
    ("LGPL-2.1", _GNU_NOTICE.format("library", ";", "Lesser General", "; either", 2.1)),
    ("LGPL-2.0", _GNU_NOTICE.format("library", ";", "Library General", "; either", 2)),
    ("AGPL-3.0", _GNU_NOTICE.format("program", ":", "Affero General", ", either", 3)),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide. This software is distributed without any warranty. You should have received a copy "
        "of the CC0 Public Domain Dedication along with this software. If not, see http://creativecommons.org/publicdomain/zero/1.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial "
        "or non-commercial, and by any means.",
    ),
    *_creative_commons(),
    *_full_texts(),
]

_FILTER_BITS = 18


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """``doc_id``, ``license``, ``dice``, ``first_word`` and ``last_word`` of every licence notice found.

    Texts and notices are lower-cased and reduced to words of letters and
    digits; words count from 0.  A passage anywhere in the text matches a notice
    if their word bigrams have a Dice coefficient of ``min_dice`` or more.  It
    begins with the notice's first bigram, or after one that the notice lacks.  Of
    overlapping matches the one stays that explains most: the bigrams that
    passage and notice share, less those that only one of them has.  Null and empty texts match nothing.  Repeated documents repeat
    their rows.
    """
    words = TextBytes.of(pa.array([n for _, n in notices]), lower=True).words(IS_GAP)
    grams, at = windows(words.hashes, words, 2)
    templates = [grams[words.text_of[at] == i] for i in range(len(notices))]
    names = [name for name, _ in notices]
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[bucket(grams, _FILTER_BITS)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            words = TextBytes.of(rows.column("text"), lower=True).words(IS_GAP)
            grams, at = windows(words.hashes, words, 2)
            known = maybe[bucket(grams, _FILTER_BITS)]
            grams, at = grams[known], at[known]
            text = words.text_of[at] if len(at) else at
            matches = [(*m, i) for i, template in enumerate(templates) for m in _passages(template, grams, at, text, min_dice)]
            best = _without_overlaps(matches, templates)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array([words.text_of[lo] for _, lo, _, _ in best], pa.int64())),
                    pa.array([names[i] for *_, i in best], pa.string()),
                    pa.array([dice for dice, *_ in best], pa.float64()),
                    pa.array([lo - words.first[words.text_of[lo]] for _, lo, _, _ in best], pa.int64()),
                    pa.array([hi - words.first[words.text_of[lo]] for _, lo, hi, _ in best], pa.int64()),
                ],
                ["doc_id", "license", "dice", "first_word", "last_word"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, license string, dice double, first_word long, last_word long")


def _passages(template: np.ndarray, grams: np.ndarray, at: np.ndarray, text: np.ndarray, min_dice: float) -> Iterator[tuple[float, int, int]]:
    """(dice, first word, last word) of the best passage from each place where one can begin.

    It begins with the template's first bigram or after a bigram that the template
    does not have: from anywhere else, starting one word earlier is better, unless
    the bigram there is one too many.

    With b bigrams in the template, a passage of n can reach the coefficient d
    only if n lies between b * d / (2 - d) and b * (2 - d) / d.
    """
    size, opening, template = len(template), template[:1], np.sort(template)
    least, most = size * min_dice / (2 - min_dice), size * (2 - min_dice) / min_dice
    hit = np.isin(grams, template)
    grams, at, text = grams[hit], at[hit], text[hit]
    need = int(np.ceil(least - 1e-9)) - 1
    if not size or len(at) <= need:
        return
    # Places from which enough bigrams of the template follow within the longest passage.
    ahead = np.arange(len(at) - need)
    begins = (np.diff(at, prepend=-2) > 1) | (np.diff(text, prepend=-1) > 0) | (grams == opening)
    start = ahead[begins[ahead] & (text[ahead] == text[ahead + need]) & (at[ahead + need] - at[ahead] < most)]
    for i in start.tolist():
        end = min(int(np.searchsorted(at, at[i] + most)), int(np.searchsorted(text, text[i], "right")))
        here = grams[i:end]
        # A bigram counts as often as the template has it; its earlier places in the passage tell which one this is.
        order = np.argsort(here, kind="stable")
        place = np.empty(len(here), np.int64)
        place[order] = np.arange(len(here)) - np.searchsorted(here[order], here[order])
        shared = np.cumsum(place < np.searchsorted(template, here, "right") - np.searchsorted(template, here))
        both = at[i:end] - at[i] + 1 + size
        dice = 2 * shared / both
        j = int(np.where(dice >= min_dice, 3 * shared - both, -np.inf).argmax())
        if dice[j] >= min_dice:
            yield float(dice[j]), int(at[i]), int(at[i + j]) + 1


def _without_overlaps(matches: list[tuple], templates: list[np.ndarray]) -> list[tuple]:
    kept: list[tuple] = []
    taken: set[int] = set()

    def explained(match: tuple) -> float:
        dice, lo, hi, i = match
        return (hi - lo + len(templates[i])) * (1.5 * dice - 1)

    for match in sorted(matches, key=lambda m: (-explained(m), m[1:])):
        words = range(match[1], match[2] + 1)
        if taken.isdisjoint(words):
            taken.update(words)
            kept.append(match)
    return sorted(kept, key=lambda m: m[1])
