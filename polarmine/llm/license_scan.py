"""Licence scan with a generalised suffix automaton of licence notices.

The automaton knows every run of words that occurs in a notice.  A text is
streamed through it, which gives for each word the longest run that ends there
and also stands in a notice.  Long runs that follow one another in the text and
in a notice are chained; a chain that covers enough of a notice is a span.
Words that notices of several licences share do not tell which one is meant, so a
chain of only such words has to cover its whole notice or most of it to its end.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from polarmine.llm.tables import map_batches, utf8

# Phrases that name a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licence notices and short mentions: (label, text).
NOTICES = [
    ("mit", "released under the MIT license"),
    ("mit", "licensed under the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"),
    ("apache", "licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the "
               "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                   "GNU General Public License as published by the Free Software Foundation"),
    ("gpl-notice", "licensed under the GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by-nd", "licensed under CC BY-ND"),
    ("cc-by-nc-sa", "licensed under CC BY-NC-SA"),
    ("cc-by-nc-nd", "licensed under CC BY-NC-ND"),
    ("cc-notice", "This work is licensed under a Creative Commons Attribution"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
]

# Short names of licences, long enough to be runs of their own.
NOTICES += [
    ("mit", "under the MIT licence"),
    ("bsd", "BSD 2-Clause"),
    ("bsd", "BSD 3-Clause"),
    ("cc0", "CC0 1.0"),
    ("epl", "EPL 2.0"),
    ("epl", "Eclipse Public License"),
]

# Identifiers in SPDX lines of source files, and their labels.
SPDX_IDENTIFIERS = {
    "MIT": "mit", "ISC": "isc", "Apache-2.0": "apache", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "MPL-2.0": "mpl",
    "EPL-2.0": "epl", "GPL-2.0": "gpl-notice", "GPL-3.0": "gpl-notice", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl",
    "AGPL-3.0": "agpl", "CC0-1.0": "cc0", "Unlicense": "public-domain",
}
NOTICES += [(label, f"SPDX-License-Identifier: {name}") for name, label in SPDX_IDENTIFIERS.items()]

SHORTEST_RUN = 3
WIDEST_GAP = 8
COVERAGE = 0.8

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(c | 0x20 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c > 0x7F else 0x20
                   for c in range(256))


def words_of(raw: bytes) -> list[bytes]:
    return raw.translate(WORD_BYTES).split()


class Automaton:
    """Generalised suffix automaton over the words of several sequences.

    State 0 is the start.  ``length`` is the longest run of a state, ``link`` its
    longest suffix in another state, and ``ends`` the places, as (sequence, index
    after the run), where its runs end.
    """

    def __init__(self, sequences: list[list[bytes]]):
        self.step: list[dict[bytes, int]] = [{}]
        self.length, self.link, self.ends = [0], [-1], [set()]
        for number, words in enumerate(sequences):
            state = 0
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                self.ends[state].add((number, end))
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _add(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.step) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state that ``word`` leads to, split off if it also holds longer runs."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.step[state]:
            return self._split(state, word)
        new = self._add(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new


class Scanner:
    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        split = [words_of(text.encode()) for text in (*phrases, *(text for _, text in notices))]
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.sizes = [len(words) for words in split]
        self.automaton = Automaton(split)
        self.vocabulary = {word for words in split for word in words}
        # Phrases that end each state's runs: its own, which its shorter suffixes do not hold, and those of its suffixes.
        length, link = self.automaton.length, self.automaton.link
        self.phrases: list[list[int]] = [[] for _ in length]
        for state in sorted(range(1, len(length)), key=length.__getitem__):
            own = [n for n, end in self.automaton.ends[state]
                   if n < len(phrases) and end == self.sizes[n] and length[link[state]] < end <= length[state]]
            self.phrases[state] = self.phrases[link[state]] + own
        self.notices = [sorted(place for place in ends if place[0] >= len(phrases)) for ends in self.automaton.ends]
        self.telling = [len({self.labels[number] for number, _ in places}) == 1 for places in self.notices]

    def runs(self, words: list[bytes]):
        """For each word that ends a run of two or more: (index after it, state, length of the run)."""
        step, link, length = self.automaton.step, self.automaton.link, self.automaton.length
        known, state, run = self.vocabulary, 0, 0
        for end, word in enumerate(words, 1):
            if word not in known:
                state = run = 0
                continue
            while word not in step[state]:
                state = link[state]
                run = length[state]
            state = step[state][word]
            run += 1
            if run > 1:
                yield end, state, run

    def scan(self, raw: bytes) -> tuple:
        words = words_of(raw)
        starts, found, chains, spans = [], set(), {}, {}

        def chain(end: int, state: int, run: int) -> None:
            for number, at in self.notices[state]:
                first, covered, text_end, notice_end, told = chains.get(number, (0, 0, -WIDEST_GAP - 1, 0, False))
                if end - run < text_end or at - run < notice_end or end - run - text_end > WIDEST_GAP:
                    if covered > run and end - text_end <= WIDEST_GAP:
                        continue  # the chain at hand is better than a new one
                    first, covered, told = end - run, 0, False
                covered += run
                told |= self.telling[state] or (at == self.sizes[number] and run >= COVERAGE * at)
                chains[number] = first, covered, end, at, told
                if covered >= (COVERAGE if told else 1) * self.sizes[number]:
                    share = covered / self.sizes[number]
                    spans[self.labels[number], first] = end, max(share, spans.get((self.labels[number], first), (0, 0))[1])

        longest = (0, 0, 0)
        for end, state, run in self.runs(words):
            for number in self.phrases[state]:
                if self.sizes[number] <= run:
                    starts.append(end - self.sizes[number])
                    found.add(self.labels[number])
            if longest[2] >= SHORTEST_RUN and (end != longest[0] + 1 or run <= longest[2]):
                chain(*longest)  # it could not be made longer
            longest = end, state, run
        if longest[2] >= SHORTEST_RUN:
            chain(*longest)
        labels = found | {label for label, _ in spans}
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(found)),
                ",".join(sorted(labels)), 1.0 if found else max((share for _, share in spans.values()), default=0.0),
                [{"label": label, "first_word": first, "end_word": end, "coverage": share}
                 for (label, first), (end, share) in sorted(spans.items(), key=lambda span: (span[0][1], span[0][0]))])


SPAN = "struct<label string, first_word long, end_word long, coverage double>"
ARROW_SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()),
                        ("coverage", pa.float64())])
COLUMNS = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
           "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "spans": pa.list_(ARROW_SPAN)}


def _scans(phrases: dict[str, str], notices: list[tuple[str, str]]):
    scanner = Scanner(phrases, notices)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = zip(*map(scanner.scan, utf8(batch.column("text"))))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, COLUMNS.values()))],
            ["doc_id", *COLUMNS])

    return convert


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Counts and
    positions in the first columns are those of ``phrases``; ``spans`` are the
    covered ``notices``.  ``score`` is 1 with a phrase, else the largest share of a
    notice that is covered.  A null text has no words.  Every row gives a row.
    """
    return map_batches(
        docs.select("doc_id", "text"), partial(_scans, phrases or PHRASES, notices or NOTICES),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        f"labels string, score double, spans array<{SPAN}>")
