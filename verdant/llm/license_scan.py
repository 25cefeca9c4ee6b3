"""License texts found by templates with optional and replaceable regions.

A template is the wording of a license or of its notice.  ``[...]`` encloses words that may be left
out, ``{2-5}`` stands for two to five words of any kind; all other words are mandatory and must
match exactly, so a license text with a condition put in or changed is not taken for the license.
Each template becomes an automaton over words, so line breaks, punctuation and
letter case do not matter.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from verdant.llm.shared import read_table

# Phrases that count wherever their words stand together, with the label each gives.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Label and wording of license notices and of whole license texts.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0 [the license]"),
    ("apache-2.0", "apache license version 2 0 january 2004"),
    ("mit", "licensed under the mit license"),
    ("mit", "released under the mit license"),
    ("mit", "distributed under the mit license"),
    ("mit", "available under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of {1-6} and associated documentation files "
            "[the software] to deal in the {1-3} without restriction including without limitation the rights to use copy modify merge "
            "publish distribute sublicense and or sell copies of the {1-3} and to permit persons to whom the {1-3} is furnished to do so "
            "subject to the following conditions the above copyright notice and this permission notice [including the next paragraph] "
            "shall be included in all copies or substantial portions of the {1-3} the {1-3} is provided as is without warranty of any kind "
            "express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and "
            "noninfringement in no event shall {1-12} be liable for any claim damages or other liability whether in an action of contract "
            "tort or otherwise arising from out of or in connection with the {1-3} or the use or other dealings in the {1-3}"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies the software is provided as is and "
            "{1-12} disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness "
            "in no event shall {1-12} be liable for any special direct indirect or consequential damages or any damages whatsoever "
            "resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising out "
            "of or in connection with the use or performance of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
            "conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the "
            "following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and "
            "the following disclaimer in the documentation and or other materials provided with the distribution [[3] neither the name of "
            "{1-12} nor the names of its contributors may be used to endorse or promote products derived from this software without "
            "specific prior written permission] this software is provided by {1-12} as is and any express or implied warranties including "
            "but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event "
            "shall {1-12} be liable for any direct indirect incidental special exemplary or consequential damages including but not limited "
            "to procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any "
            "theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of "
            "the use of this software even if advised of the possibility of such damage"),
    ("gpl", "licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version {1-2}"),
    ("cc-by-nc", "licensed under [a] cc by nc [sa] [nd] [{1-2}]"),
    ("cc-by-nc", "creative commons attribution noncommercial [sharealike] [noderivatives] [{1-2}]"),
    ("cc-by-sa", "licensed under [a] cc by sa [{1-2}]"),
)

# A notice behind one of these words says the opposite ("t" ends "isn't").
DENIALS = {"not", "never", "t"}

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_MARKUP = re.compile(r"\[|\]|\{(\d+)-(\d+)\}|[^\s\[\]{}]+")


class TemplateAutomaton:
    """Automaton over words for one template."""

    def __init__(self, template: str):
        self._next: list[dict[str, int]] = [{}]  # state -> word -> state
        self._any: dict[int, int] = {}  # state -> state, by any word
        self._free: dict[int, set[int]] = defaultdict(set)  # state -> states reached without a word
        opened: list[int] = []
        at = 0
        for mark in _MARKUP.finditer(template):
            if mark[0] == "[":
                opened.append(at)
            elif mark[0] == "]":
                self._free[opened.pop()].add(at)
            elif mark[1]:
                low, high = int(mark[1]), int(mark[2])
                places = [at] + [self._state() for _ in range(high)]
                for a, b in zip(places, places[1:]):
                    self._any[a] = b
                at = places[-1]
                for p in places[low:-1]:
                    self._free[p].add(at)
            else:
                new = self._state()
                self._next[at][mark[0]] = new
                at = new
        self._end = at
        self.first_words = {w for s in self._closed({0}) for w in self._next[s]}

    def _state(self) -> int:
        self._next.append({})
        return len(self._next) - 1

    def _closed(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self._free.get(todo.pop(), ()):
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return seen

    def matches(self, words: list[str], start: int) -> bool:
        """Whether the template's wording begins at word ``start``."""
        states = self._closed({0})
        for i in range(start, len(words)):
            if self._end in states:
                return True
            after = {self._next[s][words[i]] for s in states if words[i] in self._next[s]}
            after |= {self._any[s] for s in states if s in self._any}
            if not after:
                return False
            states = self._closed(after)
        return self._end in states


class LicenseScanner:
    """Finds base phrases and templates in one text at a time."""

    def __init__(self, phrases: dict[str, str], templates: tuple[tuple[str, str], ...]):
        self._phrases = [(tuple(p.split()), label) for p, label in phrases.items()]
        automata = [(label, TemplateAutomaton(t)) for label, t in templates]
        self._starts = defaultdict(list)
        for label, a in automata:
            for w in a.first_words:
                self._starts[w].append((label, a))
        self._phrase_starts = {p[0] for p, _ in self._phrases}
        self._of_interest = self._phrase_starts | set(self._starts)

    def scan(self, text: str | None) -> tuple:
        """n_words, n_base, first_word, last_word, base_labels, labels, score."""
        words = _WORD.findall((text or "").translate(_LOWER))
        places, base, found = [], set(), set()
        if not self._of_interest.isdisjoint(words):
            for i, word in enumerate(words):
                if word not in self._of_interest:
                    continue
                for phrase, label in self._phrases:
                    if phrase[0] == word and tuple(words[i : i + len(phrase)]) == phrase:
                        places.append(i)
                        base.add(label)
                if i and words[i - 1] in DENIALS:
                    continue
                for label, automaton in self._starts.get(word, ()):
                    if label not in found and automaton.matches(words, i):
                        found.add(label)
        score = 1.0 if found else 0.5 if base else 0.0
        return (
            len(words), len(places), places[0] if places else None, places[-1] if places else None,
            ",".join(sorted(base)), ",".join(sorted(base | found)), score,
        )


COLUMNS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = BASE_PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
) -> DataFrame:
    """One row for each row of ``docs``: its key, the number of words, places of base phrases with
    the first and last of them, labels of base phrases, all labels, and a score: 1 if a template
    matches, 0.5 if only a base phrase does, else 0.

    NULL and empty texts have no words and no labels (empty strings); repeated rows are all kept.
    Phrases and templates are written in lower case.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(phrases, templates)
        for batch in batches:
            out = pd.DataFrame([scanner.scan(t) for t in batch["text"]], columns=names)
            out = out.astype({"first_word": "Int64", "last_word": "Int64"})
            out.insert(0, key, batch["key"].array)
            yield out

    slim = docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
    return slim.mapInPandas(scan, f"`{key}` {slim.schema['key'].dataType.simpleString()}, {COLUMNS}")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and labels of every document."""
    return scan_licenses(read_table(spark, root, "documents"))
