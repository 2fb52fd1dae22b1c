"""Trigram queries from regular expressions, answered by a small inverted index.

A text can match an expression only if it holds certain runs of three
characters. ``trigram_query`` derives that condition as a tree of AND and OR,
and ``TrigramIndex`` answers it from postings lists. Letters are compared in
lower case, so the condition also holds for expressions that ignore case.
"""

from __future__ import annotations

from re import _constants as kind
from re import _parser

import numpy as np

ANY = True  # the query of an expression that needs no trigram
MOST_STRINGS = 48

_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


def _strings(node) -> set[str] | None:
    """All strings that a part of an expression matches, or None if there are too many."""
    op, value = node
    if op is kind.LITERAL:
        return {chr(value).lower()}
    if op is kind.AT:
        return {""}
    if op is kind.SUBPATTERN:
        return _product(value[-1])
    if op is kind.BRANCH:
        found = [_product(branch) for branch in value[1]]
        return set().union(*found) if None not in found else None
    if op is kind.IN and all(item[0] is kind.LITERAL for item in value):
        return {chr(item[1]).lower() for item in value}
    if op is kind.MAX_REPEAT and value[1] == 1:
        found = _product(value[2])
        return found | {""} if found is not None and value[0] == 0 else found
    return None


def _product(nodes) -> set[str] | None:
    out = {""}
    for node in nodes:
        found = _strings(node)
        if found is None or len(out) * len(found) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in found}
    return out


def _both(queries: list):
    queries = [q for q in queries if q is not ANY]
    return ("and", queries) if queries else ANY


def _either(queries: list):
    return ANY if ANY in queries else ("or", queries)


def _of_strings(strings: set[str]):
    return _either([_both(sorted({s[i:i + 3] for i in range(len(s) - 2)})) for s in sorted(strings)])


def _query(nodes):
    parts, run = [], {""}
    for node in nodes:
        found = _strings(node)
        if found is not None and len(run) * len(found) <= MOST_STRINGS:
            run = {a + b for a in run for b in found}
            continue
        parts.append(_of_strings(run))
        run = found or {""}
        op, value = node
        if found is None and op is kind.SUBPATTERN:
            parts.append(_query(value[-1]))
        elif found is None and op is kind.BRANCH:
            parts.append(_either([_query(branch) for branch in value[1]]))
        elif found is None and op is kind.MAX_REPEAT and value[0] > 0:
            parts.append(_query(value[2]))
    return _both([*parts, _of_strings(run)])


def trigram_query(expression: str):
    """``ANY``, a trigram, or ``("and" | "or", queries)``: what each text that matches must hold."""
    return _query(_parser.parse(expression))


def trigrams(query) -> set[str]:
    if query is ANY:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(trigrams, query[1]))


class TrigramIndex:
    """Postings of the wanted trigrams over one block of texts after another."""

    def __init__(self, wanted: set[str]):
        self.numbers = {t: i for i, t in enumerate(sorted(wanted), 1)}
        self.table = np.zeros(1 << 24, np.uint16)
        for trigram, number in self.numbers.items():
            a, b, c = trigram.encode("ascii")
            self.table[a << 16 | b << 8 | c] = number

    def load(self, texts: list[bytes]) -> None:
        """Index these texts in place of the last ones."""
        data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n\n\n", np.uint8)]
        found = self.table[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
        places = np.flatnonzero(found)
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.count = len(texts)
        self.postings = np.unique(found[places].astype(np.int64) * self.count + np.searchsorted(ends, places, side="right"))

    def search(self, query) -> np.ndarray:
        """The texts that satisfy a query, as ascending positions in the block."""
        if query is ANY:
            return np.arange(self.count)
        if isinstance(query, str):
            first = self.numbers[query] * self.count
            return self.postings[slice(*np.searchsorted(self.postings, [first, first + self.count]))] - first
        found = self.search(query[1][0])
        for other in query[1][1:]:
            found = (np.intersect1d if query[0] == "and" else np.union1d)(found, self.search(other))
        return found
