"""Removing benchmark passages with a suffix automaton of the benchmark's words.

The automaton accepts every run of words that occurs in an item. Reading a text
word by word, it keeps the longest run that ends at the current word and
occurs in an item. A run as long as a window is a leak, and all its words are hit.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import staged

WINDOW = 10
#: Words of all items that one automaton holds; a larger benchmark takes several, one pass over the texts each.
AUTOMATON_WORDS = 1_000_000
#: A document with a larger share of hit words is dropped as a whole.
MAX_COVERAGE = 0.5

LEAKS = "struct<n_words: int, hits: array<int>, items: array<string>, cleaned: string>"

# Lower-cases A-Z and turns every ASCII character but digits and letters into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of items.

    State 0 is the root. ``length`` is the longest run a state stands for, and ``link``
    the state of the longest suffix that isn't in it. Most states can be followed by one
    word only: ``word`` and ``next`` hold it and where it leads, and ``more`` the other words
    of the rest. ``holder`` is the nearest state, itself or a suffix, that stands for a whole window of an item.
    """

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.ids = [k for k, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        self.word, self.next, self.link, self.length = array("i", [-1]), array("i", [0]), array("i", [-1]), array("i", [0])
        self.more: dict[int, dict[int, int]] = {}
        coded = [array("i", [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for _, words in items]
        for words in coded:
            last = 0
            for w in words:
                last = self._extend(last, w)
        #: Lengths of windows: the usual one, and those of shorter items, which are windows as a whole.
        self.shortest = min([window, *(len(w) for w in coded if w)])
        owners = array("i")  # state, window length and item, one after the other
        for i, words in enumerate(coded):
            size = min(window, len(words))
            for state, run in self.walk(words) if words else ():
                if run >= size:
                    owners.extend((self._cut(state, size), size, i))
        # The items of a state's windows stand together; ``first`` tells where.
        table = np.unique(np.array(owners, np.int32).reshape(-1, 3), axis=0)
        self.size, self.item = array("i", table[:, 1].tobytes()), array("i", table[:, 2].tobytes())
        first = np.searchsorted(table[:, 0], np.arange(len(self.link) + 1)).astype(np.int32)
        self.first = array("i", first.tobytes())
        self.holder = array("i", bytes(4 * len(self.link)))
        for state in np.argsort(np.array(self.length), kind="stable").tolist():  # a suffix comes before what it ends
            if state:
                self.holder[state] = state if self.first[state] < self.first[state + 1] else self.holder[self.link[state]]

    def _follow(self, state: int, w: int) -> int:
        """Where word ``w`` leads from ``state``; -1 if it can't follow."""
        if self.word[state] == w:
            return self.next[state]
        more = self.more.get(state)
        return -1 if more is None else more.get(w, -1)

    def _lead(self, state: int, w: int, to: int) -> None:
        """Let word ``w`` lead from ``state`` to ``to``."""
        if self.word[state] in (-1, w):
            self.word[state], self.next[state] = w, to
        else:
            self.more.setdefault(state, {})[w] = to

    def _extend(self, last: int, w: int) -> int:
        """Append a word after state ``last``; returns the state of the longer run."""
        there = self._follow(last, w)
        if there >= 0 and self.length[there] == self.length[last] + 1:
            return there
        new = None
        if there < 0:
            new = self._state(self.length[last] + 1)
            while last != -1 and (there := self._follow(last, w)) < 0:
                self._lead(last, w, new)
                last = self.link[last]
            if last == -1:
                return new
        if self.length[there] == self.length[last] + 1:
            self.link[new] = there
            return new
        twin = self._state(self.length[last] + 1)
        self.word[twin], self.next[twin] = self.word[there], self.next[there]
        if there in self.more:
            self.more[twin] = dict(self.more[there])
        self.link[twin], self.link[there] = self.link[there], twin
        while last != -1 and self._follow(last, w) == there:
            self._lead(last, w, twin)
            last = self.link[last]
        if new is None:
            return twin
        self.link[new] = twin
        return new

    def _state(self, length: int) -> int:
        for column, value in ((self.word, -1), (self.next, 0), (self.length, length), (self.link, 0)):
            column.append(value)
        return len(self.word) - 1

    def _cut(self, state: int, size: int) -> int:
        """The state of the suffix of ``size`` words."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state, and the length of the longest run that ends here."""
        state = run = 0
        for w in words:
            while (to := self._follow(state, w)) < 0 and state:
                state = self.link[state]
                run = self.length[state]
            if to >= 0:
                state, run = to, run + 1
            yield state, run

    def found(self, state: int, run: int) -> tuple[int, set[int]]:
        """Length of the longest window that ends here (0: none), and the items of all that do."""
        longest, items = 0, set()
        state = self.holder[state]
        while state:  # the states met stand for ever shorter windows, so there are at most ``window``
            for i in range(self.first[state], self.first[state + 1]):
                if self.size[i] <= run:
                    longest = max(longest, self.size[i])
                    items.add(self.item[i])
            state = self.holder[self.link[state]]
        return longest, items

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words are hit (booleans), and the items whose windows occur."""
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int32, len(words))
        hit, items = np.zeros(len(words), bool), set()
        # A window needs an unbroken run of the items' own words.
        runs = np.array(spans(codes >= 0), np.int64).reshape(-1, 2)
        for a, b in runs[runs[:, 1] - runs[:, 0] >= self.shortest].tolist():
            for i, (state, run) in enumerate(self.walk(codes[a:b].tolist()), a + 1):
                if run >= self.shortest:
                    size, of = self.found(state, run)
                    if size:
                        hit[i - size:i] = True
                        items |= of
        return hit, items


def automata(benchmark: DataFrame, window: int = WINDOW, most_words: int = AUTOMATON_WORDS) -> Iterator[ItemAutomaton]:
    """Automata that hold all items (``item_id``, ``text``) between them, of about ``most_words`` words each."""
    held, size = [], 0
    for r in benchmark.select("item_id", "text").toLocalIterator():
        words = words_of(r["text"])
        if held and size + len(words) > most_words:
            yield ItemAutomaton(held, window)
            held, size = [], 0
        held.append((r["item_id"], words))
        size += len(words)
    yield ItemAutomaton(held, window)


def spans(hit: np.ndarray) -> list[int]:
    """Start and end of each run of true values, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8))).tolist()


def cut(text: str, hits: list[int]) -> str:
    """``text`` without its hit words and what stands between them; a space takes the place of each span."""
    data = text.encode("utf-8", "replace")
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_WORD_BYTES))]
    kept, at = [], 0
    for a, b in zip(hits[::2], hits[1::2]):
        kept.append(data[at:words[a][0]].rstrip())
        at = words[b - 1][1]
    return b" ".join([*kept, data[at:].lstrip()]).decode().strip()


def lookup(automaton: Broadcast, cut_below: float | None = None) -> Callable[..., Column]:
    """A column function of the text and the leaks found so far that adds those of ``automaton``.

    ``cleaned`` is the text without its hits where at most the share ``cut_below`` of the words is hit, else null.
    """
    @F.arrow_udf(LEAKS)
    def look(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for t, known in zip(texts, before):
            text, known = t.as_py(), known.as_py() or {"hits": [], "items": []}
            words = words_of(text)
            hit, new = automaton.value.match(words)
            for a, b in zip(known["hits"][::2], known["hits"][1::2]):
                hit[a:b] = True
            hits, names = spans(hit), (automaton.value.ids[i] for i in new)
            rows.append({"n_words": len(words), "hits": hits, "items": sorted({*known["items"], *(str(k) for k in names if k is not None)}),
                         "cleaned": cut(text, hits) if hits and cut_below is not None and hit.sum() <= cut_below * len(words) else None})
        return pa.array(rows, pa.struct([("n_words", pa.int32()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string())), ("cleaned", pa.string())]))

    return look.asNondeterministic()  # else a filter on its result runs it a second time


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_words: int = AUTOMATON_WORDS, *, cut_below: float | None = None) -> DataFrame:
    """Look for the benchmark's windows in every ``text`` of ``docs``.

    A window is ``window`` consecutive words of an item, or a shorter item as a
    whole. Returns ``row`` (all columns of ``docs``) and ``leaks``: ``n_words``,
    ``hits`` (word positions of the hit spans: start, end, start, ...),
    ``items``, the ids of the items whose windows occur, as strings, and ``cleaned``: the text
    without its hits, if there are any and they are at most the share ``cut_below`` of its words. Null has no
    words. Items without words never occur; those without an id are found, but not named.
    Where the benchmark takes several automata, what one has found is written before the next is sent, so a task never holds two.
    """
    found, sent = docs.select(F.struct("*").alias("row"), F.lit(None).cast(LEAKS).alias("leaks")), None
    for automaton in automata(benchmark, window, most_words):
        if sent:
            found = staged(found, "leaks")
            sent.unpersist()
        sent = docs.sparkSession.sparkContext.broadcast(automaton)
        found = found.select("row", lookup(sent, cut_below)(F.col("row.text"), F.col("leaks")).alias("leaks"))
    return found


def hit_words(leaks: str = "leaks") -> Column:
    """Number of hit words."""
    ends = F.transform(F.col(f"{leaks}.hits"), lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(ends, F.lit(0), lambda a, b: a + b).cast("long")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, max_coverage: float = MAX_COVERAGE, window: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages.

    Hit spans are cut out of the text, and ``n_chars``, if there is one, follows. A
    document of which more than ``max_coverage`` is hit goes as a whole. All
    others stay as they are.
    """
    found = find_leaks(docs, benchmark, window, cut_below=max_coverage).where(hit_words() <= max_coverage * F.col("leaks.n_words"))
    cleaned = found.select("row", F.col("leaks.cleaned").alias("cleaned"))
    changed = {"text": F.coalesce("cleaned", "row.text"), "n_chars": F.coalesce(F.length("cleaned").cast("long"), F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return cleaned.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])
