"""Text probability under a subword lattice.

A vocabulary piece has a probability, and a word may be cut into pieces in many
ways. A word's probability is the sum over all of them, found by the forward
recursion in log space; a text's is the product over its words and the end. No
piece spans a space, so each distinct word is scored once for the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import staged

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: Stands for the end of a text; it holds a space, so no word equals it.
END = "end of text"
#: Words that most texts share are scored where the texts are read; the rest are joined. This many at most are sent to every task.
SHARED_WORDS = 100_000
#: Longer words are scored one at a time.
LONG_WORD = 48

_PRIME = np.uint64(1099511628211)


class Lattice:
    """Marginal word probabilities from piece weights.

    ``pieces`` maps each piece to its natural log-probability. A character may
    also be spelled by its UTF-8 bytes, each at log-probability ``byte``, so every
    word has a probability.
    """

    def __init__(self, pieces: dict[str, float], byte: float):
        self.pieces, self.byte = pieces, byte
        self.longest = max(map(len, pieces), default=1)

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of the pieces, and their weights."""
        found = {0: -np.inf}
        for piece, weight in self.pieces.items():
            h = np.zeros(1, np.uint64)
            for c in piece:
                h = (h + np.uint64(ord(c))) * _PRIME
            found[int(h[0])] = weight
        keys = np.array(sorted(found), np.uint64)
        return keys, np.array([found[int(k)] for k in keys])

    def spelled(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of spelling characters by their bytes."""
        return self.byte * (1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))

    def one(self, word: str) -> float:
        """Forward recursion over a single word."""
        text = WORD_START + word
        spelled = self.spelled(np.array([ord(c) for c in text]))
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = [forward[end - 1] + spelled[end - 1]]
            for start in range(max(0, end - self.longest), end):
                weight = self.pieces.get(text[start:end])
                if weight is not None:
                    ways.append(forward[start] + weight)
            top = max(ways)
            forward.append(top + float(np.log(sum(np.exp(w - top) for w in ways))))
        return forward[-1]

    def many(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word; words of one length advance together."""
        out = np.empty(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        keys, weights = self.table
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            if n > LONG_WORD:
                out[rows] = [self.one(words[i]) for i in rows]
                continue
            codes = np.array([WORD_START + words[i] for i in rows], dtype=f"<U{n + 1}").view(np.uint32).reshape(len(rows), n + 1)
            forward = np.full((n + 2, len(rows)), -np.inf)
            forward[0] = 0.0
            for start in range(n + 1):
                forward[start + 1] = np.logaddexp(forward[start + 1], forward[start] + self.spelled(codes[:, start]))
                h = np.zeros(len(rows), np.uint64)
                for end in range(start, min(n + 1, start + self.longest)):
                    h = (h + codes[:, end]) * _PRIME
                    at = np.searchsorted(keys, h)
                    at[at == len(keys)] = 0
                    hit = np.flatnonzero(keys[at] == h)
                    if len(hit):
                        forward[end + 1, hit] = np.logaddexp(forward[end + 1, hit], forward[start, hit] + weights[at[hit]])
            out[rows] = forward[n + 1]
        return out


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "replace").lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its uses in rows where ``learn`` is true, for all words of ``docs`` (``text``, ``learn``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            learned: Counter = Counter()
            other: set[bytes] = set()
            for t, learn in zip(b.column("text"), b.column("learn").to_pylist()):
                (learned if learn else other).update(words_of(t.as_py()))
                if learn:
                    learned[END.encode()] += 1
            other.difference_update(learned)
            words = [*learned, *other]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array([*learned.values(), *[0] * len(other)], pa.int64())], ["word", "n"])

    return docs.select("text", "learn").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_lattice(counts: DataFrame, vocabulary: bytes) -> Lattice:
    """Weigh the pieces of a SentencePiece ``vocabulary`` (the file's bytes) by their use in the words of ``counts``.

    A file of merge ranks has no probabilities, so every word seen in learning is
    cut by the vocabulary's own rule and the pieces' shares of all uses, with one added to
    each, become their weights. Only one number for each piece reaches the driver.
    """
    import sentencepiece

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        sums = np.zeros(cutter.get_piece_size(), np.int64)
        for b in batches:
            cuts = cutter.encode(b.column("word").to_pylist(), num_threads=1)
            np.add.at(sums, np.fromiter(chain.from_iterable(cuts), np.int64), np.repeat(b.column("n").to_numpy(), list(map(len, cuts))))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(sums[at])], ["piece", "n"])

    own = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    used = counts.where((F.col("n") > 0) & (F.col("word") != END)).mapInArrow(run, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    sums = dict(used.toPandas().itertuples(index=False))
    ends = 1 + (counts.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0)
    real = [i for i in range(own.get_piece_size()) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i))]
    spelled = sum(n for i, n in sums.items() if own.is_byte(i)) + 256
    total = sum(sums.get(i, 0) + 1 for i in real) + spelled + ends
    lattice = Lattice({own.id_to_piece(i): float(np.log((sums.get(i, 0) + 1) / total)) for i in real}, float(np.log(spelled / 256 / total)))
    lattice.pieces[END] = float(np.log(ends / total))
    return lattice


def weigh_words(counts: DataFrame, lattice: Lattice) -> DataFrame:
    """``counts`` with ``weight``, the natural log-probability of each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = b.column("word").to_pylist()
            weights = lattice.many(words)
            weights[[i for i, w in enumerate(words) if w == END]] = lattice.pieces[END]
            yield pa.RecordBatch.from_arrays([b.column("word"), b.column("n"), pa.array(weights)], ["word", "n", "weight"])

    return counts.mapInArrow(run, "word string, n long, weight double")


def most_used(table: DataFrame, most: int) -> DataFrame:
    """The words of ``table`` with the most uses: all above a number of uses that at most ``most`` words exceed.

    The number comes from a histogram whose steps grow by an eighth of a doubling, so its size doesn't grow with the corpus.
    """
    step = F.floor(F.log2("n") * 8)
    seen = table.where("n > 0")
    room, least = most, None
    for r in seen.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        room -= r["count"]
        if room < 0:
            break
        least = r["step"]
    return seen.where(F.lit(False) if least is None else step >= least)


def score(docs: DataFrame, vocabulary: bytes, shared_words: int = SHARED_WORDS) -> DataFrame:
    """Score every row's whole ``text`` with word counts and the lattice, both learned where ``learn`` is true.

    Returns ``doc_id``, ``learn``, ``n_tokens`` (words and the end), ``n_known``
    (those seen in learning), ``train_tokens``, ``base_score`` (word counts with one added)
    and ``score`` (the lattice), as log10 probabilities. Null and empty texts
    are an end alone. The most frequent words, at most ``shared_words``, are scored on
    reading; all others are joined to the table of distinct words. Rows that
    repeat a ``doc_id`` are scored apart.
    """
    counts = staged(count_words(docs), "word-counts")
    lattice = fit_lattice(counts, vocabulary)
    whole = counts.agg(F.sum("n").alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("v")).first()
    total, distinct = whole["n"] or 0, whole["v"]
    table = staged(weigh_words(counts, lattice), "word-weights")
    frequent = most_used(table, shared_words).toPandas()
    known = {w.encode(): (n, s) for w, n, s in frequent.itertuples(index=False)}
    end = table.where(F.col("word") == END).select("n", "weight").first() or (0, lattice.pieces[END])
    shared = docs.sparkSession.sparkContext.broadcast(known)

    schema = "row long, doc_id long, learn boolean, word string, uses long, tokens long, seen long, base double, weight double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row of sums for each text, and one for each of its rarer words."""
        look = shared.value.get
        for b in batches:
            out: list[tuple] = []
            for row, doc_id, learn, t in zip(b.column("row").to_pylist(), b.column("doc_id").to_pylist(), b.column("learn").to_pylist(), b.column("text")):
                bag = Counter(words_of(t.as_py()))
                found = [(n, *x) for w, n in bag.items() if (x := look(w))]
                n, c, s = np.array([(1, *end), *found]).T
                # The name of the sums' row holds a space, so it matches no word and no two are equal.
                out.append((row, doc_id, learn, f" {row}", 0, bag.total() + 1, int(n[c > 0].sum()), float(n @ np.log10(c + 1)), float(n @ s)))
                if len(found) < len(bag):
                    out += [(row, None, None, w.decode(), n, 0, 0, 0.0, 0.0) for w, n in bag.items() if w not in shared.value]
                if len(out) > 50_000:
                    yield batch(out)
                    out = []
            if out:
                yield batch(out)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [x.split()[0] for x in schema.split(", ")])

    parts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "learn", "text").mapInArrow(run, schema)
    rare = table.select(F.col("word").alias("w"), F.col("n").alias("c"), F.col("weight").alias("s"))
    joined = parts.join(rare, F.col("word") == F.col("w"), "left")
    uses, times = F.col("uses"), F.coalesce(F.col("c"), F.lit(0))
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("learn").alias("learn"), F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("seen") + F.when(times > 0, uses).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + uses * F.log10(times + 1)).alias("base"),
        F.sum(F.col("weight") + F.coalesce(uses * F.col("s"), F.lit(0.0))).alias("weight"))
    return sums.select("doc_id", "learn", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
                       (F.col("weight") / float(np.log(10))).alias("score"))
