"""Token ids of a corpus in compressed blocks that can be read from any document on.

Each block is compressed with a grammar, after Re-Pair: frequent pairs of neighbouring ids are replaced by
new symbols, then frequent pairs of the result, until no further pass pays off. The block keeps the pair behind each
symbol and the number of ids it stands for, so a reader finds the symbols of any stretch of ids
and expands no others.

A passage is cut into ids word by word, and a worker remembers the ids of words it has met.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, repeat
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from strata.session import work_path

#: Ids of a block, at least, unless a partition ends; a document is never split.
BLOCK = 1 << 18
#: A pair is frequent if it occurs this often in a block.
FREQUENT = 16
#: A pass over a block has to shorten it by this share.
LEAST_GAIN = 0.01
#: Words whose ids a worker remembers.
REMEMBERED = 500_000

#: White space of more than one byte in UTF-8.
WIDE_SPACE = [c.encode() for c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"]
#: A mark that follows a letter or digit starts a new word, so that a word is the same before a comma and a full stop.
MARKS = ",.;:!?"
#: New words that the tokenizer takes in one text, and in one call.
TOGETHER, LEARNED = 64, 4096

BLOCKS = ("part int, block int, before long, n_ids long, doc_ids array<long>, sizes array<long>, "
          "first_symbol int, pairs binary, lengths binary, symbols binary")

_HASH, _HASH_BITS = np.uint64(0x9E3779B97F4A7C15), 16


def _bytes_of(characters: str) -> np.ndarray:
    """For each byte, whether it is one of the ASCII ``characters``."""
    return np.isin(np.arange(256), list(characters.encode()))


_SPACE, _PLAIN = _bytes_of("\t\n\v\f\r "), _bytes_of(ascii_letters + digits)


def word_starts(text: np.ndarray, marks: str) -> np.ndarray:
    """Where the words of ``text``, UTF-8 bytes, start. Byte-level tokenizers never join characters across these places.

    A word has the white space before it. One of ``marks`` starts a word if an ASCII or Latin-1 letter or a digit precedes it.
    """
    space = _SPACE[text]
    for lead in {c[0] for c in WIDE_SPACE}:
        at = np.flatnonzero(text == lead)
        for c in (c for c in WIDE_SPACE if c[0] == lead):
            here = at[np.all([text[at + k] == c[k] for k in range(1, len(c))], axis=0)] if len(at) else at
            for k in range(len(c)):
                space[here + k] = True
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    at = np.flatnonzero(_bytes_of(marks)[text])
    at = at[at > 1]
    last, lead = text[at - 1], text[at - 2]
    latin = (lead == 0xC3) & (last != 0x97) & (last != 0xB7)  # without the signs for times and divided by
    starts[at[_PLAIN[last] | latin]] = True
    return starts


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers."""

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every task has its own process
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        split = self.tokenizer.pre_tokenizer
        self.by_word = isinstance(split, ByteLevel) and not split.add_prefix_space and self.tokenizer.normalizer is None
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.marks = "".join(m for m in MARKS if m not in "".join(added.values()))
        self.first_symbol = self.tokenizer.get_vocab_size()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        # Byte-level vocabularies write each byte as one character.
        self.n_bytes = np.zeros(max([*vocabulary.values(), *added], default=-1) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.n_bytes[list(added)] = [len(t.encode()) for t in added.values()]
        self.forget()

    def forget(self) -> None:
        """Start with no remembered words: the number of each, the ids of all, and where each word's end, in bytes."""
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = bytearray(), array("q", [0])

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        if not self.by_word:
            texts = texts.to_pylist() if isinstance(texts, pa.Array) else texts
            return [array("I", f.ids).tobytes() for f in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        column = texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        _, bounds, content = column.buffers()
        bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
        if bounds[0] == bounds[-1]:
            return [b""] * len(texts)
        content, bounds = content.slice(bounds[0], bounds[-1] - bounds[0]), bounds - bounds[0]
        starts = word_starts(np.frombuffer(content, np.uint8), self.marks)
        starts[bounds[:-1][bounds[:-1] < bounds[-1]]] = True
        cuts = np.append(np.flatnonzero(starts), bounds[-1])
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), content]).dictionary_encode()
        places = self.numbers(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        known = pa.Array.from_buffers(pa.large_binary(), len(self.known), [None, pa.py_buffer(self.ends), pa.py_buffer(self.ids)])
        _, until, ids = known.take(pa.array(places[words.indices.to_numpy()])).buffers()
        of_texts, ids = np.frombuffer(until, np.int64)[np.searchsorted(cuts, bounds)], memoryview(ids)
        return [ids[a:b].tobytes() for a, b in pairwise(of_texts.tolist())]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each of the distinct ``words``; those not met before go through the tokenizer."""
        if len(self.known) > REMEMBERED:
            self.forget()
        places = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = [words[i] for i in np.flatnonzero(places < 0).tolist()]
        if new:
            first = len(self.known)
            places[places < 0] = np.arange(first, first + len(new))
            self.known.update(zip(new, range(first, first + len(new))))
            for at in range(0, len(new), LEARNED):
                self.learn(new[at:at + LEARNED])
        return places

    def learn(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``.

        The tokenizer takes many words in one text, which costs less than a text for each. Words that it could
        join lie in different texts. The bytes behind the ids tell where each word ends.
        """
        data, until = b"".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        apart = ~word_starts(np.frombuffer(data, np.uint8), self.marks)[until[:-1]]
        apart[TOGETHER - 1::TOGETHER] = True
        texts = [data[a:b].decode() for a, b in pairwise([0, *until[:-1][apart].tolist(), len(data)])]
        ids = np.array([i for f in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) for i in f.ids], "<u4")
        reached = np.append(0, np.cumsum(self.n_bytes[ids]))
        ends = np.searchsorted(reached, until)
        if reached[-1] != until[-1] or (reached[ends] != until).any():  # the tokenizer left out or changed some bytes
            found = [f.ids for f in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
            ids, ends = np.array([i for f in found for i in f], "<u4"), np.cumsum([len(f) for f in found])
        self.ends.frombytes((ends * 4 + len(self.ids)).tobytes())
        self.ids += ids.tobytes()


@lru_cache(1)
def encoder(tokenizer: bytes) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(tokenizer)


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * _HASH >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols that stand for ``ids``, and the pairs (left << 32 | right) behind those from ``first_symbol`` on.

    A pass replaces all frequent pairs at once. Where two overlap, the more frequent one is replaced.
    """
    symbols, rules = ids.astype(np.int64), [np.empty(0, np.int64)]
    new = first_symbol
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        ordered = np.sort(pairs)
        ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]), len(ordered) - 1)
        counts = np.diff(ends, prepend=-1)
        often = np.flatnonzero(counts >= FREQUENT)
        frequent = ordered[ends[often]][np.argsort(-counts[often], kind="stable")]
        none = len(frequent)
        # Where two pairs share a slot, the less frequent one waits for the next pass.
        table = np.full(1 << _HASH_BITS, none, np.int32)
        table[_slot(frequent)[::-1]] = np.arange(none - 1, -1, -1)
        rank = table.take(_slot(pairs))
        np.putmask(rank, np.append(frequent, -1).take(rank) != pairs, none)
        again = np.flatnonzero((rank[1:] == rank[:-1]) & (rank[1:] < none))
        if len(again):  # one id several times in a row: every second pair
            place = np.arange(len(again))
            start = np.maximum.accumulate(np.where(np.diff(again, prepend=-2) > 1, place, 0))
            rank[again[(place - start) % 2 == 0] + 1] = none
        best = rank < none
        best[1:] &= rank[1:] < rank[:-1]
        best[:-1] &= rank[:-1] < rank[1:]
        at = np.flatnonzero(best)
        used = np.bincount(rank[at], minlength=none) >= FREQUENT
        at = at[used[rank[at]]]
        if len(at) <= LEAST_GAIN * len(symbols):
            break
        symbols[at] = (new - 1 + np.cumsum(used))[rank[at]]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols = symbols.take(np.flatnonzero(stays))
        rules.append(frequent[used])
        new += int(used.sum())
    return symbols, np.concatenate(rules)


def expansion_lengths(pairs: np.ndarray, first_symbol: int) -> np.ndarray:
    """Number of ids behind each symbol from ``first_symbol`` on."""
    lengths = [0] * len(pairs)
    for i, (a, b) in enumerate(zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())):
        lengths[i] = sum(1 if s < first_symbol else lengths[s - first_symbol] for s in (a, b))
    return np.array(lengths, np.int64)


def expand(symbols: np.ndarray, pairs: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids behind ``symbols``."""
    plain, behind = np.arange(first_symbol, dtype="<u4").tobytes(), []
    for pair in zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist()):
        behind.append(b"".join(plain[4 * s:4 * s + 4] if s < first_symbol else behind[s - first_symbol] for s in pair))
    ends = np.append(np.arange(first_symbol + 1) * 4, len(plain) + np.cumsum([len(ids) for ids in behind], dtype=np.int64))
    table = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(plain + b"".join(behind))])
    return np.frombuffer(table.take(pa.array(symbols)).buffers()[2] or b"", "<u4")


def stretch(symbols: np.ndarray, pairs: np.ndarray, lengths: np.ndarray, first_symbol: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block; only the symbols that cover them are expanded."""
    sizes = np.ones(len(symbols), np.int64)
    new = symbols >= first_symbol
    sizes[new] = lengths[symbols[new] - first_symbol]
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = start - int(ends[low] - sizes[low]) if low < len(ends) else 0
    return expand(symbols[low:high], pairs, first_symbol)[skipped:skipped + stop - start]


def write_tokens(docs: DataFrame, tokenizer: bytes, end: int = 0, path: str | None = None) -> str:
    """Write the token ids of every text and return the folder, a new one by default.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty. ``tokenizer`` is the content of a
    file of the tokenizers library. Every document ends with the id ``end``. Blocks follow each other in ascending ``doc_id``, null first;
    of rows that share an id, the order depends on their texts only. A text of any length lies in one block.
    """
    path = path or work_path(docs.sparkSession, "token-ids")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, code, last = TaskContext.get().partitionId(), encoder(tokenizer), np.array([end], "<u4").tobytes()
        block = before = size = 0
        held: list[tuple[int | None, bytes]] = []

        def packed() -> pa.RecordBatch:
            sizes = [len(ids) // 4 for _, ids in held]
            symbols, pairs = compress(np.frombuffer(b"".join(ids for _, ids in held), "<u4"), code.first_symbol)
            width = "<u2" if code.first_symbol + len(pairs) < 1 << 16 else "<u4"
            row = {"part": part, "block": block, "before": before, "n_ids": sum(sizes), "doc_ids": [i for i, _ in held], "sizes": sizes,
                   "first_symbol": code.first_symbol, "pairs": pairs.astype("<i8").tobytes(),
                   "lengths": expansion_lengths(pairs, code.first_symbol).astype("<i8").tobytes(), "symbols": symbols.astype(width).tobytes()}
            return pa.RecordBatch.from_pylist([row], BLOCK_SCHEMA)

        for batch in batches:
            for at in range(0, len(batch), 2048):
                some = batch.slice(at, 2048)
                for row in zip(some.column("doc_id").to_pylist(), code.encode(some.column("text"))):
                    held.append((row[0], row[1] + last))
                    size += len(held[-1][1]) // 4
                    if size >= BLOCK:
                        yield packed()
                        block, before, size, held = block + 1, before + size, 0, []
        if held:
            yield packed()

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("place")).orderBy(F.col("doc_id").asc_nulls_first(), "place")
    rows.select("doc_id", "text").mapInArrow(pack, BLOCKS).write.parquet(path)
    return path


BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                          ("sizes", pa.list_(pa.int64())), ("first_symbol", pa.int32()), ("pairs", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])


def read_tokens(spark: SparkSession, path: str, low: int | None = None, high: int | None = None) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian 32-bit integers. With ``low`` or ``high`` only documents with ids from one to the other are
    expanded; ``start`` still counts all.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                first, ends = row["first_symbol"], np.cumsum(row["sizes"])
                pairs, lengths = np.frombuffer(row["pairs"], "<i8"), np.frombuffer(row["lengths"], "<i8")
                width = "<u2" if first + len(pairs) < 1 << 16 else "<u4"
                wanted = [k for k, i in enumerate(row["doc_ids"]) if (low is None and high is None) or i is not None and (low is None or i >= low) and (high is None or i <= high)]
                if not wanted:
                    continue
                starts, stops = (ends - row["sizes"])[wanted], ends[wanted]
                base = int(starts[0])  # the wanted ones follow one another
                ids = stretch(np.frombuffer(row["symbols"], width).astype(np.int64), pairs, lengths, first, base, int(stops[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["doc_ids"][k] for k in wanted], pa.int64()), pa.array([row["part"]] * len(wanted), pa.int32()), pa.array(starts + row["before"], pa.int64()),
                    pa.array(stops - starts, pa.int64()), pa.array([ids[a - base:b - base].tobytes() for a, b in zip(starts, stops)], pa.binary())],
                    ["doc_id", "part", "at", "n_tokens", "ids"])

    # One row for each partition that was written, so it is small at any size of the corpus.
    earlier = Window.orderBy("its_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy(F.col("part").alias("its_part")).agg(F.sum("n_ids").alias("n"))
             .select("its_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")))
    found = blocks.mapInArrow(unpack, "doc_id long, part int, at long, n_tokens long, ids binary")
    return found.join(F.broadcast(parts), F.col("part") == F.col("its_part")).select("doc_id", (F.col("at") + F.col("earlier")).alias("start"), "n_tokens", "ids")


def ids_checksum(ids: Column) -> Column:
    """CRC-32 of ids as ``read_tokens`` returns them."""
    return F.crc32(ids)
