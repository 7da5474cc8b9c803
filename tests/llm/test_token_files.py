"""Token files against the tokenizer itself."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from strata.llm import queries, token_files
from tests.llm.conftest import DOCUMENTS

FILE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain(rows):
    code, start, out = Tokenizer.from_file(str(FILE)), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*code.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


TEXTS = [None, "", " ", "a", "a  b   c", "tab\t \tand\n\n  code:\n    x = 1\n", "it's  'quoted' — naïve 数据 🙂🙂", " x　  y\x1c!\x1c", "<|endoftext|> not <|endoftext|>the end",
         " \n" * 300, "same words " * 90_000, "!" * 5_000, "end \n"]


def test_files_hold_what_the_tokenizer_returns(spark, folder, small):
    rows = [(7 * i % 13, t, "en", "site", 0) for i, t in enumerate(TEXTS)] + [(None, "no id", "en", "site", 0)]
    got = queries.encoded_documents(spark, folder(("documents", rows, DOCUMENTS))).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == plain([r[:2] for r in rows])
    given = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, queries.encoded_documents(spark, small).collect())) == plain(given)


def test_words_are_encoded_as_in_their_text():
    """Random white space, marks and letters around every cut."""
    rng, code = random.Random(3), Tokenizer.from_file(str(FILE))
    texts = ["".join(rng.choices(" \n\t  \x1c\x85ab1'.s", k=30)) for _ in range(3000)]
    got = token_files.Encoder(FILE.read_bytes()).encode(texts)
    assert got == [np.array(e.ids, "<u4").tobytes() for e in code.encode_batch(texts, add_special_tokens=False)]


def test_a_word_before_a_mark_is_encoded_once(monkeypatch):
    """Also beside letters and white space of several bytes, and after the words were forgotten."""
    rng, code = random.Random(5), Tokenizer.from_file(str(FILE))
    parts = [*" \n,.;:!?'ab1éß×÷ª数", "\x85", "\xa0", "\u2003", "\u3000", "\u0301", "<|endoftext|>", " the", " word"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(4000)]
    ours = token_files.Encoder(FILE.read_bytes())
    assert ours.encode([" word, word. word! word"]) == [np.array(code.encode(" word, word. word! word").ids, "<u4").tobytes()]
    assert set(ours.known) == {b" word", b",", b".", b"!"}
    monkeypatch.setattr(token_files, "REMEMBERED", 1000)
    for at in range(0, len(texts), 500):
        some = texts[at:at + 500]
        assert ours.encode(some) == [np.array(e.ids, "<u4").tobytes() for e in code.encode_batch(some, add_special_tokens=False)]


def test_new_words_share_a_text():
    """The tokenizer takes many words in one text, and each still gets its own ids."""
    class Counting:
        texts = 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return code.encode_batch_fast(texts, **options)

    code, ours = Tokenizer.from_file(str(FILE)), token_files.Encoder(FILE.read_bytes())
    ours.tokenizer = Counting()
    words = [f"{a}{b}{c}é" for a in "abcdefgh" for b in "ijklmnop" for c in "qrstuvwxyz"]
    for text in (" ".join(words), " ".join(reversed(words)), "\n".join(words[::7])):
        assert ours.encode([text]) == [np.array(code.encode(text).ids, "<u4").tobytes()]
    assert ours.tokenizer.texts < 40


def test_a_tokenizer_without_some_bytes():
    """It leaves them out, so the ids don't tell where a word ends."""
    small = Tokenizer(models.BPE({"a": 0, "b": 1, "Ġ": 2, "ab": 3, "Ġab": 4}, [("a", "b"), ("Ġ", "ab")]))
    small.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    texts = ["ab abc ab cab", "", "c", " c ab  ab bc c aab", "abab c"]
    assert token_files.Encoder(small.to_str().encode()).encode(texts) == [np.array(small.encode(t).ids, "<u4").tobytes() for t in texts]


def test_chosen_documents_are_read_without_the_others(spark, folder):
    rows = [(i, f"document {i} " * 40, "en", "site", 0) for i in range(300)]
    docs = spark.read.parquet(folder(("documents", rows, DOCUMENTS)) + "/documents.parquet")
    files = token_files.write_tokens(docs, FILE.read_bytes())
    everything = {tuple(r) for r in token_files.read_tokens(spark, files).collect()}
    assert {tuple(r) for r in token_files.read_tokens(spark, files, 120, 130).collect()} == {r for r in everything if 120 <= r[0] <= 130}
    assert {r[0] for r in token_files.read_tokens(spark, files, low=290).collect()} == set(range(290, 300))


def test_grammar_round_trip():
    rng = np.random.default_rng(1)
    cases = [np.zeros(5000), np.array([3]), np.empty(0), np.tile([1, 2, 3], 4000), rng.zipf(1.3, 60_000) % 900, np.repeat(rng.integers(0, 5, 900), 17)]
    for ids in (c.astype(np.int64) for c in cases):
        symbols, pairs = token_files.compress(ids, 1000)
        lengths = token_files.expansion_lengths(pairs, 1000)
        assert (token_files.expand(symbols, pairs, 1000) == ids).all() and len(symbols) <= len(ids)
        assert lengths.tolist() == [len(token_files.expand(np.array([s]), pairs, 1000)) for s in range(1000, 1000 + len(pairs))]
        for start, stop in ((0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids), len(ids))):
            assert (token_files.stretch(symbols, pairs, lengths, 1000, start, stop) == ids[start:stop]).all()
    assert len(token_files.compress(np.tile([1, 2, 3], 4000), 1000)[0]) < 100


def test_no_documents(spark, folder):
    assert queries.encoded_documents(spark, folder(("documents", [], DOCUMENTS))).collect() == []
