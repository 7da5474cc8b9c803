"""Language identification that fuses the text with evidence from around it.

The posterior of a language is proportional to the likelihood of the text times
the likelihood of the declared markup language, times that of the address
suffix, times the host's prior. Host priors come from one grouped aggregation of
the text's own evidence over all documents; a host with few documents leans on
its domain, and a small domain on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import staged

#: Labelled rows that the text model is fitted on, at most, for each language.
TRAINING_ROWS = 2000
TABLE_BITS = 16
#: Overlapping trigrams repeat each other's evidence; this many count as one observation.
REDUNDANCY = 4.0
#: Probability that a declaration or a national address suffix names the true language.
DECLARED_TRUST = 0.9
SUFFIX_TRUST = 0.8
#: Documents that a domain weighs against a host's own, and the corpus against a domain's.
PRIOR_STRENGTH = 20.0
MIN_CONFIDENCE = 0.6
#: Languages that national address suffixes suggest.
SUFFIX_LANGUAGE = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en",
                   "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl"}


@dataclass
class TextModel:
    """Log-probabilities of hashed byte trigrams, a row for each language."""

    languages: list[str]
    weights: np.ndarray


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the letters and spaces of ``text``."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    letters = (data >= 128) | ((data >= 97) & (data <= 122))
    kept = np.where(letters, data, 32).astype(np.uint32)
    if len(kept) > 1:  # a run of other characters is one space
        kept = kept[np.concatenate(([True], (kept[1:] != 32) | (kept[:-1] != 32)))]
    if len(kept) < 3 or not letters.any():
        return np.empty(0, np.uint32)
    return ((kept[:-2] * 65536 + kept[1:-1] * 256 + kept[2:]) * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


def fit_text_model(labelled: DataFrame, text: str = "text", language: str = "lang", rows: int = TRAINING_ROWS) -> TextModel:
    """Fit the trigram model on about ``rows`` rows of each language, those with the smallest hash of all their columns.

    Copies of a text under different ids are drawn one by one, so a large group of them doesn't swell the sample.
    """
    known = labelled.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(
        F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(*[labelled[c] for c in labelled.columns]).alias("place"))
    counts = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    if not counts:
        return TextModel([], np.zeros((1 << TABLE_BITS, 0), np.float32))
    # The share of the hash range that is expected to hold that many rows.
    ends = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(int(min(1.0, rows / n) * (2**63 - 1025))))])
    sample = known.where(F.col("place").bitwiseAND(F.lit(2**63 - 1)) <= ends[F.col("language")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            for name, t in zip(b.column("language").to_pylist(), b.column("text")):
                own = np.bincount(trigrams(t.as_py()), minlength=1 << TABLE_BITS)
                sums[name] = sums.get(name, 0) + own
        for name, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"language": [name] * len(at), "gram": at.astype(np.int32), "n": own[at].astype(np.int64)})

    table = sample.mapInArrow(count, "language string, gram int, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts)
    weights = np.full((1 << TABLE_BITS, len(names)), 0.5)
    weights[table["gram"], table["language"].map({n: i for i, n in enumerate(names)})] += table["n"]
    return TextModel(names, np.log(weights / weights.sum(axis=0)).astype(np.float32))


def text_evidence(model: TextModel, text: Column) -> Column:
    """An array with each language's log-likelihood of the text, relative to the best; null if it has no words."""
    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        def one(t: str | None) -> list[float] | None:
            grams = trigrams(t or "")
            if not len(grams) or not model.languages:
                return None
            total = np.zeros(len(model.languages))
            for k in range(0, len(grams), 1 << 16):
                total += model.weights[grams[k:k + (1 << 16)]].sum(axis=0, dtype=np.float64)
            return ((total - total.max()) / REDUNDANCY).tolist()
        return pa.array([one(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return score.asNondeterministic()(text)  # else a filter on its result runs it a second time


def fused(logs: Sequence[Column]) -> Column:
    """Sum arrays of log-evidence position by position; null ones say nothing."""
    total = logs[0]
    for more in logs[1:]:
        total = F.when(more.isNull(), total).when(total.isNull(), more).otherwise(F.zip_with(total, more, lambda a, b: a + b))
    return total


def posterior(logs: Column) -> Column:
    """Probabilities from log-evidence."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def named_evidence(names: Sequence[str], named: Column, trust: float) -> Column:
    """Log-likelihood that each language would be named so; null if none of them is."""
    miss = (1 - trust) / max(1, len(names) - 1)
    return F.when(named.isin(*names), F.array(*[F.log(F.when(named == n, trust).otherwise(miss)) for n in names]))


def host_priors(evidence: DataFrame, names: Sequence[str]) -> DataFrame:
    """Smoothed log-priors: ``of_host``, ``prior``, from ``host``, ``domain`` and ``chance`` (array of probabilities).

    Probabilities are summed in whole thousandths, so that the result doesn't depend on the order of rows.
    """
    sums = [F.sum(F.round(F.col("chance")[i] * 1000).cast("long")).alias(f"n{i}") for i in range(len(names))]
    hosts = staged(evidence.where("chance is not null and host is not null").groupBy("host", "domain").agg(*sums), "hosts")
    add = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(names))]
    whole = hosts.agg(*add).first()
    everything = sum(x or 0 for x in whole)
    base = [((x or 0) + 1000) / (everything + 1000 * len(names)) for x in whole]
    domains = hosts.groupBy(F.col("domain").alias("of_domain")).agg(*add)

    def smooth(below: Sequence[Column]) -> list[Column]:
        total = sum((F.col(f"n{i}") for i in range(len(names))), F.lit(0))
        return [(F.col(f"n{i}") / 1000 + PRIOR_STRENGTH * below[i]) / (total / 1000 + PRIOR_STRENGTH) for i in range(len(names))]

    domains = domains.select("of_domain", F.array(*smooth([F.lit(b) for b in base])).alias("wider"))
    joined = hosts.join(domains, F.col("domain").eqNullSafe(F.col("of_domain")))
    return joined.select(F.col("host").alias("of_host"), F.array(*[F.log(x) for x in smooth([F.col("wider")[i] for i in range(len(names))])]).alias("prior"))


def address_host(url: Column) -> Column:
    """The host of an address, in lower case; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def identify(rows: DataFrame, model: TextModel, text: Column, declared: Column, host: Column) -> DataFrame:
    """``rows`` with a struct ``language_id``: ``language``, ``confidence`` and ``accepted``.

    ``declared`` is a language tag and ``host`` a host or source name; both, and the
    text, may be null. The part of a host after its last dot is its suffix,
    and its last two parts are its domain. A row is accepted if its text has
    words and the best language reaches ``MIN_CONFIDENCE``. A text without words
    gets the language that the other evidence favours, and is not accepted.
    Without a fitted language nothing is accepted.
    """
    names = model.languages
    if not names:
        nothing = F.struct(F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
        return rows.withColumn("language_id", nothing)
    tag = F.lower(F.substring_index(F.regexp_replace(F.trim(declared), "_", "-"), "-", 1))
    suffix = F.when(F.instr(host, ".") > 0, F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGE.items() for x in pair])[F.substring_index(host, ".", -1)])
    weighed = rows.select(F.struct("*").alias("row"), host.alias("host"), text_evidence(model, text).alias("by_text"),
                          named_evidence(names, tag, DECLARED_TRUST).alias("by_tag"), named_evidence(names, suffix, SUFFIX_TRUST).alias("by_suffix"))
    chances = weighed.select("host", F.substring_index("host", ".", -2).alias("domain"), posterior(F.col("by_text")).alias("chance"))
    priors = staged(host_priors(chances, names), "host-priors")
    sources = [F.col("by_text"), F.col("by_tag"), F.col("by_suffix"), F.col("prior"), F.array(*[F.lit(0.0)] * len(names))]
    ranked = (weighed.join(priors, F.col("host") == F.col("of_host"), "left").withColumn("logs", fused(sources))
              .withColumn("best", F.array_max(F.zip_with(posterior(F.col("logs")), F.array(*map(F.lit, names)), lambda p, n: F.struct(p.alias("p"), n.alias("n"))))))
    accepted = F.col("by_text").isNotNull() & (F.col("best.p") >= MIN_CONFIDENCE)
    return ranked.select("row.*", F.struct(F.col("best.n").alias("language"), F.col("best.p").alias("confidence"), accepted.alias("accepted")).alias("language_id"))
