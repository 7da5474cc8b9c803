"""Finding personal data: patterns with checks, and boosted trees for what they miss.

Four patterns with checks (part sizes, a checksum, digit counts) find e-mail and IP
addresses, card and phone numbers. Wider generators then propose overlapping
candidates: numbers written without the usual marks, numbers inside longer runs,
addresses spelled with words. Gradient-boosted trees judge a candidate by its format
and context. They learn from the checked patterns' own passes and failures, without
seeing the checks' outcome. Passed phone numbers and addresses are also shown with
their ``+`` or ``@`` hidden, beside counterexamples: dates, numbers that the text calls
an order, a version or the like, and what a span of another kind proves wrong. A
threshold set on held-out candidates selects.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import staged

KINDS = ("email", "ip", "card", "phone")
#: Share of selected held-out candidates of a kind that must be right.
PRECISION = 0.95
#: Held-out candidates are counted by their chance in steps of one part in this many.
CHANCE_STEPS = 10_000
CONTEXT = 40

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind changes no match; it keeps long runs of digits from being tried at every digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Groups of digits never give back a digit, so a long run that ends in a letter is tried once.
_NUMBER = re.compile(r"(?<![\w.=])\(?[0-9]{2,}+(?:[)\x20./-]{1,2}[0-9]{2,}+)?(?:[\x20./-][0-9]{2,}+){0,6}(?!\w)")
_SPELLED = re.compile(r"[A-Za-z0-9._+-]{1,64} ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63}(?: ?[(\[](?:dot|DOT)[)\]] ?[A-Za-z0-9-]{1,63}|\.[A-Za-z0-9-]{1,63}){1,4}")
_HINTS = [re.compile(x, re.I) for x in (r"mail|contact", r"\bip\b|host|server|address", r"card|visa|pay", r"tel|phone|call|fax|mobil|\bring\b|\btext me\b")]
#: Names of numbers that aren't personal data, right before the number.
_OTHER_NUMBER = re.compile(r"(?:order|invoice|ticket|part|item|serial|version|model|batch|stock|isbn|issn|tracking|article|case|ref(?:erence)?)"
                           r"(?: (?:no|number|id|code))?[.:=#]? ?#?$", re.I)
#: What a phone number loses when it is written for readers of the same country.
_COUNTRY = re.compile(r"\+(?:[0-9]{1,3}(?=[\x20(.-])[\x20.-]?)?")
_DATE = re.compile(r"(?:(?:19|20)[0-9]{2}([-/. ])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])|(?:0?[1-9]|[12][0-9]|3[01])([-/. ])(?:0?[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2})(?![0-9])")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is right by the Luhn checksum."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def matches(text: str) -> Iterator[tuple[Span, bool]]:
    """Leftmost, non-overlapping matches of each kind's pattern, and whether they pass its check."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            yield ("email", start, end), True
        at = text.find("@", max(end, at + 1))
    for m in _IP.finditer(text):
        yield ("ip", *m.span()), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) >= 14 else ""
        if digits:
            yield ("card", *m.span()), 14 <= len(digits) <= 19 and luhn(digits)
    for m in _PHONE.finditer(text):
        yield ("phone", *m.span()), 10 <= sum(c.isdecimal() for c in m[0]) <= 15


def proposals(text: str) -> Iterator[Span]:
    """Candidates beyond the patterns; they may overlap."""
    for m in _SPELLED.finditer(text) if "(" in text or "[" in text else ():
        yield "email", *m.span()
    for m in _NUMBER.finditer(text):
        digits = sum(c.isdecimal() for c in m[0])
        if 7 <= digits <= 15:
            yield "phone", *m.span()
        if 14 <= digits <= 19:
            yield "card", *m.span()


def unmarked(text: str, span: Span) -> tuple[str, Span] | None:
    """The text around a phone number or address as if it were written without its ``+`` and country code, or its ``@``; None for other kinds."""
    kind, start, end = span
    before, shown, after = text[max(0, start - CONTEXT):start], text[start:end], text[end:end + CONTEXT]
    if kind == "phone":
        shown = _COUNTRY.sub("", shown, count=1)
    elif kind == "email":
        shown = shown.replace("@", " (at) ").replace(".", " (dot) ")
    else:
        return None
    return before + shown + after, (kind, len(before), len(before) + len(shown))


def is_other_number(text: str, span: Span) -> bool:
    """Whether a number is a date, or the text names it as something else than personal data."""
    _, start, end = span
    return bool(_DATE.match(text, start, end) or _OTHER_NUMBER.search(text[max(0, start - CONTEXT):start]))


def fingerprint(text: str, span: Span) -> int:
    """A 64-bit hash of a candidate and its context."""
    kind, start, end = span
    shown = "\0".join((kind, text[max(0, start - CONTEXT):start], text[start:end], text[end:end + CONTEXT]))
    return int.from_bytes(hashlib.blake2b(shown.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, as numbers."""
    kind, start, end = span
    shown = text[start:end]
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    groups = re.findall(r"[0-9]+", shown)
    digits = "".join(groups)
    return [*(float(kind == k) for k in KINDS), len(shown), len(digits), len(groups), max(map(len, groups), default=0), len(groups[0]) if groups else 0,
            len(set(digits)), sum(c.isalpha() for c in shown), shown.count("."), shown.count("-"), shown.count(" "), shown.startswith("+"), "(" in shown, "@" in shown,
            before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in ("=", '"', "'", "#", "$", "/"), after[:1] in ("%", '"', "'", "/"),
            sum(c.isdecimal() for c in before), sum(c.isdecimal() for c in after), *(bool(h.search(before)) for h in _HINTS),
            bool(_OTHER_NUMBER.search(before)), bool(_DATE.match(shown))]


_CANDIDATE = "struct<kind: string, start: int, end: int, passed: boolean, place: long, features: array<double>, unmarked: array<double>>"


def find_candidates(docs: DataFrame) -> DataFrame:
    """``row`` (a number), ``doc_id`` and ``candidates``.

    ``passed`` tells what is known of a candidate, else it is null; ``unmarked`` holds the features of a passed one without its mark.
    """
    @F.pandas_udf(f"array<{_CANDIDATE}>")
    def run(texts: pd.Series) -> pd.Series:
        def candidate(text: str, span: Span, passed: bool | None) -> dict:
            hidden = unmarked(text, span) if passed else None
            return {"kind": span[0], "start": span[1], "end": span[2], "passed": passed, "place": None if passed is None else fingerprint(text, span), "features": [float(x) for x in features(text, span)],
                    "unmarked": hidden and [float(x) for x in features(*hidden)]}

        def one(text: str | None) -> list[dict]:
            text = text or ""
            out = [candidate(text, span, passed) for span, passed in matches(text)]
            seen = {(s["kind"], s["start"], s["end"]) for s in out}
            sure = sorted((s["start"], s["end"], s["kind"]) for s in out if s["passed"])
            for span in proposals(text):
                if span not in seen:
                    near = sure[max(0, bisect(sure, (span[1],)) - 1):bisect(sure, (span[2],))]
                    wrong = any(a < span[2] and span[1] < b and kind != span[0] for a, b, kind in near)
                    out.append(candidate(text, span, False if wrong or is_other_number(text, span) else None))
            return out
        return texts.map(one)

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", run("text").alias("candidates"))


def fit_selector(candidates: DataFrame, precision: float = PRECISION):
    """Fit the trees on checked candidates; returns the model and each kind's threshold, or None if there is nothing to tell apart.

    All known candidates take part, each with its unmarked form: one half, by hash, is fitted and the other held out for the
    thresholds. Equal candidates in equal context count once, so neither copies of a document nor the way files are split change what is
    learned. A kind without a threshold that reaches ``precision`` gets none.
    """
    chosen = candidates.where("passed is not null").dropDuplicates(["place"])
    shown = F.explode(F.filter(F.array("features", "unmarked"), lambda x: x.isNotNull()))
    examples = staged(chosen.select("kind", "place", F.col("passed").cast("double").alias("label"), shown.alias("features"))
                    .withColumn("features", array_to_vector("features")), "labelled-candidates")
    fitted, held = examples.where("place % 2 = 0"), examples.where("place % 2 <> 0")
    if fitted.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1).fit(fitted)
    scored = model.transform(held).select("kind", "label", vector_to_array("probability")[1].alias("chance")).where("chance >= 0.5")
    counted = scored.groupBy("kind", F.floor(F.col("chance") * CHANCE_STEPS).alias("step")).agg(
        F.min("chance").alias("chance"), F.sum("label").alias("right"), F.count("*").alias("all")).toPandas()
    thresholds = {}
    for kind, own in counted.sort_values("step", ascending=False).groupby("kind"):
        good = own["chance"][own["right"].cumsum() / own["all"].cumsum() >= precision]
        if len(good):
            thresholds[kind] = float(good.iloc[-1])
    return model, thresholds


def resolve(spans: list[dict], taken: list[dict]) -> list[dict]:
    """Of overlapping spans keep the likeliest; none may touch a span of ``taken``."""
    out: list[dict] = []
    merged: list[tuple[int, int]] = []
    for a, b in sorted((s["start"], s["end"]) for s in taken):  # base spans of different kinds may overlap each other
        if merged and a < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    for s in sorted(spans, key=lambda s: (-s["chance"], s["start"], s["end"], s["kind"])):
        i = bisect(merged, (s["start"], s["end"]))
        if (i == 0 or merged[i - 1][1] <= s["start"]) and (i == len(merged) or s["end"] <= merged[i][0]):
            insort(merged, (s["start"], s["end"]))
            out.append(s)
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``selected``: arrays of ``kind``, ``start``, ``end`` (code points, end exclusive), in order.

    ``docs`` has ``doc_id`` and ``text``; either may be null, and a null text has no
    spans. ``base`` holds what passes a pattern's check, ``selected`` what the trees
    add; that overlaps neither ``base`` nor itself. Equal rows get equal spans.
    """
    found = staged(find_candidates(docs), "personal-data")
    candidates = found.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    order = {k: i for i, k in enumerate(KINDS)}
    place = F.create_map(*[x for k, i in order.items() for x in (F.lit(k), F.lit(i))])

    def ordered(spans: Column) -> Column:
        keyed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.transform(keyed, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    base = F.filter("candidates", lambda c: F.coalesce(c["passed"], F.lit(False)))
    rows = found.select("row", "doc_id", ordered(base).alias("base"))
    selector = fit_selector(candidates)
    if selector is None or not selector[1]:
        return rows.select("doc_id", "base", F.filter("base", lambda _: F.lit(False)).alias("selected"))
    model, thresholds = selector
    least = F.create_map(*[x for k, t in thresholds.items() for x in (F.lit(k), F.lit(t))])
    judged = model.transform(candidates.where("not coalesce(passed, false)").withColumn("features", array_to_vector("features")))
    judged = judged.withColumn("chance", vector_to_array("probability")[1]).where(F.col("chance") >= least[F.col("kind")])
    chosen = judged.groupBy(F.col("row").alias("of")).agg(F.collect_list(F.struct("kind", "start", "end", "chance")).alias("chosen"))

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def settle(spans: pd.Series, taken: pd.Series) -> pd.Series:
        return pd.Series([[{k: s[k] for k in ("kind", "start", "end")} for s in resolve(list(a), list(b))] if a is not None else [] for a, b in zip(spans, taken)], dtype=object)

    joined = rows.join(chosen, F.col("row") == F.col("of"), "left").withColumn("selected", settle("chosen", "base"))
    return joined.select("doc_id", "base", ordered(F.col("selected")).alias("selected"))
