"""Personal data found by fixed patterns and by a span classifier trained on weak labels.

E-mail addresses, IP addresses, card and phone numbers with a fixed form are always reported. Looser
candidates (secrets, phone numbers without a country code, spelled-out e-mail addresses) are judged by a
pattern, a gazetteer and a context labeler, each of which may abstain. Expectation-maximisation over all
candidates estimates how reliable each labeler is, and its posteriors train a logistic span classifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
DIGIT = re.compile("[0-9]")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CANDIDATES = {
    "secret": re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+(?![A-Za-z0-9_+/-])"),
    "phone": re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
    "email": re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63}+"
                        r"(?: ?[(\[](?:dot|DOT)[)\]] ?[A-Za-z0-9-]{1,63}+|\.[A-Za-z]{2,63}+)+"),
}
# What a labeler's pattern wants to see in a candidate of each kind.
PATTERNS = {
    "secret": re.compile(r"[A-Z]{4}[A-Z0-9]{16}|[0-9a-f]{32,}|(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[\w+/-]{20,}"),
    "phone": re.compile(r"\(?[2-9][0-9]{2}\)?[ .-][2-9][0-9]{2}[ .-][0-9]{4}"),
    "email": re.compile(r".*[a-z]{2,}", re.S),
}
# Known openings of access keys, North American service codes that are no phones, and common domain endings.
GAZETTEERS = {
    "secret": re.compile(r"AKIA|ASIA|gh[pousr]_|sk_|pk_|xox[abps]-|AIza|glpat-|eyJ"),
    "phone": re.compile(r"\(?(?!211|311|411|511|611|711|811|911)[2-9]"),
    "email": re.compile(r".*\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$", re.S),
}
# Words that announce a value of the kind shortly before it.
CONTEXTS = {
    "secret": re.compile(r"(?:key|token|secret|password|passwd|pwd|credential|auth|bearer)\W*$", re.I),
    "phone": re.compile(r"(?:call|phone|tel|telephone|mobile|cell|fax|sms)\W*$", re.I),
    "email": re.compile(r"(?:mail|e-mail|email|contact|write to|reach)\W*$", re.I),
}
SPELLED_AT = re.compile(r"[(\[](?:at|AT)[)\]]")
CONTEXT_CHARS = 24
SPAN_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


def fixed_spans(text: str) -> list[Span]:
    """Spans with a fixed form, leftmost and without overlap within each kind; ends are exclusive."""
    found, at, done = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    if not DIGIT.search(text):
        return found
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16 and _is_card(re.sub("[ -]", "", match[0])):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _is_card(digits: str) -> bool:
    """16 to 19 digits that pass the Luhn check."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def candidates(text: str, fixed: list[Span]) -> Iterator[tuple[Span, int]]:
    """Looser spans that touch no fixed one, each with its code: the kind, three votes and a length class."""
    digits, spelled = DIGIT.search(text), SPELLED_AT.search(text)
    taken = sorted((start, end) for _, start, end in fixed)
    starts = np.array([start for start, _ in taken])
    ends = np.maximum.accumulate(np.array([end for _, end in taken])) if taken else starts
    for number, (kind, shape) in enumerate(CANDIDATES.items()):
        if not (spelled if kind == "email" else digits):
            continue
        for match in shape.finditer(text):
            if kind == "secret" and not any(map(str.isdigit, match[0])):
                continue
            before = int(np.searchsorted(starts, match.end()))
            if before and ends[before - 1] > match.start():
                continue
            # A vote is 0 for "no opinion", 1 for "no" and 2 for "yes".
            pattern = 2 if PATTERNS[kind].fullmatch(match[0]) else 1
            listed = 2 if GAZETTEERS[kind].match(match[0]) else 0 if kind == "secret" else 1
            near = 2 if CONTEXTS[kind].search(text[max(0, match.start() - CONTEXT_CHARS):match.start()]) else 0
            size = min(3, len(match[0]) // 16)
            yield (kind, *match.span()), (((number * 3 + pattern) * 3 + listed) * 3 + near) * 4 + size


def _decoded(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind, votes (one column per labeler) and length class of candidate codes."""
    rest, size = codes // 4, codes % 4
    return rest // 27, np.stack([rest // 9 % 3, rest // 3 % 3, rest % 3], axis=1), size


def label_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each pattern of votes marks personal data, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler, ``counts`` how often the pattern occurs.
    """
    chance = np.clip(((votes == 2).sum(1) + 0.5) / ((votes > 0).sum(1) + 1), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.log((chance @ counts + 1) / ((1 - chance) @ counts + 1)) * np.ones(len(votes))
        for column in votes.T:
            for vote in range(3):
                cast = column == vote
                # Smoothed towards a labeler that is right more often than not.
                hit = (chance @ (counts * cast) + (1, 1, 4)[vote]) / (chance @ counts + 6)
                miss = ((1 - chance) @ (counts * cast) + (1, 4, 1)[vote]) / ((1 - chance) @ counts + 6)
                odds[cast] += np.log(hit / miss)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def train_span_classifier(docs: DataFrame) -> frozenset[int]:
    """The candidate codes that the classifier accepts, learned from every document's candidates.

    Only how often each code occurs reaches the driver, a few hundred numbers at any corpus size. A corpus
    without candidates accepts none.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(CANDIDATES) * 27 * 4, np.int64)
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                for _, code in candidates(text, fixed_spans(text)):
                    counts[code] += 1
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen])], ["code", "n"])

    rows = (docs.select("text").mapInArrow(run, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))
            .orderBy("code").collect())
    codes, counts = np.array([r["code"] for r in rows], np.int64), np.array([r["n"] for r in rows], float)
    accepted: set[int] = set()
    kinds, votes, sizes = _decoded(codes)
    for kind in np.unique(kinds):
        own = kinds == kind
        soft = label_posteriors(votes[own], counts[own])
        inputs = np.concatenate([votes[own] == 2, votes[own] == 1, sizes[own][:, None] == np.arange(4)], axis=1).astype(float)
        weights, weight = np.zeros(inputs.shape[1]), counts[own] / counts[own].sum()
        for _ in range(2000):
            guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            weights -= 2.0 * (inputs.T @ (weight * (guess - soft)) + 1e-4 * weights)
        accepted.update(codes[own][inputs @ weights > 0].tolist())
    return frozenset(accepted)


def all_spans(text: str, accepted: frozenset[int]) -> tuple[list[Span], list[Span]]:
    """Fixed spans, and these with the accepted candidates, each ordered by kind, then start."""
    def order(span: Span) -> tuple[int, int]:
        return KINDS.index(span[0]), span[1]
    fixed = fixed_spans(text)
    return sorted(fixed, key=order), sorted(fixed + [s for s, code in candidates(text, fixed) if code in accepted], key=order)


def personal_spans(docs: DataFrame, accepted: frozenset[int]) -> DataFrame:
    """``doc_id``, the ``fixed`` spans and ``spans``, all of them, for every row; a null text has none.

    Starts and exclusive ends count code points. Repeated rows each get their own row.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [all_spans(text.as_py() or "", accepted) for text in batch.column(1)]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in pair[side]] for pair in found], kind) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "fixed", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, fixed {SPAN_SCHEMA}, spans {SPAN_SCHEMA}")


def redacted(docs: DataFrame, accepted: frozenset[int]) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets; null texts stay null.

    Where spans of two kinds overlap, the one that starts first is named and the whole stretch replaced.
    """
    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        parts, done = [], 0
        for kind, start, end in sorted(all_spans(text, accepted)[1], key=lambda span: span[1:]):
            if start >= done:
                parts += [text[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join(parts) + text[done:]

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        return texts.map(clean)

    return docs.withColumn("text", hide("text"))
