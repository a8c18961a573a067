"""Quality rules on repetition inside a document, measured with a suffix array over its words.

Sorting all suffixes of a text puts repeated substrings next to each other; the longest common prefix of two
neighbours is the length of a repeat. For every position the longest repeat that starts there is known, the
union of these spans is the repeated part of the document, and a document is rejected when that part or its
longest single repeat is too large a share of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_longest_repeat", "n_phrase_words")
SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean"
# Words sorted together: short documents share one suffix array, a longer one has its own.
BATCH_WORDS = 1 << 17


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the rules; percentages are of the document's words.

    ``window`` is the length of the repeats that the base rule and the longest repeat look at, ``phrase`` the shorter
    one from which repeats count towards the covered share.
    """
    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    phrase: int = 4
    max_covered_percent: int = 40
    max_longest_percent: int = 20


def repeat_lengths(codes: np.ndarray, least: int) -> np.ndarray:
    """For each position, the length of the longest substring that starts there and occurs elsewhere too.

    ``codes`` are non-negative integers; lengths under ``least`` may be returned as 0. Prefix doubling ranks
    the suffixes by their first 1, 2, 4, ... items, keeps only those not yet told apart, and stops when none
    are left; the stored ranks then give each neighbour's common prefix without another pass over the text.
    """
    n = len(codes)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    width, open_ = 1, np.flatnonzero(np.bincount(ranks[0])[ranks[0]] > 1)
    order = np.argsort(ranks[0], kind="stable")
    place = np.empty(n, np.int64)
    starts = np.searchsorted(ranks[0][order], np.arange(ranks[0].max() + 1))
    place[:] = starts[ranks[0]]
    ranks[0] = place.copy()
    while len(open_):
        after = np.where(open_ + width < n, place[np.minimum(open_ + width, n - 1)] + 1, 0)
        by = np.lexsort((after, place[open_]))
        rows, follow, group = open_[by], after[by], place[open_][by]
        first_of_group = np.concatenate(([True], group[1:] != group[:-1]))
        first = first_of_group | np.concatenate(([True], follow[1:] != follow[:-1]))
        at = np.arange(len(rows))
        new = group + at - np.maximum.accumulate(np.where(first_of_group, at, 0))
        new = new[np.maximum.accumulate(np.where(first, at, 0))]
        order[group + at - np.maximum.accumulate(np.where(first_of_group, at, 0))] = rows
        place = place.copy()
        place[rows] = new
        ranks.append(place)
        width *= 2
        single = first & np.concatenate((first[1:], [True]))
        open_ = np.sort(rows[~single])
    left, right = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.flatnonzero((a < n) & (b < n))
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        # Equal ranks at this level mean 2**level equal items, unless the text ends first.
        common[same] += 1 << level
    common[common < least] = 0
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """How many items before each position lie in a repeat of at least ``least`` items."""
    starts = np.flatnonzero(longest >= least)
    n = len(longest)
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + longest[starts], minlength=n + 1)
    return np.concatenate(([0], np.cumsum(np.cumsum(steps)[:-1] > 0)))


def _repeats(documents: list[list[bytes]], window: int, phrase: int) -> list[tuple[int, int, int]]:
    """For each document: words in repeats of at least ``window`` words, the longest of these, words in repeated phrases."""
    lengths = np.fromiter(map(len, documents), np.int64, len(documents))
    total = int(lengths.sum())
    if not total:
        return [(0, 0, 0)] * len(documents)
    # A number per different word of each document: no repeat can then cross into another document.
    codes, base = np.empty(total, np.int64), 0
    ends = np.cumsum(lengths)
    for words, end in zip(documents, ends.tolist()):
        number = dict(zip(dict.fromkeys(words), range(base, base + len(words))))
        codes[end - len(words):end] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        base += len(number)
    longest = repeat_lengths(codes, min(window, phrase))
    windows, phrases = _covered(longest, window), _covered(longest, phrase)
    longest[longest < window] = 0
    return [(int(windows[end] - windows[end - size]), int(longest[end - size:end].max(initial=0)), int(phrases[end] - phrases[end - size]))
            for size, end in zip(lengths.tolist(), ends.tolist())]


def _plain_counts(text: str, words: list[bytes]) -> tuple[int, int, int, int]:
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)))


def judged(texts: list[str], rules: RepetitionRules) -> Iterator[list]:
    """The counts and verdicts of each text, in the order of ``SCHEMA``."""
    words = [text.encode().split() for text in texts]
    for text, own, (repeated, longest, covered) in zip(texts, words, _repeats(words, rules.window, rules.phrase)):
        n = len(own)
        failed = n < rules.min_words or 100 * repeated > rules.max_window_percent * n
        kept = (not failed and 100 * covered <= rules.max_covered_percent * n
                and 100 * longest <= rules.max_longest_percent * n)
        yield [*_plain_counts(text, own), repeated, longest, covered, failed, kept]


def _judged_column(texts: pa.Array, rules: RepetitionRules) -> list[list]:
    rows, group, size = [], [], 0
    for value in texts:
        group.append(value.as_py() or "")
        size += len(group[-1]) // 6
        if size >= BATCH_WORDS:
            rows.extend(judged(group, rules))
            group, size = [], 0
    return rows + list(judged(group, rules))


def repetition_report(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """One row per row of ``docs`` with its counts and verdict; a null text counts as having no words.

    ``n_words``, ``word_chars``, ``n_symbols`` and ``n_dup_lines`` describe the text, ``n_repeat_words`` the
    words inside repeated windows, ``n_longest_repeat`` the longest repeated run of words and ``n_phrase_words`` the
    words inside repeats of any kind, short phrases included. ``base_failed`` marks texts that are too short or mostly
    repeated windows; ``kept`` also applies the limits on the share of ``n_phrase_words`` and on the longest repeat. Repeated rows each get their own row.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _judged_column(batch.column(1), rules)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * len(COUNTS) + [pa.bool_()] * 2)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *COUNTS, "base_failed", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def only_kept(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``docs`` whose text the rules keep, with all their columns."""
    where = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([row[-1] for row in _judged_column(batch.column(where), rules)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
