"""Benchmark leaks found through templates, so a question with other numbers or names is still met.

Numbers, names and units become typed placeholders; what is left of a text is its template. Windows of five
template words are joined by hash with those of the benchmark. Where a document follows an item, each value
of the item must always stand for the same value of the document; windows where it does not are not counted.

Short items and items made of names and numbers have few windows or none. Every item is therefore also looked
for as it stands, by the hash of all its words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

WINDOW = 5
LEAST_SHARE = 0.8
# Windows with fewer plain words say too little about where they come from.
LEAST_PLAIN = 3
# Units of measure and money that stand behind a number.
UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer
kilometers kilometre kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter
liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
percent dollar dollars euro euros cent cents usd eur gbp mph kmh degree degrees watt watts volt volts""".split())
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?P<unit>[^\W\d_]{0,6}|%)")
EDGES = "\"'`.,;:!?()[]{}<>«»“”‘’…*_-。，、；：？！（）「」『』【】《》〈〉・"
ENDINGS = (".", "!", "?", ":", "。", "！", "？", "：")
# Thai to Lao, Burmese, Khmer, kana and Han are written without spaces: each character counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                      "\U00020000-\U0003ffff]")
# A whole item is looked for where its first words, this many at most, are met.
ANCHOR = 8
# Places of the rows that stand for a whole item and for its first words.
WHOLE, OPENING = -1, -2
BASE = 0x9E3779B97F4A7C15
# Bits of the sieve that spares the join windows the benchmark cannot have: 2 MB, whatever the benchmark's size.
SIEVE_BITS = 24
# Words taken at once, and words remembered, by one Python worker. Texts are taken together up to that many words.
BLOCK = 1 << 15
KNOWN_WORDS = 150_000
# ``slots`` has a place for each word of the window, null where the word is no slot.
SCHEMA = "id long, at long, total long, window long, slots array<string>"
READING = "doc_id long, item_id long, copied boolean, total long, places array<long>, changed boolean"


class _Words(dict):
    """What each raw word contributes to a template, at the start of a sentence and inside it; remembers the words it met."""

    def __init__(self) -> None:
        super().__init__()
        self.new: dict[str, None] = {}
        self.table = np.empty((1 << 12, 6), np.int64)

    def look_up(self, words: list[str]) -> np.ndarray:
        if len(self) > KNOWN_WORDS:
            self.clear()
        places = np.fromiter(map(self.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            missing = [words[at] for at in unknown.tolist()]
            self.new.update(dict.fromkeys(missing))
            self._learn()
            places[unknown] = list(map(self.__getitem__, missing))
        return self.table[places]

    def _learn(self) -> None:
        # Words of letters alone have nothing to strip and are no numbers, so they are typed together.
        plain, other = [word for word in self.new if word.isalpha()], [word for word in self.new if not word.isalpha()]
        self.new.clear()
        start = len(self)
        self.update(zip(chain(plain, other), range(start, start + len(plain) + len(other))))
        while len(self) > len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        rows = self.table[start:start + len(plain)]
        lower = [word.lower() for word in plain]
        codes = (np.fromiter(map(xxhash.xxh64_intdigest, lower), np.uint64, len(plain)) >> np.uint64(1)).astype(np.int64)
        unit = np.fromiter(map(UNITS.__contains__, lower), bool, len(plain))
        name = np.fromiter((word[0].isupper() for word in plain), bool, len(plain)) & ~unit
        rows[:, 0] = np.where(unit, UNIT, codes)
        rows[:, 1] = np.where(name, NAME, rows[:, 0])
        rows[:, 2], rows[:, 3], rows[:, 4], rows[:, 5] = unit, unit | name, False, codes
        self.table[start + len(plain):len(self)] = np.array([_typed(word) for word in other], np.int64).reshape(-1, 6)


def _code(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1


NAME, UNIT, BARE_NUMBER, NUMBER_WITH_UNIT = map(_code, ("<name>", "<unit>", "<number >", "<number unit>"))


def _typed(word: str) -> tuple[int, int, bool, bool, bool, int]:
    """Hashes of the word first in a sentence and inside one, whether each is a slot, and if it ends a sentence.

    The last number is the hash of the word as it stands, 0 for mere punctuation.
    """
    bare, ends = word.strip(EDGES), word.rstrip("\"')]»”’」』）")[-1:] in ENDINGS
    lower = bare.lower()
    plain = _code(lower.replace("’", "'"))
    own = plain if bare else 0
    number = NUMBER.fullmatch(bare)
    if number:
        return (slot := NUMBER_WITH_UNIT if number["unit"] else BARE_NUMBER), slot, True, True, ends, own
    if lower in UNITS:
        return UNIT, UNIT, True, True, ends, own
    if bare[:1].isupper():
        return plain, NAME, False, True, ends, own
    return plain, plain, False, False, ends, own


def _mixed(codes: np.ndarray) -> np.ndarray:
    """The hash of each row of word hashes, given as one array for each place in the window."""
    hashes = np.zeros(len(codes[0]), np.uint64)
    for code in codes:
        hashes = (hashes ^ code) * np.uint64(BASE)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _passes(hashes: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    return sieve[(hashes >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)]


class _Runs:
    """Hashes of runs of words of any length, each from two sums over the words of several texts in a row.

    ``owner`` has the number of each word's text. No run goes beyond its text.
    """

    def __init__(self, codes: np.ndarray, owner: np.ndarray, texts: int) -> None:
        self.owner, self.sizes = owner, np.bincount(owner, minlength=texts)
        self.left = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(len(codes))
        powers = np.full((2, len(codes)), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
        powers[:, :1] = 1
        up, self.down = np.multiply.accumulate(powers, axis=1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes.astype(np.uint64) * up)))

    def hashes(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return _mixed([(self.sums[starts + length] - self.sums[starts]) * self.down[starts], np.asarray(length).astype(np.uint64)])

    def met(self, lengths: list[int], sieve: np.ndarray) -> set[tuple[int, int]]:
        """Text numbers and hashes of the runs of the given lengths that pass the sieve."""
        found: set[tuple[int, int]] = set()
        for size in sorted({min(length, ANCHOR) for length in lengths}):
            starts = np.flatnonzero(self.left >= size)
            if size == 1:
                # One word says nothing about where it comes from, unless it is the whole text.
                starts = starts[self.sizes[self.owner[starts]] == 1]
            starts = starts[_passes(self.hashes(starts, size), sieve)]
            for length in lengths if len(starts) else ():
                if min(length, ANCHOR) == size:
                    fitting = starts[self.left[starts] >= length]
                    whole = self.hashes(fitting, length)
                    passed = _passes(whole, sieve)
                    found.update(zip(self.owner[fitting[passed]].tolist(), whole[passed].view(np.int64).tolist()))
        return found


def _values(words: list[str], slots: np.ndarray, start: int, end: int) -> list[str | None]:
    return [words[k].strip(EDGES).lower() if slots[k] else None for k in range(start, end)]


def _split(text: str | None) -> list[str]:
    text = text or ""
    return (text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)).split()


def _groups(texts: Iterable[str | None]) -> Iterator[tuple[int, list[int], list[str], list[int]]]:
    """``(window size, text numbers, words, words of each text)`` of texts taken together, about ``BLOCK`` words at once.

    Texts of fewer words than a window are one window of their own size, so only texts of one size share a group.
    """
    open_groups: dict[int, tuple[list[int], list[str], list[int]]] = {}
    for number, text in enumerate(texts):
        raw = _split(text)
        if not raw:
            continue
        size = min(WINDOW, len(raw))
        numbers, words, counts = open_groups.setdefault(size, ([], [], []))
        numbers.append(number)
        words += raw
        counts.append(len(raw))
        if len(words) >= BLOCK:
            yield size, *open_groups.pop(size)
    yield from ((size, *group) for size, group in open_groups.items())


def _windows(texts: Iterable[str | None], words: _Words, sieve: np.ndarray | None,
             lengths: list[int]) -> Iterator[tuple[int, int, int, int, list[str | None]]]:
    """``(text number, at, total, window hash, slot values)`` of the windows that pass the sieve; ``total`` counts all usable ones.

    Without a sieve the texts are items: each also gets a row for all its words, with their number as ``total``, and
    one for its first words. With a sieve a text gets a row for each run of words of one of the ``lengths``.
    """
    for size, numbers, raw, counts in _groups(texts):
        ends_at = np.cumsum(counts)
        owner = np.repeat(np.arange(len(counts)), counts)
        begins = np.zeros(len(raw), bool)
        begins[ends_at - counts] = True
        fits = np.ones(len(raw), bool)
        for step in range(1, size):
            fits[ends_at - step] = False
        after, totals, found, own = True, np.zeros(len(counts), np.int64), [], []
        for start in range(0, len(raw) - size + 1, BLOCK):
            part = raw[start:start + BLOCK + size - 1]
            first, inside, first_slot, inside_slot, ends, as_is = words.look_up(part).T
            own.append(as_is[:BLOCK] if start + BLOCK < len(raw) - size + 1 else as_is)
            opening = np.concatenate(([after], ends[:-1] == 1)) | begins[start:start + len(part)]
            codes = np.where(opening, first, inside).astype(np.uint64)
            slots = np.where(opening, first_slot, inside_slot)
            count = len(part) - size + 1
            inner, owners = fits[start:start + count], owner[start:start + count]
            hashes = _mixed([codes[step:step + count] for step in range(size)])
            sums = np.concatenate(([0], np.cumsum(slots)))
            plain = size - (sums[size:] - sums[:count])
            usable = inner & (plain >= min(LEAST_PLAIN, size))
            totals += np.bincount(owners[usable], minlength=len(counts))
            if sieve is not None:
                usable &= _passes(hashes, sieve)
                # An item may begin at any capital, after a list mark or a heading too: there the word is no name.
                starts = np.flatnonzero(inner & ~opening[:count] & (first != inside)[:count] & (plain + 1 >= min(LEAST_PLAIN, size)))
                begun = _mixed([first[starts].astype(np.uint64), *(codes[starts + step] for step in range(1, size))])
                passed = _passes(begun, sieve)
                for at, window in zip(starts[passed].tolist(), begun[passed].view(np.int64).tolist()):
                    found.append((start + at, window, [None, *_values(part, slots, at + 1, at + size)]))
            chosen = np.flatnonzero(usable)
            for at, window in zip(chosen.tolist(), hashes[chosen].view(np.int64).tolist()):
                found.append((start + at, window, _values(part, slots, at, at + size)))
            after = bool(ends[BLOCK - 1]) if len(part) > BLOCK else True
        for at, window, values in found:
            text = int(owner[at])
            yield numbers[text], at - int(ends_at[text]) + counts[text], int(totals[text]), window, values
        codes = np.concatenate(own)
        runs = _Runs(codes[codes != 0], owner[codes != 0], len(counts))
        if sieve is not None:
            yield from ((numbers[text], WHOLE, 0, window, []) for text, window in runs.met(lengths, sieve))
            continue
        texts_with_words = np.flatnonzero(runs.sizes)
        starts, all_words = (np.cumsum(runs.sizes) - runs.sizes)[texts_with_words], runs.sizes[texts_with_words]
        for at, length in ((WHOLE, all_words), (OPENING, np.minimum(all_words, ANCHOR))):
            hashes = runs.hashes(starts, length).view(np.int64)
            yield from ((numbers[text], at, n, window, []) for text, n, window in
                        zip(texts_with_words.tolist(), length.tolist(), hashes.tolist()))


def template_windows(texts: DataFrame, key: str, sieve: np.ndarray | None = None, lengths: Iterable[int] = ()) -> DataFrame:
    """The template windows of column ``text`` as rows of ``SCHEMA``; a text of fewer than five words is one window.

    Rows at ``WHOLE`` stand for all words of an item, or for a run of words in a document that may be an item.
    """
    lengths = sorted(lengths)
    shared = texts.sparkSession.sparkContext.broadcast(None if sieve is None else np.packbits(sieve))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        bits = None if shared.value is None else np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            keys, texts = batch.column(0), (text.as_py() for text in batch.column(1))
            rows = [(keys[number].as_py(), *window) for number, *window in _windows(texts, words, bits, lengths)]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["id", "at", "total", "window", "slots"])

    return texts.select(F.col(key).cast("long"), F.col("text")).mapInArrow(run, SCHEMA)


def _sieve(windows: DataFrame) -> np.ndarray:
    """One bit for each possible start of a window hash; at most 2**18 words of bits reach the driver."""
    top = F.shiftrightunsigned("window", 64 - SIEVE_BITS)
    windows = windows.select(F.shiftright(top, 6).alias("word"), top.bitwiseAND(F.lit(63)).cast("int").alias("place"))
    words = (windows.withColumn("bit", F.expr("shiftleft(1L, place)")).groupBy("word").agg(F.bit_or("bit").alias("bits")).collect())
    packed = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    for row in words:
        packed[row["word"]] = row["bits"]
    return np.unpackbits(packed.view(np.uint8), bitorder="little").astype(bool)


def steady_windows(windows: list[dict]) -> tuple[list[int], bool]:
    """Places of the windows in which each value of the item stands for one value of the document, and if any differs.

    That value is the one at most places of the item, and of several such the first.
    """
    places: dict[str, dict[str, set[int]]] = defaultdict(lambda: defaultdict(set))
    for window in windows:
        for at, (theirs, ours) in enumerate(zip(window["theirs"], window["ours"]), window["at"]):
            if theirs is not None and ours is not None:
                places[theirs][ours].add(at)
    chosen = {theirs: min(by_value, key=lambda ours: (-len(by_value[ours]), min(by_value[ours]), ours))
              for theirs, by_value in places.items()}
    kept, changed = set(), False
    for window in windows:
        pairs = [(theirs, ours) for theirs, ours in zip(window["theirs"], window["ours"]) if theirs is not None and ours is not None]
        if all(chosen[theirs] == ours for theirs, ours in pairs):
            kept.add(window["at"])
            changed = changed or any(theirs != ours for theirs, ours in pairs)
    return sorted(kept), changed


def _readings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        steady = [steady_windows(windows) for windows in batch.column("windows").to_pylist()]
        columns = [pa.array([places for places, _ in steady], pa.list_(pa.int64())), pa.array([changed for _, changed in steady], pa.bool_())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], ["doc_id", "item_id", "copied", "total", "places", "changed"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs ``(doc_id, item_id, share, changed)`` of documents that contain a benchmark item.

    ``share`` is the part of the item's template windows found in the document, at least ``least_share``, and 1
    where all words of the item stand in the document as they are; ``changed`` says that some number, name or unit
    differs, so the item was re-parameterised. An item of one word is met only by a text of that word. Null texts
    and items without words match nothing, rows with equal ids count as one text, and a benchmark of any size is
    joined by hash: the planner broadcasts it only if its stored size is under the session's threshold.
    """
    items = cut_lineage(template_windows(benchmark.where(F.col("item_id").isNotNull()), "item_id").distinct(), "templates")
    lengths = [row["total"] for row in items.where(F.col("at") == WHOLE).select("total").distinct().collect()]
    found = template_windows(docs.where(F.col("doc_id").isNotNull()), "doc_id", _sieve(items), lengths).alias("doc")
    same = (F.col("doc.window") == F.col("item.window")) & ((F.col("doc.at") == WHOLE) == (F.col("item.at") == WHOLE))
    met = (found.join(items.where(F.col("at") != OPENING).alias("item"), same)
           .select(F.col("doc.id").alias("doc_id"), F.col("item.id").alias("item_id"),
                   F.col("item.total").alias("total"), F.when(F.col("item.at") != WHOLE, F.col("doc.at") - F.col("item.at")).alias("shift"),
                   F.struct("item.at", F.col("item.slots").alias("theirs"), F.col("doc.slots").alias("ours")).alias("window")))
    # Windows met at one distance between document and item belong to one reading of the item; whole copies have none.
    readings = (met.groupBy("doc_id", "item_id", "shift").agg(F.max("total").alias("total"), F.collect_set("window").alias("windows"))
                .select("doc_id", "item_id", F.col("shift").isNull().alias("copied"), "total", "windows").mapInArrow(_readings, READING))
    copied = F.bool_or("copied")
    leaks = readings.groupBy("doc_id", "item_id").agg(
        F.when(copied, 1.0).otherwise(F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.max("total")).alias("share"),
        (~copied & F.bool_or("changed")).alias("changed"))
    return leaks.where(F.col("share") >= least_share)


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows with a null id stay."""
    leaked = benchmark_leaks(docs, benchmark, least_share).select("doc_id").distinct()
    return docs.join(leaked, docs["doc_id"].cast("long") == leaked["doc_id"], "left_anti")
