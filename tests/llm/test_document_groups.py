"""Near-duplicate groups, repeated bytes, repetition rules and shards against brute-force versions on small rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import byte_shards, fingerprints, repeated_bytes, repetition
from ledgerline.llm.components import connected_components

DOCS = "doc_id long, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed, count, words=60):
    """Random texts over a small vocabulary, followed by exact and slightly changed copies and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=words)) for _ in range(count)]
    changed = [t.replace(" ", "\n", 1).rsplit(" ", 1)[0] for t in texts[:count // 2]]
    passage = " ".join(rng.choices(vocabulary, k=25))
    shared = [f"{texts[i][:80]} {passage} {texts[i][90:170]}" for i in range(count // 2)]
    return texts + texts[:3] + changed + shared + ["", None, " \t ", "one", "Éa é ß " * 30, "x" * 3000, "y z " * 2000]


def rows_of(texts):
    rows = [(i * 3 % 101, t) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, texts[0]), (None, None)]


def slow_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(rows):
    """The smallest id each row reaches over fingerprints at most four bits apart."""
    prints = [slow_simhash(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), o in zip(rows, group) if o == g and d is not None), default=None) for g in group}
    return sorted(((d, p, least[g]) for (d, _), p, g in zip(rows, prints, group)), key=str)


def test_groups_match_pairwise_comparison(spark):
    rows = rows_of(made_up_texts(1, 24))
    docs = spark.createDataFrame(rows, DOCS).withColumn("fp", F.lit("taken")).withColumn("root", F.lit(1))
    found = fingerprints.near_duplicate_groups(docs).collect()
    assert sorted(((r.doc_id, r.fp % (1 << 64), r.component_id) for r in found), key=str) == slow_groups(rows)


def test_links_find_every_close_pair(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for value in list(prints):
        for bits in range(1, 7):
            prints.add(value ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    pairs = fingerprints.links(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    close = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    assert {tuple(p) for p in pairs} == close
    with pytest.raises(ValueError):
        fingerprints.links(spark.createDataFrame([(1,)], "fp long"), 6)


def test_index_of_fingerprints_is_never_broadcast(spark):
    pairs = fingerprints.links(spark.range(100).select(F.col("id").alias("fp")))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_as_long_as_the_documents_are_never_broadcast(spark):
    docs = spark.createDataFrame([(n, f"one two three four {n % 3}") for n in range(9)], "doc_id long, text string")
    plan = fingerprints.near_duplicate_groups(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_row_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(5, text), (2, text), (2, text), (9, "something else entirely"), (None, text), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("fp", F.lit("own"))
    kept = fingerprints.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, text), (7, None), (9, "something else entirely")]
    assert fingerprints.one_per_group(docs.limit(0)).count() == 0


def test_components_of_chain_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, None), (1, 0)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}


def slow_removal(rows):
    last, first, result = repeated_bytes.LAST_ID, {}, []
    rows = [(last if d is None else d, (t or "").encode()) for d, t in rows]
    for doc, data in rows:
        for at in range(len(data) - 49):
            first[data[at:at + 50]] = min(first.get(data[at:at + 50], doc), doc)
    for doc, data in rows:
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < doc:
                gone[at:at + 50] = True
        spans = sum(1 for at in range(len(data)) if gone[at] and not (at and gone[at - 1]))
        kept = bytes(b for b, out in zip(data, gone) if not out)
        result.append((None if doc == last else doc, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(result, key=str)


def test_repeated_bytes_match_brute_force(spark):
    rows = rows_of(made_up_texts(2, 20) + ["x" * 49, "x" * 50, "pre " + "x" * 51])
    docs = spark.createDataFrame(rows, DOCS).withColumn("doc", F.lit(0)).withColumn("key", F.lit("k"))
    found = repeated_bytes.remove_repeated(docs).collect()
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found), key=str)
    assert got == slow_removal(rows)
    assert repeated_bytes.remove_repeated(docs.limit(0)).count() == 0


def slow_repeats(words, window):
    """Words in repeated windows, and the longest substring of words found twice, if it fills a window."""
    seen, covered, longest = {}, set(), 0
    for at in range(len(words) - window + 1):
        seen.setdefault(tuple(words[at:at + window]), []).append(at)
    for places in seen.values():
        if len(places) > 1:
            covered.update(k for at in places for k in range(at, at + window))
    for a in range(len(words)):
        for b in range(a):
            size = 0
            while a + size < len(words) and words[a + size] == words[b + size]:
                size += 1
            longest = max(longest, size)
    return len(covered), longest if longest >= window else 0


def test_repetition_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(40)]
    texts += ["a b c d e f g h " * 2, "# one\n# one\n\n \n|x|", None, "", "word " * 200, " ".join(map(str, range(30)))]
    # Short phrases that come back between other words.
    texts += [" ".join(f"order it right now {i} and pay much later {i * i + 100}" for i in range(9))]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, "x")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("kept", F.lit("clash"))
    found = sorted(map(tuple, repetition.repetition_report(docs).collect()), key=str)
    expected = []
    for doc, text in rows:
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        (covered, longest), (phrases, _) = slow_repeats(words, 8), slow_repeats(words, 4)
        failed = len(words) < 20 or 100 * covered > 30 * len(words)
        expected.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                         covered, longest, phrases, failed,
                         not failed and 100 * longest <= 20 * len(words) and 100 * phrases <= 40 * len(words)))
    assert found == sorted(expected, key=str)
    scattered = expected[len(texts) - 1]
    assert scattered[5] == 0 and not scattered[-2] and not scattered[-1]
    kept = repetition.only_kept(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in expected if r[-1])
    assert repetition.repetition_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shards", [1, 4, 16])
def test_shards_are_contiguous_and_balanced(spark, shards):
    rng = random.Random(4)
    rows = [(i // 2, rng.randint(0, 50), "x") for i in range(400)] + [(None, None, None), (3, 400, "long")]
    table = spark.createDataFrame(rows, "id long, size long, _part string")
    placed = byte_shards.balanced_shards(table, shards, ["id", "size"]).collect()
    assert sorted(map(str, ((r.id, r.size, r._part) for r in placed))) == sorted(map(str, rows))
    ordered = sorted(placed, key=lambda r: (r.shard, r.slot))
    assert [r.id or -1 for r in ordered] == sorted(r.id or -1 for r in ordered) or ordered[0].id is None
    target = sum(r.size or 0 for r in placed) / shards
    for shard in range(shards):
        own = [r for r in ordered if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size or 0 for r in own) - target) <= 400


def test_shards_of_nothing_and_of_empty_rows(spark):
    table = spark.createDataFrame([(1, 0), (2, None)], "id long, size long")
    assert byte_shards.balanced_shards(table.limit(0), 4, ["id"]).count() == 0
    assert {r.shard for r in byte_shards.balanced_shards(table, 4, ["id"]).collect()} == {0}
    with pytest.raises(ValueError):
        byte_shards.balanced_shards(table, 0, ["id"])


def test_many_rows_without_an_id_keep_their_own_texts(spark):
    passage = "a passage of more than fifty bytes that every document has "
    rows = [(1, passage)] + [(None, passage * (n % 3 // 2) + f"{n:05d}" * (1 + n % 17)) for n in range(30_000)]
    found = repeated_bytes.remove_repeated(spark.createDataFrame(rows, DOCS)).groupBy("n_bytes", "n_removed").count()
    want = {}
    for _, text in rows[1:]:
        size = len(text), len(passage) if text.startswith(passage) else 0
        want[size] = want.get(size, 0) + 1
    want[len(passage), 0] = want.get((len(passage), 0), 0) + 1
    assert {(r.n_bytes, r.n_removed): r["count"] for r in found.collect()} == want


def test_columns_of_any_name_pass_through(spark):
    docs = spark.createDataFrame([(1, "one two three", "a"), (2, "one two three", "b"), (3, "something else", "c")], "doc_id long, text string, kind string")
    for name in ("_id", "text_key", "_first", "shard"):
        named = docs.withColumnRenamed("kind", name)
        assert sorted(map(tuple, fingerprints.one_per_group(named).collect())) == [(1, "one two three", "a"), (3, "something else", "c")]
        placed = byte_shards.balanced_shards(named.withColumn("size", F.lit(1)), 3, ["doc_id"], "size")
        assert placed.columns == [*(c for c in named.columns if c not in ("shard", "slot")), "size", "shard", "slot"]
        assert sorted((r.doc_id, r.shard, r.slot) for r in placed.collect()) == [(1, 0, 0), (2, 1, 0), (3, 2, 0)]
