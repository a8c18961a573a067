"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read once per Python worker and rebuilt as a ``tokenizers`` pipeline: its normaliser, the
marker that stands for white space, its pieces with their scores, and byte fallback. New words are then encoded
in batches on several threads, and each is verified against the ``sentencepiece`` library.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARK = "▁"
SCHEMA = "doc_id long, ids array<int>, n_tokens int, n_mended int, decodes boolean"
WORD = re.compile(" +[^ ]*")
# Words remembered by one Python worker before it starts afresh.
KNOWN_WORDS = 200_000
# Characters encoded at once, which bounds the memory of the encodings.
BATCH_CHARS = 1 << 20


def build_tokenizer(model: bytes) -> Tokenizer:
    """A ``tokenizers`` pipeline equivalent to a serialised SentencePiece model of type unigram or BPE."""
    parsed = proto.ModelProto.FromString(model)
    kinds, norm = proto.ModelProto.SentencePiece, parsed.normalizer_spec
    pieces = [(p.piece, p.score) for p in parsed.pieces]
    trainer = parsed.trainer_spec
    unknown = next(i for i, p in enumerate(parsed.pieces) if p.type == kinds.UNKNOWN)
    if trainer.model_type == trainer.UNIGRAM:
        model_part = models.Unigram(pieces, unk_id=unknown, byte_fallback=trainer.byte_fallback)
    elif trainer.model_type == trainer.BPE:
        plain = {p.piece: p.score for p in parsed.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        model_part = models.BPE({p: i for i, (p, _) in enumerate(pieces)}, _merges(plain), unk_token=pieces[unknown][0],
                                fuse_unk=True, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(model_part)
    steps = [normalizers.Precompiled(norm.precompiled_charsmap)] if norm.precompiled_charsmap else []
    if norm.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if norm.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    if norm.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARK))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(MARK in p.lstrip(MARK) for p, _ in pieces):
        # No piece runs on into a next word, so words can be encoded, and remembered, one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    own = [p.piece for p in parsed.pieces if p.type == kinds.USER_DEFINED]
    tokenizer.add_tokens([AddedToken(p, normalized=True) for p in own])
    ending = [decoders.Strip(" ", 1, 0)] if norm.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *ending])
    return tokenizer


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, the best-scored result first."""
    joins = [(-score, len(whole), whole[:cut], whole[cut:]) for whole, score in scores.items() for cut in range(1, len(whole))
             if whole[:cut] in scores and whole[cut:] in scores]
    return [(left, right) for _, _, left, right in sorted(joins, key=lambda join: join[:2])]


class PieceCodec:
    """Encodes and decodes texts word by word, remembering every word it has met.

    A word is a run of spaces and the characters up to the next space. As long as no piece runs on from one
    word into the next, which is checked on loading, the ids of a text are those of its words in a row. New
    words are encoded in one multithreaded call and compared with the ``sentencepiece`` library; where they
    differ, as pieces of equal score allow, the library's ids are taken and the word is counted as mended.
    The ids of a text thus never depend on the texts around it.
    """

    def __init__(self, model: bytes, threads: int = 1) -> None:
        self.threads = threads
        parsed = proto.ModelProto.FromString(model)
        norm = parsed.normalizer_spec
        if any(MARK in p.piece.lstrip(MARK) for p in parsed.pieces) or not norm.add_dummy_prefix \
                or not norm.escape_whitespaces or parsed.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model's pieces join words; use build_tokenizer on whole texts")
        self.trims = norm.remove_extra_whitespaces
        self.tokenizer = build_tokenizer(model)
        self.whole = build_tokenizer(model)
        self.tokenizer.normalizer = normalizers.Sequence([])
        self.tokenizer.pre_tokenizer = None
        self.check = SentencePieceProcessor(model_proto=model)
        self.charsmap = normalizers.Precompiled(norm.precompiled_charsmap) if norm.precompiled_charsmap else None
        byte = proto.ModelProto.SentencePiece.BYTE
        self.pieces = [bytes([int(p.piece[1:-1], 16)]) if p.type == byte else p.piece.replace(MARK, " ").encode()
                       for p in parsed.pieces]
        self.known: dict[str, bytes] = {}
        self.mended: set[str] = set()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[int]]:
        """The ids of each text as packed 32-bit integers, and how many of its words were mended."""
        if self.charsmap:
            texts = [self.charsmap.normalize_str(text) for text in texts]
        if self.trims:
            texts = [" ".join(filter(None, text.split(" "))) for text in texts]
        words = [WORD.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        self._learn(list(set(itertools.chain.from_iterable(words)).difference(self.known)))
        mended = [sum(map(self.mended.__contains__, own)) for own in words] if self.mended else [0] * len(texts)
        return [b"".join(map(self.known.__getitem__, own)) for own in words], mended

    def forget(self) -> None:
        """Free the memory of the words met so far."""
        self.known.clear()
        self.mended.clear()

    def _learn(self, words: list[str]) -> None:
        marked = [word.replace(" ", MARK) for word in words]
        share = -(-len(words) // self.threads) or 1
        parts = [marked[at:at + share] for at in range(0, len(words), share)]
        encoded = self.tokenizer.encode_batch(parts, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.int32), *(np.array(part.ids, np.int32) for part in encoded)])
        sizes = [np.bincount(np.array(part.word_ids, np.int64), minlength=len(own)) for part, own in zip(encoded, parts)]
        ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int64).tolist()
        packed = ids.tobytes()
        self.known.update((word, packed[4 * start:4 * end]) for word, start, end in zip(words, ends, ends[1:]))
        # Alone, a last space or a space mark at the end would be trimmed by the library, which a text's inner words are not.
        verify = [word for word in words if word != " " and not (self.trims and word.endswith(MARK))]
        for word, true in zip(verify, self.check.encode([word[1:] for word in verify])):
            true = np.array(true, np.int32).tobytes()
            if self.known[word] != true:
                self.known[word] = true
                self.mended.add(word)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids."""
        ids = np.frombuffer(packed, np.int32).tolist()
        try:
            return b"".join(map(self.pieces.__getitem__, ids)).decode()[1:]
        except UnicodeDecodeError:  # bytes that are no UTF-8, which no encoded text holds
            return self.whole.decode(ids, skip_special_tokens=False)


@functools.lru_cache(maxsize=2)
def _loaded(name: str, threads: int) -> PieceCodec:
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    with open(SparkFiles.get(name), "rb") as file:
        return PieceCodec(file.read(), threads)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``BATCH_CHARS`` characters, with the row each chunk starts at."""
    start, chunk, size = 0, [], 0
    for row, value in enumerate(texts, 1):
        chunk.append(value.as_py() or "")
        size += len(chunk[-1])
        if size >= BATCH_CHARS or row == len(texts):
            yield start, chunk
            start, chunk, size = row, [], 0


def _id_lists(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens``, ``n_mended`` and ``decodes`` for every row of ``docs``.

    The whole ``text`` is encoded, without begin and end marks; a null or empty text has no ids. ``n_mended``
    counts words whose ids had to be taken from the ``sentencepiece`` library. ``decodes`` says whether
    decoding the ids gives the text back: false only where the model's normaliser changes the text, its spaces
    included, or a character has neither a piece nor bytes to fall back on. Repeated rows each get their own row.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _loaded(name, threads)
        for batch in batches:
            for start, texts in _chunks(batch.column(1)):
                packed, mended = codec.encode(texts)
                same = [codec.decode(ids) == text for ids, text in zip(packed, texts)]
                columns = [batch.column(0).slice(start, len(texts)), _id_lists(packed),
                           pa.array([len(ids) // 4 for ids in packed], pa.int32()), pa.array(mended, pa.int32()), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "n_mended", "decodes"])
        # The worker lives on and its next task may be of another job.
        codec.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def decode(encoded: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """``doc_id`` and ``text`` for rows of ``doc_id`` and ``ids``; null or empty ids give an empty text."""
    encoded.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _loaded(name, threads)
        for batch in batches:
            texts = [codec.decode(np.array(ids.as_py() or [], np.int32).tobytes()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")
