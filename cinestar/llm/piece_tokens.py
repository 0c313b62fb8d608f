"""SentencePiece encoding and decoding with the tokenizers library.

The model file's protobuf is read field by field; its normaliser, word marker,
piece scores and byte fallback become a ``tokenizers.Tokenizer``. Where no
piece reaches past a word's end, a text's ids are those of its words in a row,
so each worker encodes every different word once, in multithreaded batches;
with other models it encodes whole texts. The sentencepiece library only
checks the ids: ``parity`` tells whether it gives the same, and ``round_trip``
whether the ids decode to the original text.

A null text is empty and has no ids; repeated rows give repeated results.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from cinestar.llm.store import read_documents

MARK = "▁"
#: Piece types and model types of the file format.
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6
_UNIGRAM, _BPE = 1, 2
#: Different words whose ids one worker remembers.
KNOWN_WORDS = 1_200_000
_WORDS = re.compile(r" *[^ ]+(?: +$)?| +")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, message[at : at + size]
        at += size


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Pairs that join to a piece, those of the best-scored piece first."""
    ids = {piece: k for k, (piece, _, kind) in enumerate(pieces) if kind in (_NORMAL, _USER_DEFINED)}
    found = [
        (-pieces[k][1], k, ids[piece[:cut]], ids[piece[cut:]], piece[:cut], piece[cut:])
        for piece, k in ids.items()
        for cut in range(1, len(piece))
        if piece[:cut] in ids and piece[cut:] in ids
    ]
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(model: bytes) -> tuple[Tokenizer, bool]:
    """(the tokenizer of a SentencePiece model file, whether words can be encoded one by one)."""
    parts = list(_fields(model))
    pieces = []
    for piece in (dict(_fields(value)) for number, value in parts if number == 1):
        pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, _NORMAL)))
    trainer = dict(_fields(next((v for n, v in parts if n == 2), b"")))
    rules = dict(_fields(next((v for n, v in parts if n == 3), b"")))
    fallback = any(kind == _BYTE for *_, kind in pieces)
    unknown = next(k for k, (*_, kind) in enumerate(pieces) if kind == _UNKNOWN)
    if trainer.get(3, _UNIGRAM) == _UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in pieces], unk_id=unknown, byte_fallback=fallback)
    elif trainer[3] == _BPE:
        vocabulary = {p: k for k, (p, _, _) in enumerate(pieces)}
        core = models.BPE(
            vocabulary, _merges(pieces), unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback
        )
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
    tidy = bool(rules.get(4, 1))
    if tidy:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.get(3, 1):
        steps.append(normalizers.Prepend(MARK))
    steps.append(normalizers.Replace(" ", MARK))
    tokenizer.normalizer = normalizers.Sequence(steps)
    ending = [decoders.Strip(" ", 1, 0)] if rules.get(3, 1) else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *ending])
    apart = all(MARK not in piece.lstrip(MARK) for piece, *_ in pieces)
    return tokenizer, apart and not tidy and not rules.get(2) and bool(rules.get(3, 1))


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(all ids in a row, number of ids of each)."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum()), sizes


class PieceTokenizer:
    """Encodes texts, by their words where that gives the same, and checks the ids against sentencepiece."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = file.read()
        self.tokenizer, self._by_word = build_tokenizer(model)
        self._other = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.tokenizer.get_vocab_size()
        self._pieces = [self.tokenizer.id_to_token(k).replace(MARK, " ") for k in range(size)]
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids, self._sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self._unlike = np.zeros((2, 0), bool)

    @staticmethod
    @lru_cache(maxsize=4)
    def of(path: str) -> "PieceTokenizer":
        return PieceTokenizer(path)

    def _learn(self, words: list[str]) -> None:
        """Encode ``words``, each without its first space."""
        ids, unlike = self._encoded(words)
        lost = [self._decoded(own) != word for own, word in zip(ids, words)]
        self._place.update(zip(words, range(len(self._place), len(self._place) + len(words))))
        flat, sizes = _flat(ids)
        self._ids, self._sizes = np.append(self._ids, flat), np.append(self._sizes, sizes)
        self._unlike = np.append(self._unlike, np.array([unlike, lost], bool), axis=1)

    def _encoded(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """(ids of each text, whether those of sentencepiece differ)."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return ids, [a != b for a, b in zip(ids, self._other.encode(texts, num_threads=1))]

    def _decoded(self, ids: list[int]) -> str:
        """The word that ``ids`` stand for; only byte pieces need the tokenizer's own decoder."""
        text = "".join([self._pieces[k] for k in ids])
        if "<0x" in text or text[:1] != " ":
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return text[1:]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text, whether it differs or doesn't decode to itself)."""
        if not self._by_word:
            ids, unlike = self._encoded(texts)
            decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
            return *_flat(ids), np.array([unlike, [a != b for a, b in zip(decoded, texts)]], bool)
        split = [self._split(text) for text in texts]
        new = set().union(*split)
        if len(self._place) + len(new) > KNOWN_WORDS:
            self._forget()
        if missing := [word for word in new if word not in self._place]:
            self._learn(missing)
        counts = np.fromiter(map(len, split), np.int64, len(split))
        places = np.fromiter(map(self._place.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        sizes = self._sizes[places]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        begins = (np.cumsum(self._sizes) - self._sizes)[places]
        ids = self._ids[np.repeat(begins - stops[:-1], sizes) + np.arange(stops[-1])]
        ends = np.concatenate([[0], np.cumsum(counts)])
        wrong = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(self._unlike[:, places], axis=1)], axis=1)
        wrong = np.diff(wrong[:, ends], axis=1) > 0
        # Words are split after the mark became a space, and it decodes to one.
        wrong[1] |= np.fromiter((MARK in text for text in texts), bool, len(texts))
        return ids, np.diff(stops[ends]), wrong

    def _split(self, text: str) -> list[str]:
        if not text:
            return []
        text = text.replace(MARK, " ")
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [word[1:] for word in _WORDS.findall(" " + text)]


def encode_pieces(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids, n_ids, parity, round_trip) of each document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer.of(model_file)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            cuts = np.unique(np.searchsorted(sizes, np.arange(0, max(1, sizes[-1]), 1 << 21))).tolist() if len(sizes) else []
            for first, last in zip([0, *cuts[1:]], [*cuts[1:], batch.num_rows]):
                part = batch.slice(first, last - first)
                ids, lengths, wrong = tokenizer.encode(pc.fill_null(part.column(1), "").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), ids),
                        pa.array(lengths),
                        pa.array(~wrong[0]),
                        pa.array(~wrong[1]),
                    ],
                    ["doc_id", "ids", "n_ids", "parity", "round_trip"],
                )

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>, n_ids long, parity boolean, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, model_file: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with the text that its ids stand for, as column ``decoded``."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        tokenizer = PieceTokenizer.of(model_file).tokenizer
        return pa.array(tokenizer.decode_batch(pc.fill_null(ids, []).to_pylist(), skip_special_tokens=False), pa.string())

    return encoded.withColumn("decoded", decoded(ids_column))


def default_model() -> str:
    """The SentencePiece model of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every text of the documents table."""
    return encode_pieces(read_documents(spark, source_dir), default_model())
