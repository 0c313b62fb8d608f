"""Scans against plain versions and in linear time, and ids of piece models, on made-up rows."""

from __future__ import annotations

import random
import struct
import time

import pytest
import sentencepiece

from cinestar.llm.main_text import extract_main_text, main_text
from cinestar.llm.piece_tokens import MARK, build_tokenizer, decode_pieces, default_model, encode_pieces
from cinestar.llm.toxic_passages import _STRETCH, WordScores, _passages, maximal_segments


def _best_first(scores: list[int], start: int = 0) -> list[tuple[int, int, int]]:
    """The best stretch (the shortest of equals), then those on both sides of it."""
    if not any(s > 0 for s in scores):
        return []
    spans = [(sum(scores[a:b]), a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, _, a, b = max(spans)
    a = -a
    return [*_best_first(scores[:a], start), (start + a, start + b - 1, total), *_best_first(scores[b:], start + b)]


def test_passages_are_the_best_ones_found_one_by_one():
    rng = random.Random(7)
    for _ in range(400):
        # Odd weights of two's powers rule out ties between different stretches.
        hits = [(k, rng.randrange(1, 1 << 20) * 2.0**-17) for k in range(14) if rng.random() < 0.5]
        scores = [dict(hits).get(k, -1.0) for k in range(14)]
        assert maximal_segments(hits, 1.0) == _best_first(scores)


def test_passages_of_long_texts():
    scores = WordScores({"vile": 3.0})
    assert _passages("Vile words " * 3, scores) == (6, maximal_segments([(0, 3.0), (2, 3.0), (4, 3.0)]))
    words = "plain " * (_STRETCH // 6 + 7) + "vile end"
    assert _passages(words, scores) == (_STRETCH // 6 + 9, [(_STRETCH // 6 + 7, _STRETCH // 6 + 7, 3.0)])
    assert _passages("", scores) == (0, [])
    began = time.perf_counter()
    assert len(maximal_segments([(100 * k, 1.0) for k in range(200_000)])) == 200_000
    assert time.perf_counter() - began < 20


@pytest.mark.parametrize(
    "markup", ["<a ", '<a ">"', "<!x", "</template ", "<div></p>", "<aaa", "<p>x<!-- ", "<div class='ad'>Buy</div><p>Some prose.</p>"]
)
def test_pages_are_read_in_linear_time(markup):
    began = time.perf_counter()
    main_text(markup * 50_000)
    assert time.perf_counter() - began < 20


def test_broken_pages(spark):
    assert main_text('<article><p>One</p><p title="cut>Two</p><p>Three</p>') == "One\nTwo\nThree"
    assert main_text("<article><p>1 < 2 <b>and</b> 3</p>") == "1 < 2 and 3"
    assert main_text(f"<article><p>a&#{'9' * 5000};b</p>") == "a�b"
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def _message(*fields: tuple[int, int | float | bytes]) -> bytes:
    """A protobuf message with small numbers, floats and strings of any length."""

    def varint(value: int) -> bytes:
        return bytes([value]) if value < 128 else bytes([value & 127 | 128]) + varint(value >> 7)

    parts = []
    for number, value in fields:
        if isinstance(value, bytes):
            parts.append(varint(number << 3 | 2) + varint(len(value)) + value)
        elif isinstance(value, float):
            parts.append(varint(number << 3 | 5) + struct.pack("<f", value))
        else:
            parts.append(varint(number << 3) + varint(value))
    return b"".join(parts)


def test_unigram_model(spark, tmp_path):
    # A made-up vocabulary: three special pieces, all bytes, then words and letters.
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256))]
    pieces += [(MARK + "new", -2.0, 1), (MARK + "newest", -4.5, 1), ("est", -3.0, 1), (MARK + "a" + MARK + "b", -3.5, 1)]
    pieces += [(c, -6.0 - k / 8, 1) for k, c in enumerate(MARK + "abenstw")]
    parts = [(1, _message((1, p.encode()), (2, s), (3, kind))) for p, s, kind in pieces]
    model = _message(*parts, (2, _message((3, 1), (35, 1))), (3, _message((1, b"identity"), (3, 1), (4, 0), (5, 1))))
    file = tmp_path / "made_up.model"
    file.write_bytes(model)
    other = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert not build_tokenizer(model)[1]
    texts = ["newest new", "a b tea", "é🎉 west", "", None, "  new  ", "a b" * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decode_pieces(encode_pieces(rows, str(file)), str(file)).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        assert (row["ids"], row["n_ids"]) == (other.encode(text or ""), len(row["ids"])) and row["parity"]
        assert row["round_trip"] == (row["decoded"] == (text or "")) and row["round_trip"]


def test_round_trip_is_that_of_the_original_text(spark):
    texts = [f"one{MARK}two", "one two", f"{MARK}", "tab\tand 漢字"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decode_pieces(encode_pieces(rows, default_model()), default_model()).orderBy("doc_id").collect()
    assert [r["round_trip"] for r in found] == [r["decoded"] == t for r, t in zip(found, texts)] == [False, True, False, True]
    assert encode_pieces(rows.limit(0), default_model()).count() == 0
