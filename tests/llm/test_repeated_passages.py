"""Repeated passages against a plain version that looks every window up in a dictionary."""

import collections
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from mercurio.llm import repeated_passages as passages

SCHEMA = "doc_id long, text string, key string, data int, start int, spans string"


def plain_repeats(rows, length=200):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = collections.Counter(t[p:p + length] for _, t in texts for p in range(len(t) - length + 1))
    found = []
    for i, text in texts:
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if seen[text[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and (not p or not gone[p - 1]) for p, g in enumerate(gone))
        found.append((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def texts():
    draw = random.Random(3)

    def prose(words):
        return " ".join(draw.choice(["é漢字", "a", "lorem", "ipsum", "dolor", "sit", "amet"]) + str(draw.randrange(300)) for _ in range(words))

    passages_, rows = [prose(n) for n in (30, 45, 60, 200)], []
    for i in range(120):
        parts = [prose(draw.randrange(60)), draw.choice(passages_)[draw.randrange(9):], prose(draw.randrange(30))]
        rows.append((i, draw.choice((" ".join(parts), parts[0]))))
    once = passages_[3]
    edited = [once[:p] + "#" + once[p + 1:] for p in (100, 250, 251, 700)]
    line = "the same line again and again, word for word\n"
    return rows + rows[:5] + [(i, t) for i, t in enumerate([
        *edited, line * 20, "x" * 900, "x" * 200, "x" * 199, "y" * 200, "ab" * 101, None, "", "short", prose(9000) + line * 6, once * 3], 500)] + [(None, once)]


@pytest.mark.parametrize("crowd", [500, 3])
def test_removed_bytes_equal_a_plain_search(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    rows = texts()
    df = spark.createDataFrame([(i, t, "k", 1, 2, "s") for i, t in rows], SCHEMA)
    assert sorted(map(tuple, passages.without_repeats(df).collect()), key=str) == plain_repeats(rows)


def test_parts_of_a_long_text_hold_every_window_once(monkeypatch):
    monkeypatch.setattr(passages, "_PART", 1000)
    text = random.Random(8).randbytes(5350)
    batch = pa.RecordBatch.from_pydict({"key": [b"k"], "data": [text], "copies": pa.array([1], pa.int32())})
    pieces = [row for found in passages._cut(64)(iter([batch])) for row in found.to_pylist()]
    assert sorted(i for p in pieces for i in range(p["start"], p["stop"] - 199)) == list(range(5151))


def test_no_texts(spark):
    assert passages.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_suffixes_are_sorted_by_their_bytes():
    draw = np.random.default_rng(4)
    data = np.r_[np.tile(draw.integers(0, 3, 150), 6), draw.integers(0, 2, 900)].astype(np.uint8)
    starts = np.arange(len(data) - 199)
    order, shared = passages.suffix_order(starts, data)
    windows = [data[i:i + 200].tobytes() for i in order]
    assert windows == sorted(data[i:i + 200].tobytes() for i in starts)
    assert [s == 200 for s in shared] == [a == b for a, b in zip(windows, windows[1:])]


def test_collisions_are_found_by_comparing_bytes(monkeypatch):
    pieces = [bytes([i]) * 150 + bytes([i + 1]) * 150 for i in range(4)] + [bytes([2]) * 150 + bytes([3]) * 120]
    right = [x.tolist() for x in passages.repeated_windows(pieces)]
    monkeypatch.setattr(passages.Prefixes, "hashes", lambda self, starts, stops: starts * 0)
    assert [x.tolist() for x in passages.repeated_windows(pieces)] == right
