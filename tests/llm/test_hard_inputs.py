"""Long texts, encrypted and indented keys, sources with slashes, and doubled cache rows.  All keys and numbers are made up for the tests."""

import base64
import re
import time

import pytest
from pyspark.sql import functions as F

from mercurio.llm import mixing, personal_data, secret_scan, token_counts
from mercurio.llm.piece_encoding import read_model


def field(tag, content):
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


def string(content):
    return len(content).to_bytes(4, "big") + content


ENCRYPTED = field(0x30, field(0x30, field(6, bytes.fromhex("2a864886f70d01050d")) + field(0x30, b"")) + field(4, b"\x07" * 300))
OPENSSH = b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + (1).to_bytes(4, "big") + string(b"p" * 51) + string(b"s" * 1900)


@pytest.mark.parametrize("key", [ENCRYPTED, OPENSSH])
@pytest.mark.parametrize("break_", ["\n", "\n    ", "\r\n\t"])
def test_wrapped_keys_are_found_whole(key, break_):
    packed = base64.b64encode(key).decode()
    block = break_.join(packed[i:i + 64] for i in range(0, len(packed), 64))
    spans = secret_scan.secret_spans(f"key: |{break_}{block}{break_}next line")
    start = len(f"key: |{break_}")
    assert ("private_key", start, start + len(block)) in spans


def test_a_digest_in_the_same_structure_is_no_key():
    digest = field(0x30, field(0x30, field(6, bytes.fromhex("608648016503040201")) + b"\x05\0") + field(4, b"\x07" * 32))
    assert not secret_scan.secret_spans(base64.b64encode(digest).decode())


def test_many_broken_keys_take_time_in_line_with_their_number():
    line = base64.b64encode(b"openssh-key-v1\0" + b"\x7f" * 33).decode() + "\n"
    began = time.monotonic()
    assert not secret_scan.secret_spans(line * 16_000)
    assert time.monotonic() - began < 20  # decoding the rest of the text for each line takes minutes


def test_long_lists_of_numbers_are_searched_in_blocks(spark):
    text = " ".join(f"10.0.{i % 256}.{i % 99} 555{i:05d}" for i in range(20_000))
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = docs.select("doc_id", personal_data.matches(F.coalesce("text", F.lit("")), "[0-9]+").alias("m")).collect()
    assert [(s.start, s.end) for s in rows[0].m] == [m.span() for m in re.finditer("[0-9]+", text)]
    assert rows[1].m == rows[2].m == []
    began = time.monotonic()
    found = {r.doc_id: r.personal for r in personal_data.find_personal_data(docs).collect()}
    assert sum(s.kind == "ip" for s in found[1]) == 20_000 and not found[2] and not found[3]
    assert time.monotonic() - began < 60


def test_sources_may_hold_slashes(spark):
    docs = spark.createDataFrame([(i, "word " * 20, ("a/b", "a", None)[i % 3]) for i in range(300)], "doc_id long, text string, source string")
    plan = mixing.MixPlan({"source": {"a/b": 0.5, "a": 0.25, "*": 0.25}}, budget_share=0.4)
    drawn = {r.source: r["count"] for r in mixing.draw_mix(docs, plan, {"source": F.col("source")}).groupBy("source").count().collect()}
    assert drawn == {"a/b": 60, "a": 30, None: 30}


def test_a_count_stored_twice_is_read_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "two words"), (2, "two words"), (3, None)], "doc_id long, text string")
    cache, model = str(tmp_path / "cache"), read_model()
    first = sorted(token_counts.count_tokens(docs, cache, model).collect())
    stored = spark.read.parquet(cache)
    stored.checkpoint().write.mode("append").partitionBy("tokenizer").parquet(cache)
    size = spark.read.parquet(cache).count()
    assert sorted(token_counts.count_tokens(docs, cache, model).collect()) == first and len(first) == 3
    assert spark.read.parquet(cache).count() == size  # nothing was encoded again
