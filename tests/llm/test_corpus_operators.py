"""Corpus operators against plain versions of what they compute, on small rows built here."""

import base64
import collections
import hashlib
import json
import re
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

import corpus_pipeline
from mercurio.llm import (
    exact_dedup, mixing, near_duplicates, personal_data, piece_encoding, quality, secret_scan, sharding, token_counts, topk_search,
)

WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen".split()
LONG = " ".join(f"{w}{i}" for i in range(40) for w in WORDS)
# Made-up texts: exact and near copies, other white space, NULL, empty and very long ones, and repeated rows.
ROWS = [(1, LONG), (2, LONG + " end"), (3, LONG.replace(" ", "\n")), (4, None), (5, ""), (6, " \t"), (7, "One two"), (8, "one TWO"),
        (9, "éà 漢字 😀\x00 a  b ▁c"), (9, "éà 漢字 😀\x00 a  b ▁c"), (None, "no id"), (11, "x" * 50_000), (12, LONG[:2000]), (13, LONG + " x y")]
SCHEMA = "doc_id long, text string, row string, id string, label int, key string, epoch int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "r", "i", 1, "k", 7) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def listed(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_keys_and_tokens_are_confirmed_by_structure():
    # Made-up key material: the right nesting around bytes of no meaning.
    def field(tag, body):
        return bytes([tag]) + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")) + body

    key = field(0x30, field(2, b"\0") + field(0x30, field(6, b"\x2a\x03")) + field(4, bytes(range(200))))
    packed = base64.b64encode(key).decode()
    header = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    text = f"é token = abcdef secret: key AKIA{'A' * 16} {packed} {header}.abc.def {key.hex()} {packed[:-8]}"
    found = [(kind, text[a:b]) for kind, a, b in secret_scan.secret_spans(text)]
    assert found == [("assign", "token = abcdef"), ("access", "AKIA" + "A" * 16), ("private_key", packed),
                     ("signed_token", f"{header}.abc.def"), ("hex", key.hex()), ("private_key", key.hex())]


def test_keys_end_where_their_header_says():
    # Made-up key material: the layout of a 48-byte key, which needs no padding, and of an OpenSSH key.
    key = bytes.fromhex("302e020100300506032b657004220420") + bytes(range(32))
    packed = base64.b64encode(key).decode()
    parts = [b"none", b"none", b"", None, b"public", b"private" * 9]
    ssh = base64.b64encode(b"openssh-key-v1\0" + b"".join(struct.pack(">I", 1) if p is None else struct.pack(">I", len(p)) + p for p in parts)).decode()
    broken = f"{packed[:40]}\\n{packed[40:]}"
    for text, want in ((f"{packed}\nnext line", [packed]), (f"{packed}\n{packed}\n", [packed] * 2), (f"M{'A' * 40}\n{packed}", [packed]),
                       (f'"-----BEGIN PRIVATE KEY-----\\n{broken}\\n-----END PRIVATE KEY-----\\n"', [broken]),
                       (key.hex().upper(), [key.hex().upper()]), (f"{ssh}\nnext", [ssh]), (packed[:-4], [])):
        assert [text[a:b] for kind, a, b in secret_scan.secret_spans(text) if kind == "private_key"] == want


def test_secrets_of_odd_rows(docs, none):
    assert {r.doc_id: len(r.secrets) for r in secret_scan.find_secrets(docs).collect()} == {i: 0 for i, _ in ROWS}
    assert secret_scan.find_secrets(none).count() == 0


def test_best_products_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    vectors = [(int(i), [float(x) for x in v]) for i, v in zip(draw.permutation(300), draw.normal(size=(300, 20)).round(1))]
    odd = [(400, None), (500, [1.0, None]), (600, [float("nan")]), (None, [1.0]), (700, [3.0, 1.0]), (0, vectors[0][1]), (800, [1e300, 1.0])]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    valid = [(i, [int(x) * 1024 if abs(x) > 1e9 else int(np.floor(x * 1024)) for x in v]) for i, v in vectors + [odd[4], odd[5], odd[6]]]
    want = []
    for place, (query, v) in enumerate(valid):
        if query % 100 == 0:
            scores = [(-min(max(sum(a * b for a, b in zip(v, w)), -2**63), 2**63 - 1), i) for other, (i, w) in enumerate(valid) if other != place]
            want += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10])]
    assert listed(topk_search.top_products(rows, F.col("vec_id") % 100 == 0)) == sorted(want, key=str)
    assert topk_search.top_products(rows.limit(0), F.lit(True)).count() == 0


def test_exact_groups_match_plain_grouping(docs, none):
    groups = collections.defaultdict(list)
    for i, t in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0))
    want = [(i, min(g := groups[k := re.sub(r"[\x20\x09-\x0D]", "", t or "")])[2] or None, len(g), hashlib.sha256(k.encode()).hexdigest())
            for i, t in ROWS]
    found = exact_dedup.exact_groups(docs)
    assert listed(found.select("doc_id", "keep_id", "group_size", "text_sha256")) == sorted(want, key=str)
    kept = exact_dedup.drop_exact_copies(docs)
    assert found.filter("kept").count() == len(groups) == kept.count() and kept.columns == docs.columns
    assert exact_dedup.exact_groups(none).count() == exact_dedup.drop_exact_copies(none).count() == 0


def test_near_groups_match_all_pairs(docs, none):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, names = [shingles(t) for _, t in ROWS], list(range(len(ROWS)))
    for _ in ROWS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    names[i] = names[j] = min(names[i], names[j])
    smallest = {n: min((ROWS[i][0] for i in range(len(ROWS)) if names[i] == n and ROWS[i][0]), default=None) for n in names}
    want = [(i, len(s), smallest[n]) for (i, _), s, n in zip(ROWS, sets, names)]
    assert listed(near_duplicates.near_groups(docs).select("doc_id", "n_shingles", "component_id")) == sorted(want, key=str)
    assert near_duplicates.drop_near_copies(docs).filter("doc_id in (1, 2, 3, 13)").count() == 1
    assert near_duplicates.near_groups(none).count() == 0


@pytest.mark.parametrize("changed, left", [(6, 1), (7, 2)])
def test_prepared_corpus_drops_texts_alike_from_80_percent(spark, changed, left):
    # Of 96 sequences of five words, 10 or 11 differ: similarities of 86/106 (0.81) and 85/107 (0.79).
    words = [f"w{i}" for i in range(100)]
    other = [*words[:40], *(f"x{i}" for i in range(changed)), *words[40 + changed:]]
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert corpus_pipeline.keep_one_near_copy(spark, rows, "").count() == left


def test_quality_on_held_out_documents(spark, data_dir, none):
    folder = f"{data_dir}/sf0.1"
    rows = quality.quality_report(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    assert rows.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.drop_poor_texts(none, labels).count() == 0


def test_personal_data_matches_plain_patterns(spark, docs, none):
    # Made-up numbers and addresses; the card number is a public test number.
    texts = ["é a@b.c_d@e.f, x@y", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 4111111111111112", "+1 (555) 010-9999 +12", "9" * 30_000]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.personal if not s.kind.startswith("likely")] for r in found.collect()}
    assert spans == {0: [("email", "a@b.c"), ("email", "_d@e.f")], 1: [("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
                     2: [], 3: [("phone", "+1 (555) 010-9999 ".strip())], 4: []}
    assert personal_data.find_personal_data(docs).count() == len(ROWS) and personal_data.find_personal_data(none).count() == 0


def test_every_proposal_is_an_example(spark):
    # Made-up numbers, more than 20,000 of them.
    docs = spark.range(100).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 210), i -> concat('no ', 1000000 + i * (id + 1))), ', x ') AS text")
    searched = personal_data._searched(docs, "doc_id", "text")
    examples = personal_data._examples(searched).groupBy("apart").sum("times").collect()
    assert len(examples) == 2 and sum(r[1] for r in examples) == 21_000


def test_common_national_numbers_are_personal_data(spark):
    # Made-up numbers; the account numbers are the public examples of their format.  One mail address in ten texts.
    texts = ["Pay to DE89 3704 0044 0532 0130 00 BIC", "GB29NWBK60161331926819", "DE88 3704 0044 0532 0130 00", "phone: 030 1234567", "SSN 123-45-6789",
             "order 5551234567"]
    rows = [(i, texts[i % 6] + (" a@b.example" if i % 10 == 0 else "")) for i in range(600)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    hits = {(r.doc_id % 6, rows[r.doc_id][1][s.start:s.end]) for r in found for s in r.personal if s.kind in ("likely_account", "likely_number")}
    assert {(0, "DE89 3704 0044 0532 0130 00"), (1, texts[1]), (3, "030 1234567"), (4, "123-45-6789")} <= hits
    assert not {i for i, _ in hits} & {2, 5}


def test_encoding_equals_the_library_under_all_rewriting_rules():
    proto = sentencepiece_model_pb2.ModelProto.FromString(piece_encoding.read_model())
    units = np.zeros(512, np.uint32)  # a character map with one entry: A becomes bc
    units[0], units[256 ^ 65], units[256 ^ 65 ^ 128] = 256 << 10, 128 << 10 | 0x100 | 65, 1 << 31
    mapped = struct.pack("<I", units.nbytes) + units.tobytes() + b"bc\0"
    for merge, prefix, rules in ((False, True, b""), (True, True, b""), (True, False, mapped), (False, True, mapped)):
        spec = proto.normalizer_spec
        spec.remove_extra_whitespaces, spec.add_dummy_prefix, spec.precompiled_charsmap = merge, prefix, rules
        codec, library = piece_encoding.PieceCodec(proto.SerializeToString()), SentencePieceProcessor(model_proto=proto.SerializeToString())
        for text in ["  A  xA é ", "", "   ", *(t or "" for _, t in ROWS[:10])]:
            ids, starts, ends = codec.encode(text)
            assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
            assert codec.decode(ids) == library.decode(ids.tolist())
            assert (starts <= ends).all() and ends[-1] == len(text.encode())


def test_spans_point_at_the_source(docs, none):
    codec = piece_encoding.PieceCodec(piece_encoding.read_model())
    ids, starts, ends = codec.encode("hello wörld")
    assert "".join("hello wörld".encode()[a:b].decode() for a, b in zip(starts, ends)) == "hello wörld"
    assert piece_encoding.encode_texts(docs, piece_encoding.read_model()).count() == len(ROWS)
    assert piece_encoding.encode_texts(none, piece_encoding.read_model()).count() == 0


def test_counts_are_stored_once(spark, docs, none, tmp_path):
    model, cache = piece_encoding.read_model(), str(tmp_path / "counts")
    library = SentencePieceProcessor(model_proto=model)
    want = sorted([(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in ROWS], key=str)
    assert token_counts.count_tokens(none, cache, model).count() == 0
    for _ in range(2):
        assert listed(token_counts.count_tokens(docs, cache, model)) == want
    assert spark.read.parquet(cache).count() == len({(t or "").replace(" ", "▁") for _, t in ROWS})


def test_shards_are_contiguous_and_balanced(docs, none):
    rows = sharding.balanced_shards(docs.repartition(3), 4).collect()
    assert len(rows) == len(ROWS) and sum(r.size for r in rows) == sum(len((t or "").encode()) + 1 for _, t in ROWS)
    sizes = collections.Counter()
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        sizes[shard] = sum(r.size for r in own)
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert max(sizes.values()) <= sum(sizes.values()) / 4 + max(r.size for r in rows)
    assert sharding.balanced_shards(none, 4).count() == 0


def test_shortages_go_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100}
    found = mixing.leaf_budgets(100, tokens, [{"a": 1, "b": 1}, {"x": 1, "y": 1}], 1)
    assert found == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50}


def test_mix_spends_its_budget(spark, none):
    rows = spark.createDataFrame([(i, "abcd" * 10, "en" if i % 3 else None, "src1") for i in range(3000)], "doc_id long, text string, lang string, source string")
    plan = mixing.MixPlan({"lang": {"en": 0.5, "*": 0.5}}, budget_share=0.9, max_epochs=2)
    found = mixing.draw_mix(rows, plan, {"lang": F.col("lang")})
    assert {r.lang: r["count"] for r in found.groupBy("lang").count().collect()} == {"en": 1350, None: 1350}
    assert found.groupBy("doc_id", "epoch").count().filter("count > 1").count() == 0
    assert mixing.draw_mix(none, plan, {"lang": F.col("row")}).count() == 0
