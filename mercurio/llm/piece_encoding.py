"""Encode texts into subword pieces that remember which bytes they came from, and decode them again.

A tokenizer model rewrites a text before it splits it: a compiled character map replaces the longest
matching prefix at each position, white space may be merged, and every space becomes a visible mark.
Here that step is done in the open.  Each normalised byte keeps the place of the source bytes it
stands for; the normalised text is then split by the model with its own rewriting switched off, and
every piece is projected back through the kept places.  So each id comes with the byte span of the
original text that it covers, in order and without gaps between kept characters.

Edge cases: a NULL text counts as empty and gives only the begin and end ids, with empty spans;
repeated rows and NULL ids are encoded row by row; other columns are ignored.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from mercurio.llm.corpus import read_documents, small_parts, whole_text

MODEL_FILE = "piece_bpe_32k.model"
_MARK = "▁".encode()
_UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 2, 3, 4, 6


class CharacterMap:
    """The compiled character map: a double-array trie of source prefixes and their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self._units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self._replacements = blob[4 + size:]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``text[at:]`` and what replaces it."""
        def child(unit: int) -> int:
            return (unit >> 10) << ((unit & 0x200) >> 6)

        node, best = child(self._units[0]), None
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(self._units) or self._units[node] & 0x800000FF != text[i]:
                break
            unit = self._units[node]
            node ^= child(unit)
            if unit >> 8 & 1:
                best = i + 1 - at, self._units[node] & 0x7FFFFFFF
        if best is None:
            return None
        start = best[1]
        return best[0], self._replacements[start:self._replacements.index(b"\0", start)]


class PieceCodec:
    """One tokenizer model: normalise with alignment, encode to ids with source spans, decode."""

    def __init__(self, model: bytes):
        self._whole = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self._map = CharacterMap(rules.precompiled_charsmap)
        self._prefix, self._merge, self._escape = (
            rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces)
        self._own = sorted((p.piece.encode() for p in proto.pieces if p.type == _USER_DEFINED), key=len, reverse=True)
        self._sizes = np.array([0 if p.type == _CONTROL else 1 if p.type == _BYTE else len(p.piece.encode())
                                for p in proto.pieces])
        self._unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self._plain_model = proto.SerializeToString()

    @cached_property
    def _plain(self) -> SentencePieceProcessor:
        """The same pieces and merges, taking the text as it is."""
        return SentencePieceProcessor(model_proto=self._plain_model)

    def _rewritten(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """``source`` after the character map, and the first source byte of each byte of it (one more at the end)."""
        if not self._map and not self._own:
            return source, np.arange(len(source) + 1)
        parts, starts, at = [], [], 0
        while at < len(source):
            own = next((p for p in self._own if source.startswith(p, at)), None)
            found = (len(own), own) if own else self._map.longest_prefix(source, at) if self._map else None
            if found is None:
                first = source[at]
                size = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                found = size, source[at:at + size]
            parts.append(found[1])
            starts += [at] * len(found[1])
            at += found[0]
        return b"".join(parts), np.array([*starts, len(source)])

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model splits it, and for each of its bytes the source byte where its character starts.

        One more entry at the end holds the length of the source.
        """
        out, places = self._rewritten(text.encode())
        data = np.frombuffer(out, np.uint8)
        if self._merge:
            space = data == 0x20
            kept = ~space | np.r_[False, ~space[:-1]]  # the first space of a run, none at the start
            used = np.flatnonzero(~space)
            kept[used[-1] + 1 if len(used) else 0:] = False
            data, places = data[kept], np.r_[places[:-1][kept], places[-1]]
        if not len(data):
            return b"", places[-1:]
        if self._prefix:
            data, places = np.r_[np.uint8(0x20), data], np.r_[places[0], places]
        if not self._escape:
            return data.tobytes(), places
        width = np.where(data == 0x20, len(_MARK), 1)
        return data.tobytes().replace(b" ", _MARK), np.r_[np.repeat(places[:-1], width), places[-1]]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end, and the source byte span (start, end) of each.

        Should the pieces not add up to the normalised text, each gets the span of the whole text.
        """
        normal, places = self.normalise(text)
        ids = np.array(self._plain.encode(normal.decode()), np.uint32)
        sizes = self._sizes[ids]
        if len(unknown := np.flatnonzero(ids == self._unknown)):
            surfaces = self._plain.encode(normal.decode(), out_type=str)
            sizes[unknown] = [len(surfaces[i].encode()) for i in unknown]
        ends = np.cumsum(sizes)
        first, last = np.uint32([self._whole.bos_id()]), np.uint32([self._whole.eos_id()])
        if len(normal) != (ends[-1] if len(ends) else 0):
            all_ids = np.concatenate([first, ids, last])
            return all_ids, np.zeros(len(all_ids), np.uint32), np.full(len(all_ids), places[-1], np.uint32)
        starts = places[ends - sizes]
        return (np.concatenate([first, ids, last]), np.r_[0, starts, places[-1]].astype(np.uint32),
                np.r_[0, places[ends], places[-1]].astype(np.uint32))

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for."""
        return self._whole.decode(ids.tolist())


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``; by default the 32k-piece model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


_ENCODED = pa.struct([("ids", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary()), ("decoded", pa.string())])


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ids, starts, ends, decoded: each text's pieces, their source byte spans and the round trip.

    ids, starts and ends are packed as little-endian unsigned 32-bit integers, one per piece.
    """
    @F.arrow_udf("struct<ids:binary,starts:binary,ends:binary,decoded:string>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for batch in small_parts(texts):
            rows = []
            for text in batch:
                ids, starts, ends = codec.encode(text.as_py())
                rows.append((*(x.astype("<u4").tobytes() for x in (ids, starts, ends)), codec.decode(ids)))
            yield pa.array(rows, _ENCODED)

    return docs.select(id_col, encoded(whole_text(text_col)).alias("_e")).select(id_col, "_e.*")


def encoding_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: its number of pieces and digests of the ids and of the decoded text."""
    encoded = encode_texts(read_documents(spark, data_dir), read_model(model_path))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
