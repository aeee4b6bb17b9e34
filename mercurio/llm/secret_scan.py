"""Find credentials in texts, confirming encoded candidates by their structure.

Three plain patterns report every match: a value assigned to a password-like name (``assign``), an
access key id (``access``) and a long hexadecimal run (``hex``).  Two further kinds are reported only
when their bytes prove what they are.  Base64 and hexadecimal candidates are decoded; a
``private_key`` must parse as nested tag-length-value fields that fill their parents exactly and have
the layout of a known private key, or as the length-prefixed fields of an OpenSSH key.  Its span ends
where its own header says, whatever follows; its lines may be indented, and line breaks escaped, as in JSON.  A
``signed_token`` must start with a JSON header that names its algorithm.  Random strings of the same
alphabet fail these checks, so the two kinds stay precise without a keyword beside them.

Edge cases: a NULL text counts as empty and has no spans; repeated rows and repeated or NULL ids are
scanned row by row; columns other than the two named ones are ignored.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurio.llm.corpus import read_documents, small_parts, whole_text

#: Span kinds in the order in which they are listed when two spans start at the same character.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ANY_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
# An encoded key starts with a sequence tag (M) or the OpenSSH magic (b3Blbn), also right after an escaped line break.
_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M[A-P]|b3Blbn)[A-Za-z0-9+/]{30,}")
_LINE = re.compile(r"(?:(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*)?([A-Za-z0-9+/]+)")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[A-Za-z0-9_-]{10,})\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

_SEQUENCE, _INTEGER, _OCTETS, _OBJECT_ID = 0x30, 0x02, 0x04, 0x06
_OPENSSH_MAGIC = b"openssh-key-v1\0"
#: Cipher, key derivation and its options end within this many bytes of an OpenSSH key.
_OPENSSH_HEAD = 1024
#: Object ids of password-based encryption, 1.2.840.113549.1.5 and 1.2.840.113549.1.12.1, start with these bytes.
_PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tag-length-value fields that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def stated_size(data: bytes) -> int:
    """How long the private key at the start of ``data`` says it is, in bytes; 0 if none can start there."""
    if data.startswith(_OPENSSH_MAGIC):
        at, strings = len(_OPENSSH_MAGIC), 3  # cipher, key derivation, its options; then the public keys and the private part
        for part in ("names", "keys"):
            while strings and at + 4 <= len(data):
                at, strings = at + 4 + int.from_bytes(data[at:at + 4], "big"), strings - 1
            if part == "names":
                at, strings = at + 4, int.from_bytes(data[at:at + 4], "big") + 1
        return min(at, len(data))
    if len(data) < 8 or data[0] != _SEQUENCE:
        return 0
    width = max(data[1] - 0x80, 0)
    size = int.from_bytes(data[2:2 + width], "big") if width else data[1]
    return 2 + width + size if width <= 4 and data[2 + width] in (_INTEGER, _SEQUENCE) else 0


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a private key: PKCS #8 (encrypted too), PKCS #1, SEC 1 or the OpenSSH format."""
    if data.startswith(_OPENSSH_MAGIC):
        at, strings = len(_OPENSSH_MAGIC), 0
        while strings < 3:  # cipher, key derivation, its options
            if at + 4 > len(data):
                return False
            at, strings = at + 4 + int.from_bytes(data[at:at + 4], "big"), strings + 1
        return at + 4 <= len(data)
    outer = _fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    inner = _fields(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        algorithm = _fields(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == _OBJECT_ID
    if tags == [_SEQUENCE, _OCTETS]:
        algorithm = _fields(inner[0][1])
        return bool(algorithm) and algorithm[0][0] == _OBJECT_ID and algorithm[0][1].startswith(_PASSWORD_BASED)
    if tags[:2] == [_INTEGER, _OCTETS]:
        return inner[0][1] == b"\x01" and len(inner[1][1]) >= 16
    return len(tags) >= 9 and set(tags[:9]) == {_INTEGER}


def names_algorithm(header: str) -> bool:
    """Whether a token's first part decodes to a JSON object with an algorithm."""
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def _decoded(text: str, start: int, size: int | None = None) -> tuple[bytes, int]:
    """The bytes encoded from ``start`` on, over line breaks, and where they end; ``size`` bytes at most."""
    left = len(text) if size is None else -(-size * 4 // 3)
    lines, end = [], start
    while left and (line := _LINE.match(text, end)):
        lines.append(line[1][:left])
        end, left = line.start(1) + len(lines[-1]), left - len(lines[-1])
    packed = "".join(lines)
    padding = -len(packed) % 4
    if padding == 3:  # one character alone encodes nothing
        packed, padding = packed[:-1], 0
    while padding and text[end:end + 1] == "=":
        end, padding = end + 1, padding - 1
    return base64.b64decode(packed + "=" * (-len(packed) % 4)), end


def _openssh_size(text: str, start: int) -> int:
    """How long the OpenSSH key at ``start`` says it is, in bytes; 0 if its head is not one.

    Twice as much is decoded each time until the key ends, so a key costs in proportion to its own length.
    """
    known = _OPENSSH_HEAD
    data = _decoded(text, start, known)[0]
    if not is_private_key(data):
        return 0
    while stated_size(data) == len(data) and len(data) > known - 3:
        known *= 2
        data = _decoded(text, start, known)[0]
    return stated_size(data)


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in base64."""
    done = 0
    for m in _BASE64.finditer(text):
        if m.start() < done:
            continue
        size = stated_size(base64.b64decode(m[0][:32]))
        if size and m[0].startswith("b3"):
            size = _openssh_size(text, m.start())
        if size:
            data, end = _decoded(text, m.start(), size)
            if is_private_key(data):
                done = end
                yield m.start(), end


def _hex_keys(text: str) -> set[tuple[int, int]]:
    """Start and end of every private key in hexadecimal digits of either case."""
    found = set()
    for m in (*_HEX.finditer(text), *_ANY_HEX.finditer(text)):
        data = bytes.fromhex(m[0][:len(m[0]) // 2 * 2])
        size = stated_size(data)
        if size and is_private_key(data[:size]):
            found.add((m.start(), m.start() + 2 * size))
    return found


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, in characters, end exclusive, in order of start."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    spans += [("private_key", *span) for span in (*_hex_keys(text), *_encoded_keys(text))]
    spans += [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if names_algorithm(m[1])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in small_parts(texts):
        yield pa.array([secret_spans(text.as_py()) for text in batch], _SPANS)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``secrets``: the spans (kind, start, end) found in each row's text."""
    scan = F.arrow_udf(_scan, "array<struct<kind:string,start:int,end:int>>")
    return docs.select(id_col, scan(whole_text(text_col)).alias("secrets"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: matches of each plain pattern, a digest of their places, and every confirmed span."""
    found = find_secrets(read_documents(spark, data_dir))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select("doc_id", *map(counted, PATTERN_KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
