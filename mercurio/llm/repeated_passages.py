"""Find and remove the passages that occur more than once anywhere in the corpus.

A byte is removed when a stretch of ``LENGTH`` bytes that covers it also starts anywhere else, in another text
or in the same one.  Stretches, called windows here, are judged on the input, not on what is left of it.

1. *Cutting.*  The window's anchor is the run of ``ANCHORS[0]`` bytes inside it with the smallest hash.  Equal
   windows have equal anchors.  Each text is cut into pieces: neighbouring windows with the same anchor.
2. *Counting.*  Pieces whose anchor occurs once are unique.  Where all pieces with an anchor are equal, they
   are repeated as a whole.  That settles nearly all text; only hashes have been moved so far.
3. *Sorting.*  The remaining pieces differ but may share windows.  The bytes of each different piece are
   brought together by anchor, and all their suffixes are put in order by a merge sort.  Two suffixes are
   compared through prefix hashes: a binary search finds how far they agree, and the next byte decides.
   Neighbours that agree for a whole window are repeated; their bytes are compared to rule out collisions.
4. *Crowded anchors*, such as those at the edge of a passage that many documents share, would bring too many
   pieces together.  These pieces are cut again with a longer anchor, at last as long as the window.

Edge cases: a NULL text is empty; texts shorter than a window stay as they are.  A repeated row is another
text, so both are removed whole if they are long enough.  Repeated and NULL ids keep their rows.  An empty
table gives no rows.  What is kept of a text is bytes: a cut may fall inside a character.  Other columns play
no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurio.llm.corpus import only_keys, read_documents, settled, small_parts, whole_text
from mercurio.llm.word_hashes import GROUP_BYTES, mixed
from mercurio.operators.joins import looked_up
from mercurio.plans.storage import store_and_read
from mercurio.session import fresh_location

#: Bytes in a window.
LENGTH = 200
#: Bytes in an anchor: first, and for crowded ones.
ANCHORS = (64, 190, LENGTH)
#: Different pieces of one anchor that are sorted together.
CROWD = 500
#: Windows that are sorted in one go, about.
_SORTED = 1 << 16
#: Longer texts are cut in several parts.
_PART = 1 << 19
_PLACE = np.uint64((1 << 24) - 1)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_PIECES = "key binary, start int, stop int, anchor long, digest long, copies int"


class Prefixes:
    """Polynomial hashes of all stretches of some bytes."""

    def __init__(self, data: np.ndarray, base: int = _BASES[0]):
        powers = np.cumprod(np.r_[np.uint64(1), np.full(len(data), base, np.uint64)])
        self.sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])]
        self.shifts = np.cumprod(np.r_[np.uint64(1), np.full(len(data), pow(base, -1, 2**64), np.uint64)])

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self.sums[stops] - self.sums[starts]) * self.shifts[starts]


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """(bytes, bounds, row, place): some whole texts from ``row`` on, or a part of a long one from ``place`` on."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, row = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while row < len(texts):
        first, last = bounds[row], bounds[row + 1]
        if last - first > _PART:
            for place in range(0, last - first - LENGTH + 1, _PART):
                part = data[first + place:min(first + place + _PART + LENGTH - 1, last)]
                yield part, np.array([0, len(part)]), row, place
            row += 1
        else:
            after = max(row + 1, int(np.searchsorted(bounds, first + GROUP_BYTES, "right")) - 1)
            yield data[first:bounds[after]], bounds[row:after + 1] - first, row, 0
            row = after


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def _merged(starts: np.ndarray, stops: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches, in order of text and start, with those that touch or overlap joined."""
    if not len(starts):
        return starts, stops, texts
    offset = texts.astype(np.int64) << 32  # keeps the texts apart
    reach = np.maximum.accumulate(stops + offset)
    first = np.r_[True, (starts[1:] + offset[1:] > reach[:-1]) | (texts[1:] != texts[:-1])]
    last = np.r_[first[1:], True]
    return starts[first], (reach - offset)[last], texts[first]


def _cut(anchor_bytes: int):
    """A task's work: cut texts (key, data, copies) into pieces.

    Pieces that are repeated inside their text give one piece with two copies; their stretches follow without an anchor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            keys, copies = batch.column("key"), batch.column("copies").to_numpy()
            for data, bounds, row, place in _parts(batch.column("data")):
                if len(data) < LENGTH:
                    continue
                first, second = Prefixes(data), Prefixes(data, _BASES[1])
                begins = np.arange(len(data) - anchor_bytes + 1)
                grams = mixed(first.hashes(begins, begins + anchor_bytes))
                anchors = (_smallest((grams & ~_PLACE) | begins.astype(np.uint64), LENGTH - anchor_bytes + 1) & _PLACE).astype(np.int64)
                sizes = np.diff(bounds)
                valid = (np.repeat(bounds[1:], sizes) - np.arange(len(data)))[:len(anchors)] >= LENGTH
                onward = valid[1:] & valid[:-1] & (anchors[1:] == anchors[:-1])
                starts = np.flatnonzero(valid & ~np.r_[False, onward])
                stops = np.flatnonzero(valid & ~np.r_[onward, False]) + LENGTH
                if not len(starts):
                    continue
                texts = np.searchsorted(bounds, starts, "right") - 1
                names = grams[anchors[starts]].view(np.int64)
                digests = mixed(second.hashes(starts, stops) + (stops - starts).astype(np.uint64)).view(np.int64)
                order = np.lexsort((digests, names, texts))
                same = np.all([x[order][1:] == x[order][:-1] for x in (texts, names, digests)], axis=0)
                again, more = np.r_[False, same], np.r_[same, False]
                known = np.sort(order[again | more])
                times = np.where(more, 2, 1)[~again] * copies[row + texts[order[~again]]]
                shown = order[~again]
                known_starts, known_stops, known_texts = _merged(starts[known], stops[known], texts[known])
                all_texts = np.r_[texts[shown], known_texts]
                shift = place - bounds[all_texts]
                blank = pa.nulls(len(known_texts), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array(row + all_texts)), pa.array(np.r_[starts[shown], known_starts] + shift, pa.int32()),
                    pa.array(np.r_[stops[shown], known_stops] + shift, pa.int32()),
                    pa.concat_arrays([pa.array(names[shown]), blank]), pa.concat_arrays([pa.array(digests[shown]), blank]),
                    pa.array(np.r_[np.minimum(times, 2), np.full(len(known_texts), 2)], pa.int32())],
                    ["key", "start", "stop", "anchor", "digest", "copies"])

    return cut


def suffix_order(starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, shared) of the windows at ``starts``: merge-sorted by their bytes, and how far each agrees with the next one."""
    prefixes, padded = Prefixes(data), np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    head = np.zeros(len(data), np.uint64)
    for i in range(8):
        head = (head << np.uint64(8)) | padded[i:i + len(data)]

    def agree(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Bytes from which on two windows differ, by binary search over their prefix hashes."""
        low, high = np.zeros(len(one), np.int64), np.full(len(one), LENGTH)
        for _ in range(LENGTH.bit_length()):
            middle = (low + high + 1) // 2
            same = prefixes.hashes(one, one + middle) == prefixes.hashes(other, other + middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        return low

    def compared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """-1, 0 or 1: whether a window comes before, with or after the other."""
        result = (head[one] > head[other]).astype(np.int64) - (head[one] < head[other])
        tied = np.flatnonzero(result == 0)
        one, other = one[tied], other[tied]
        place = agree(one, other)
        last = np.minimum(place, LENGTH - 1)
        result[tied] = np.where(place == LENGTH, 0, np.sign(data[one + last].astype(np.int64) - data[other + last]))
        return result

    order, run = starts[np.argsort(head[starts], kind="stable")], 1  # only equal heads are still out of order
    while run < len(order):
        seams = np.arange(run, len(order), 2 * run)
        open_pairs = np.flatnonzero(compared(order[seams - 1], order[seams]) > 0)
        places = (open_pairs[:, None] * 2 * run + np.arange(2 * run)).ravel()
        places = places[places < len(order)]
        pair = places // (2 * run) * (2 * run)
        right = places - pair >= run
        begin = np.minimum(np.where(right, pair, pair + run), len(order))
        low, high = begin.copy(), np.minimum(begin + run, len(order))
        searching = np.flatnonzero(low < high)
        while len(searching):
            middle = (low[searching] + high[searching]) // 2
            sign = compared(order[middle], order[places[searching]])
            after = (sign < 0) | ((sign == 0) & right[searching])
            low[searching] = np.where(after, middle + 1, low[searching])
            high[searching] = np.where(after, high[searching], middle)
            searching = searching[low[searching] < high[searching]]
        order[places - np.where(right, run, 0) + low - begin] = order[places]
        run *= 2
    return order, agree(order[:-1], order[1:])


def repeated_windows(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, stops, numbers) of the stretches of ``pieces`` whose windows occur more than once in them."""
    data, bounds = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    starts = np.flatnonzero(room >= LENGTH)
    order, shared = suffix_order(starts, data)
    equal = np.flatnonzero(shared == LENGTH)
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    for some in np.array_split(equal, 1 + len(equal) // 4096):
        if not np.array_equal(windows[order[some]], windows[order[some + 1]]):  # a hash collision: order the bytes themselves
            order = np.array(sorted(starts.tolist(), key=lambda i: windows[i].tobytes()))
            equal = np.flatnonzero([np.array_equal(windows[a], windows[b]) for a, b in zip(order[:-1], order[1:])])
            break
    found = np.unique(np.r_[order[equal], order[np.minimum(equal + 1, len(order) - 1)]])
    texts = np.searchsorted(bounds, found, "right") - 1
    begins, ends, texts = _merged(found, found + LENGTH, texts)
    return begins - bounds[texts], ends - bounds[texts], texts


def _sorted_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated stretches of pieces (key, anchor, copies, data) that come in order of their anchors."""
    keys, pieces, size, current = [], [], 0, None

    def found() -> pa.RecordBatch:
        starts, stops, numbers = repeated_windows(pieces)
        return pa.RecordBatch.from_arrays([pa.array([keys[i] for i in numbers], pa.binary()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())],
                                          ["key", "start", "stop"])

    for batch in small_parts(batches):
        for key, anchor, data in zip(*(batch.column(c).to_pylist() for c in ("key", "anchor", "data"))):
            if anchor != current and size > _SORTED:
                yield found()
                keys, pieces, size = [], [], 0
            current = anchor
            keys.append(key)
            pieces.append(data)
            size += len(data) - LENGTH + 1
    if pieces:
        yield found()


def _piece_key() -> Column:
    return F.unhex(F.format_string("%016x%016x", "anchor", "digest"))


def repeated_stretches(texts: DataFrame, anchors: tuple[int, ...] = ANCHORS) -> DataFrame:
    """key, start, stop: stretches of ``texts`` (key, data, copies) that are covered by windows which occur elsewhere too.

    Rows with equal keys have equal data.  ``copies`` above 1 says that the data occur again.
    """
    spark, span = texts.sparkSession, ["key", "start", "stop"]
    long_enough = texts.filter(F.octet_length("data") >= LENGTH)
    pieces = store_and_read(long_enough.mapInArrow(_cut(anchors[0]), _PIECES), f"{fresh_location(spark, 'repeated-passages')}/pieces")
    runs = pieces.filter("anchor is not null")
    met = settled(runs.groupBy("anchor").agg(F.sum("copies").alias("times"), (F.min("digest") != F.max("digest")).alias("differ"))
                  .filter("times > 1").drop("times"))
    live = settled(looked_up(only_keys(runs, met, "anchor"), met, ["anchor"]).filter("differ is not null"))
    settled_spans = pieces.filter("anchor is null").select(*span).union(live.filter("not differ").select(*span))
    mixed_pieces = live.filter("differ").withColumn("piece", _piece_key())
    kinds = settled(mixed_pieces.groupBy("piece", "anchor").agg(F.sum("copies").alias("copies"), F.min(F.struct(*span)).alias("sample")))
    whole = kinds.filter("copies > 1").select(F.col("piece").alias("key"), F.lit(0).alias("start"), (F.col("sample.stop") - F.col("sample.start")).alias("stop"))
    asked = kinds.select("piece", "anchor", "copies", "sample.*")
    data = only_keys(long_enough.select("key", "data"), asked, "key").dropDuplicates(["key"]).join(asked, "key")
    data = settled(data.select(F.col("piece").alias("key"), "anchor", F.least("copies", F.lit(2)).cast("int").alias("copies"),
                               F.expr("substring(data, start + 1, stop - start)").alias("data")))
    crowded = settled(kinds.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor", F.lit(True).alias("crowded")))
    inner = whole
    if len(anchors) > 1 and not crowded.isEmpty():
        data = settled(looked_up(data, crowded, ["anchor"]))
        inner = inner.union(repeated_stretches(data.filter("crowded").select("key", "data", "copies"), anchors[1:]).select(*span))
        data = data.filter("crowded is null")
    together = data.repartition("anchor").sortWithinPartitions("anchor")
    inner = inner.union(together.select("key", "anchor", "data").mapInArrow(_sorted_pieces, "key binary, start int, stop int"))
    found = settled(inner.groupBy(F.col("key").alias("piece")).agg(F.collect_set(F.struct(F.col("start").alias("a"), F.col("stop").alias("b"))).alias("inner")))
    placed = looked_up(mixed_pieces.select("piece", "key", "start"), found, ["piece"]).select("key", "start", F.explode("inner").alias("part"))
    return settled_spans.union(placed.select("key", (F.col("start") + F.col("part.a")).alias("start"), (F.col("start") + F.col("part.b")).alias("stop")))


def _kept(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """What stays of each text, and the stretches that go."""
    kind = pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])
    for data, found in texts:
        rows = []
        for text, spans in zip(data.to_pylist(), found.to_pylist()):
            spans = np.array(sorted((s["start"], s["stop"]) for s in spans))
            starts, stops, _ = _merged(spans[:, 0], spans[:, 1], np.zeros(len(spans), np.int64))
            edges = [0, *np.c_[starts, stops].ravel().tolist(), len(text)]
            rows.append({"kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])),
                         "spans": [{"start": a, "stop": b} for a, b in zip(edges[1:-1:2], edges[2:-1:2])]})
        yield pa.array(rows, kind)


def text_key(text_col: str = "text") -> Column:
    """16 bytes that are the same for equal texts."""
    return F.unhex(F.md5(whole_text(text_col)))


def cut_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """key, kept, spans for each different text that loses a passage: the bytes that stay, and the stretches removed."""
    texts = docs.select(text_key(text_col).alias("key"), F.encode(whole_text(text_col), "UTF-8").alias("data"), F.lit(1).alias("copies"))
    spans = settled(repeated_stretches(texts).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    changed = only_keys(texts.select("key", "data"), spans, "key").dropDuplicates(["key"]).join(spans, "key")
    cut = F.arrow_udf(_kept, "kept binary, spans array<struct<start int, stop int>>")("data", "spans")
    return changed.select("key", cut.alias("cut")).select("key", "cut.*")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_bytes, n_removed, n_spans, kept_sha256 for each row."""
    lengths = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    changes = settled(cut_texts(docs, text_col).select("key", lengths.alias("removed"), F.size("spans").alias("stretches"), F.sha2("kept", 256).alias("sha256")))
    rows = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key"), F.octet_length(whole_text(text_col)).cast("long").alias("n_bytes"),
                       F.sha2(F.encode(whole_text(text_col), "UTF-8"), 256).alias("whole"))
    none = F.lit(0).cast("long")
    return looked_up(rows, changes, ["key"]).select(
        F.col("id").alias(id_col), "n_bytes", F.coalesce("removed", none).alias("n_removed"),
        F.coalesce(F.col("stretches").cast("long"), none).alias("n_spans"), F.coalesce("sha256", "whole").alias("kept_sha256"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many bytes and stretches are removed, and a digest of what stays."""
    return without_repeats(read_documents(spark, data_dir))
