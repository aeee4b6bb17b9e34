"""Group documents whose word shingles overlap almost completely, without comparing all pairs.

Two documents are linked when the Jaccard similarity of their sets of word shingles reaches a limit; the
groups are the connected components of these links.  Callers choose the words in a shingle and the limit;
``SHINGLE_WORDS`` and ``SIMILARITY`` are the defaults.  The join finds the groups exactly:

1. *Profile.*  One scan computes each document's shingle set, its size and a signature.  Documents with
   equal sets are one *node* from here on.  The scan also counts how common shingles are, in a table of
   fixed size.
2. *Adaptive prefixes.*  Shingles are ordered from rare to common.  If two sets reach the similarity, the
   first few shingles of both, the prefixes, must share at least one; prefixes that are longer by k must
   share k + 1.  Each node picks the length that promises the least work: its prefix shingles' counts say
   how many candidates a length brings, and requiring more shared shingles removes most of them.
   Between two given nodes both sizes are known, and only the part of each prefix that these sizes call for counts.
   Shingles that only one node has in its prefix lead nowhere and are dropped.
3. *Hubs.*  Near copies of one text share most of their prefixes, and comparing all of them with each other
   would grow with the square of their number.  Each node is first compared with one hub, the node whose
   prefix is the most common among those it meets.  That joins nearly every such family.
4. *The rest.*  Two nodes that are already in one component need no comparison.  All other pairs that share
   enough prefix shingles are compared, so no component is ever missed.  Before texts are moved, 256 parity
   bits per node rule pairs out: shingles are dealt into 256 classes, and a class whose size is odd in one
   set and even in the other holds at least one shingle that they do not share.

Compared texts are brought together by hub and read as a stream; large families are split over tasks.

Edge cases: a NULL or empty text, or one of only white space, has no shingles and is linked with nothing;
a text with fewer words than a shingle is one shingle.  Repeated rows and repeated ids each return their row.  A
component is named by its smallest id that is not NULL.  An empty table gives no rows.  Other columns play
no part.  Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercurio.llm.corpus import keep_marked, only_keys, read_documents, row_key, settled, small_parts, whole_text
from mercurio.llm.word_hashes import mixed, shingle_sets

#: Words in a shingle, unless the caller sets another number.
SHINGLE_WORDS = 4
#: Unless the caller sets another limit: linked when 100 times the shared shingles are at least this many times all shingles of both.
SIMILARITY = 85
#: The table of shingle counts has 2 to this power entries.
COUNT_BITS = 20
#: Prefixes are longer than the shortest safe one by less than this.
LONGEST = 6
#: Comparing two texts costs about as much as reading this many prefix entries.
_COMPARISON = 20
#: Rows of one shingle that one task takes.
_TASK_ROWS = 5000
#: Members of one hub whose texts one task compares with it.
_FAMILY_ROWS = 500
#: Rows of one node or label are dealt into this many lanes when they look something up.
LANES = 16
_COUNT_SHIFT = np.uint64(64 - COUNT_BITS)
_PARITY = ("parity0", "parity1", "parity2", "parity3")


def similar(one: np.ndarray, other: np.ndarray, similarity: int) -> bool:
    """Whether two sets of sorted distinct values reach the similarity."""
    if 100 * min(len(one), len(other)) < similarity * max(len(one), len(other)):
        return False
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= similarity * (len(one) + len(other) - shared)


def prefix(values: np.ndarray, counts: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray, int, float]:
    """(shingles, places, extra, crowd) of one set: its prefix, from rare to common.

    ``extra`` is the number of prefix shingles that a similar set with the same or a greater ``extra`` shares
    at least; ``places`` count from 0, ``crowd`` is the mean count of the shingles.
    """
    common = counts[(values >> _COUNT_SHIFT).astype(np.int64)]
    order = np.argsort(common, kind="stable")  # the values are sorted, so equal counts keep one order for all sets
    shortest = len(values) - -(-similarity * len(values) // 100) + 1
    longest = min(shortest + LONGEST - 1, len(values))
    met = np.cumsum(common[order[:longest]] - 1.0)
    sizes = np.arange(shortest, longest + 1)
    cost = met[sizes - 1] * (1 + _COMPARISON / (sizes - shortest + 1))
    extra = int(np.argmin(cost)) + 1
    length = shortest + extra - 1
    return values[order[:length]], np.arange(length), extra, float(met[length - 1] / length)


def signature(values: np.ndarray) -> int:
    """One number for a set: equal sets have equal ones."""
    return int(mixed(np.add.reduce(values, keepdims=True) + np.uint64(len(values))).astype(np.int64)[0])


def parity(values: np.ndarray) -> list[int]:
    """256 bits in four numbers: whether the set has an odd number of values in each of 256 classes."""
    odd = np.bincount((values & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _profile(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """A row for each text (node, size, parity bits), then rows with this partition's shingle counts."""
    counts, names = np.zeros(1 << COUNT_BITS, np.int64), None
    for batch in small_parts(batches):
        names, id_type = ["id", "row_key", "text_key", "node", "size", *_PARITY, "block", "counts"], batch.column("id").type
        rows = []
        for found in shingle_sets(batch.column("text"), words):
            np.add.at(counts, (found >> _COUNT_SHIFT).astype(np.int64), 1)
            rows.append((signature(found), len(found), *parity(found)) if len(found) else (None, 0, *[None] * 4))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row_key"), batch.column("text_key"), *(pa.array(c, pa.int64()) for c in zip(*rows)),
             pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.binary())], names)
    blocks = [(i, pa.compress(part.tobytes(), "zstd", asbytes=True)) for i, part in enumerate(np.split(counts, 64)) if part.any()]
    if blocks:
        empty = [pa.nulls(len(blocks), t) for t in (id_type, pa.binary(), *[pa.int64()] * 7)]
        yield pa.RecordBatch.from_arrays(
            [*empty, pa.array([i for i, _ in blocks], pa.int32()), pa.array([c for _, c in blocks], pa.binary())], names)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of counts for each block that a task has met."""
    sums: dict[int, np.ndarray] = {}
    size = (1 << COUNT_BITS) // 64
    for batch in batches:
        for block, packed in zip(batch.column("block").to_pylist(), batch.column("counts")):
            part = np.frombuffer(pa.decompress(packed.as_buffer(), 8 * size, "zstd"), np.int64)
            sums[block] = sums.get(block, 0) + part
    if sums:
        yield pa.RecordBatch.from_pydict({"block": pa.array(sums, pa.int32()), "counts": [s.tobytes() for s in sums.values()]})


def _shingle_counts(profile: DataFrame) -> np.ndarray:
    """How often each entry of the count table was met in the whole corpus: a table of fixed size."""
    counts = np.zeros((64, (1 << COUNT_BITS) // 64), np.int64)
    parts = profile.filter("block is not null").select("block", "counts").repartition("block")
    for row in parts.mapInArrow(_added, "block int, counts binary").collect():
        counts[row.block] = np.frombuffer(row.counts, np.int64)
    return counts.ravel()


def _prefix_index(docs: DataFrame, counts: np.ndarray, words: int, similarity: int) -> DataFrame:
    """shingle, node, size, place, extra, crowd: the prefix entries whose shingle another node has too."""
    shared_counts = docs.sparkSession.sparkContext.broadcast(counts)
    usual = 2 * float(counts.mean())

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = shared_counts.value, set()
        for batch in small_parts(batches):
            parts = []
            for found in shingle_sets(batch.column("text"), words):
                node = signature(found) if len(found) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                values, places, extra, crowd = prefix(found, counts, similarity)
                pieces = 1 + np.maximum(counts[(values >> _COUNT_SHIFT).astype(np.int64)] - usual, 0) // _TASK_ROWS
                parts.append((values.view(np.int64), np.full(len(values), node), np.full(len(values), len(found)), places,
                              np.full(len(values), extra), np.full(len(values), crowd), pieces))
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _ENTRY_TYPES)], _ENTRY_NAMES)

    found = docs.select(whole_text().alias("text")).mapInArrow(
        entries, "shingle long, node long, size int, place int, extra short, crowd float, pieces int")
    piece = Window.partitionBy("shingle", F.pmod("node", "pieces"))
    met = (F.min("node").over(piece) != F.max("node").over(piece)) | (F.col("pieces") > 1)
    return found.withColumn("met", met).filter("met").drop("met", "pieces")


_ENTRY_NAMES = ["shingle", "node", "size", "place", "extra", "crowd", "pieces"]
_ENTRY_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int16(), pa.float32(), pa.int32()]


def _may_be_similar(similarity: int) -> Column:
    """Whether sizes and parity bits let the sets of ``a`` and ``b`` reach the similarity."""
    smaller, larger = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    # Similar sets of together n shingles differ in n * (100 - s) / (100 + s) at most.
    apart = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in _PARITY), F.lit(0))
    return (100 * smaller >= similarity * larger) & ((100 + similarity) * apart <= (100 - similarity) * (smaller + larger))


def _early_enough(needed: Column, similarity: int) -> Column:
    """Whether the places of a shingle in ``a`` and ``b`` count towards the ``needed`` ones that similar sets share.

    Similar sets share ``overlap`` shingles at least.  All but ``overlap - needed`` shingles of each, rare ones
    first, then hold ``needed`` shared ones.
    """
    both = F.col("a.size").cast("long") + F.col("b.size")
    overlap = F.ceil(similarity * both / (100 + similarity))
    return (F.col("a.place") < F.col("a.size") - overlap + needed) & (F.col("b.place") < F.col("b.size") - overlap + needed)


def _possible(pairs: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """The rows of ``pairs`` (hub, node) that may be similar, before any text is moved."""
    traits = F.struct("size", *_PARITY)
    hubs = nodes.join(pairs.select(F.col("hub").alias("node")).distinct(), "node", "left_semi")
    dealt = _looked_up(pairs, hubs.select(F.col("node").alias("hub"), traits.alias("a")), "hub", "node")
    joined = dealt.join(nodes.select("node", traits.alias("b")), "node")
    return joined.filter(_may_be_similar(similarity)).select("hub", "node")


def _hub_pairs(index: DataFrame) -> DataFrame:
    """hub, node: for each node the hub that it meets at most of its prefix shingles."""
    hubs = index.groupBy("shingle").agg(F.max_by("node", F.col("crowd") + F.pmod("node", F.lit(1000)) / 1e6).alias("hub"))
    return (index.join(hubs, "shingle").filter("node != hub").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("times"))
            .groupBy("node").agg(F.max_by("hub", F.col("times") + F.pmod("hub", F.lit(1000)) / 1e4).alias("hub")).select("hub", "node"))


def _open_pairs(index: DataFrame, labels: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """hub, node: all pairs in different components that share enough prefix shingles and may be similar."""
    named = index.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    by_label = named.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("rows"))
    # The largest component at each shingle; nodes of the others are paired with every node there.
    largest = by_label.groupBy("shingle").agg(F.max_by("label", "rows").alias("main"), F.count(F.lit(1)).alias("labels"))
    open_ = settled(named.join(largest.filter("labels > 1").drop("labels"), "shingle").join(nodes.drop("text_key", "size"), "node"))
    one, other = open_.filter("label != main").alias("a"), open_.alias("b")
    needed = F.least("a.extra", "b.extra")
    pairs = one.join(other, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") != F.col("b.label"))
                     & _early_enough(needed, similarity) & _may_be_similar(similarity)
                     & ((F.col("b.label") == F.col("b.main")) | (F.col("a.node") < F.col("b.node"))))
    return (pairs.groupBy(F.least("a.node", "b.node").alias("hub"), F.greatest("a.node", "b.node").alias("node"), needed.alias("needed"))
            .agg(F.count(F.lit(1)).alias("shared")).filter("shared >= needed").select("hub", "node"))


def _linked(batches: Iterator[pa.RecordBatch], words: int, similarity: int) -> Iterator[pa.RecordBatch]:
    """The pairs that reach the similarity; each hub's text comes before those of its nodes."""
    hub, hub_set = None, None
    for batch in small_parts(batches):
        links = []
        for group, node, found in zip(batch.column("hub").to_pylist(), batch.column("node").to_pylist(), shingle_sets(batch.column("text"), words)):
            if node == group:
                hub, hub_set = group, found
            elif group == hub and similar(hub_set, found, similarity):
                links.append((group, node))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["hub", "node"])


def _compared(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, similarity: int) -> DataFrame:
    """The rows of ``pairs`` (hub, node) whose texts are similar."""
    sizes = pairs.groupBy("hub").agg((F.count(F.lit(1)) / _FAMILY_ROWS).cast("long").alias("last_piece"))
    members = _looked_up(pairs, sizes, "hub", "node").select("hub", "node", F.pmod("node", F.col("last_piece") + 1).alias("piece"))
    hubs = sizes.select("hub", F.col("hub").alias("node"), F.explode(F.sequence(F.lit(0).cast("long"), "last_piece")).alias("piece"))
    routes = settled(members.unionByName(hubs).join(nodes.select("node", "text_key"), "node"))
    texts = only_keys(docs.select(F.xxhash64(whole_text()).alias("text_key"), whole_text().alias("text")), routes, "text_key")
    routed = texts.dropDuplicates(["text_key"]).join(routes, "text_key").select("hub", "piece", "node", "text")
    together = routed.repartition("hub", "piece").sortWithinPartitions("hub", "piece", F.col("node") != F.col("hub"))
    return together.select("hub", "node", "text").mapInArrow(lambda batches: _linked(batches, words, similarity), "hub long, node long")


def _looked_up(df: DataFrame, table: DataFrame, key: str, spread: str) -> DataFrame:
    """``df`` with the columns of ``table``, which has one row for each ``key``; NULLs where it has none.

    Rows of a very common key are looked up in several tasks, dealt by ``spread``.
    """
    lanes = table.withColumn("lane", F.explode(F.expr(f"sequence(0L, {LANES - 1}L)")))
    dealt = df.withColumn("lane", F.pmod(F.xxhash64(spread), F.lit(LANES)))
    return dealt.join(lanes, [key, "lane"], "left").drop("lane")


def components(links: DataFrame) -> DataFrame:
    """node, label: the nodes of ``links`` (hub, node), with one common label for each component.

    Every label adopts the smallest one it is linked with; links inside a label vanish, until none is left.
    """
    edges = settled(links.select("hub", "node").filter("hub != node").distinct())
    labels = settled(edges.select(F.explode(F.array("hub", "node")).alias("node")).distinct().withColumn("label", F.col("node")))
    while not edges.isEmpty():
        both = edges.select(F.explode(F.array(F.struct("hub", "node"), F.struct(F.col("node").alias("hub"), F.col("hub").alias("node")))).alias("e"))
        adopted = settled(both.groupBy(F.col("e.hub").alias("label")).agg(F.min("e.node").alias("near"))
                          .select("label", F.least("label", "near").alias("next")))
        onward = adopted.select(F.col("label").alias("next"), F.col("next").alias("last"))
        twice = settled(_looked_up(adopted, onward, "next", "label").select("label", "last"))
        labels = settled(_looked_up(labels, twice, "label", "node").select("node", F.coalesce("last", "label").alias("label")))
        renamed = edges
        for end, other in (("hub", "node"), ("node", "hub")):
            renamed = _looked_up(renamed, twice.select(F.col("label").alias(end), F.col("last").alias(f"{end}_label")), end, other)
        edges = settled(renamed.select(F.col("hub_label").alias("hub"), F.col("node_label").alias("node")).filter("hub != node").distinct())
    return labels


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words: int = SHINGLE_WORDS,
                similarity: int = SIMILARITY) -> DataFrame:
    """``id_col``, n_shingles, component_id, row_key and kept for each row; one text of each component is kept.

    ``words`` is the length of a shingle, ``similarity`` the limit in percent from which two texts are linked.
    """
    texts = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"), whole_text(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    profile = settled(texts.select("id", "row_key", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        lambda batches: _profile(batches, words), f"id {id_type}, row_key binary, text_key long, node long, size long, "
        "parity0 long, parity1 long, parity2 long, parity3 long, block int, counts binary"))
    rows = profile.filter("block is null")
    nodes = rows.filter("node is not null").groupBy("node").agg(*(F.min(c).alias(c) for c in ("text_key", "size", *_PARITY)))
    index = settled(_prefix_index(texts, _shingle_counts(profile), words, similarity))
    links = settled(_compared(settled(_possible(settled(_hub_pairs(index)), nodes, similarity)), texts, nodes, words, similarity))
    rest = settled(_compared(settled(_open_pairs(index, components(links), nodes, similarity)), texts, nodes, words, similarity))
    labelled = _looked_up(rows, components(links.union(rest)), "node", "row_key").withColumn("label", F.coalesce("label", "node"))
    first = (labelled.filter("label is not null").groupBy("label")
             .agg(F.min("id").alias("component_id"), F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("first"),
                  F.count(F.lit(1)).alias("members")).filter("members > 1"))
    named = _looked_up(labelled, first, "label", "row_key")
    alone = F.col("members").isNull()
    stays = alone | (F.col("row_key") == F.col("first.row_key"))
    return named.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                        F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"), "row_key", stays.alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words: int = SHINGLE_WORDS,
                     similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that stay: one of each component, the one with the smallest id, with all its columns."""
    return keep_marked(docs, near_groups(docs, id_col, text_col, words=words, similarity=similarity), id_col, text_col)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number of its shingles and the smallest id that links reach from it."""
    return near_groups(read_documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")
