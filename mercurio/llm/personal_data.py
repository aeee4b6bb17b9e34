"""Find personal data in texts: strict patterns, and boosted trees for what the patterns miss.

Four strict patterns report every match that passes its check: mail addresses, IPv4 addresses, card
numbers (by their check digit) and international phone numbers.  Real texts also hold numbers and
addresses that are written in other ways.  Three wide generators propose them, overlapping the
strict spans; gradient-boosted trees then judge each proposal by its format and by the words before it.
The trees learn from all proposals but every fourth, which set the thresholds.  Proposals that look alike to the
trees are counted and learned from once, with their number as weight.  A proposal is an example of personal data if it holds a
strict match or there is other evidence: the check digits of an international bank account number, or a
national phone or identity number after a word that names it.  Any other is not.  Such evidence is one of the
features.  A threshold for each generator is set on proposals that the trees have not seen, so that at least
``PRECISION`` of those above it are personal data.  Proposals that are above it and hold no strict match are
reported as ``likely_address``, ``likely_number`` and ``likely_account``.

One scan searches the texts and stores the few spans found; the trees are fitted to and then applied to
these.  The fitted trees become one column expression, so nothing is shuffled or leaves the JVM.

Edge cases: a NULL text counts as empty and has no spans; repeated rows and NULL ids are searched row by
row; a generator whose proposals set no threshold reports those with evidence.  Work grows in line with a text's length.
Columns other than the two named ones play no part.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurio.llm.corpus import read_documents, settled, whole_text

#: Possessive repeats and the look-behinds keep long runs of one kind of character linear.  Texts without
#: the character in ``NEEDED`` are not searched.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "likely_address": r"(?<![^\s@])[^\s@]++@[^\s@]++",
    "likely_number": r"[+(]?[0-9](?:[\x20().\-/]{0,2}[0-9]){6,}+",
    # Groups of four; past the bank's code each holds a digit, so that words in capitals after the number stay out.
    "likely_account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}(?:\x20?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}"
                      r"(?:\x20?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
NEEDED = {"email": "@", "phone": "+", "likely_address": "@"}
#: Share of true personal data that the proposals above a threshold must have.
PRECISION = 0.98
_CONTEXT = 24
#: Lists of matches are built and searched in blocks of this many.
_BLOCK = 256
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS = "array<struct<start:int,end:int,hit:string,before:string>>"


def _blocks(items: Column) -> Column:
    """An array cut into arrays of at most _BLOCK items; an empty one gives one empty block."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(_BLOCK))
    return F.transform(starts, lambda i: F.slice(items, i + 1, F.lit(_BLOCK)))


def matches(text: Column, pattern: str, needed: str = "") -> Column:
    """All matches from left to right: start and end in characters, the match, and the text just before it.

    A text without the characters ``needed`` has none.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))

    def add(seen: Column, part: Column) -> Column:
        start = seen["end"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("hit"), F.right(part["gap"], F.lit(_CONTEXT)).alias("before"))
        return F.struct(end.alias("end"), F.when(part["hit"].isNull(), seen["spans"]).otherwise(F.array_append(seen["spans"], span)).alias("spans"))

    none = F.array().cast(_SPANS)

    def add_block(done: Column, block: Column) -> Column:
        # Appending copies a list, so each block has its own.
        since = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0))
        return F.array_append(done, F.aggregate(block, F.struct(since.alias("end"), none.alias("spans")), add))

    folded = F.aggregate(_blocks(parts), F.array().cast(f"array<struct<end:int,spans:{_SPANS}>>"), add_block,
                         lambda done: F.flatten(F.transform(done, lambda block: block["spans"])))
    return F.when(text.contains(needed) & (F.size(hits) > 0), folded).otherwise(none)


def _passes(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def features(kind: str, span: Column) -> Column:
    """What the trees see of a proposal: its format, its context, and whether there is other evidence."""
    hit, before = span["hit"], span["before"]

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(hit, f"[^{characters}]", ""))

    values = [F.length(hit), count("0-9"), count("A-Za-z"), count("."), count(r"\x20"), count("-"), count("()"), count("/"), count("@"),
              hit.startswith("+"), F.length(F.regexp_extract(hit, "^[0-9]*", 0)), F.length(F.regexp_extract(hit, "[0-9]*$", 0)),
              F.length(F.regexp_extract(hit, r"@.*?([A-Za-z]*)\W*$", 1)), before.rlike(r"[A-Za-z0-9]$"),
              before.rlike(r"(?i)\b(?:tel|phone|call|mobile|fax|cell)"), before.rlike(r"(?i)\b(?:mail|contact|write|reach|address)"),
              before.rlike(r"(?i)\b(?:card|visa|account|iban|pay)"), before.rlike(r"(?i)\b(?:id|no|nr|order|isbn|version|token)\W*$"), _evident(kind, span)]
    return F.array(*(value.cast("double") for value in values))


def _reach(spans: Column) -> Column:
    """A block of spans with the first start and the last end in it."""
    return F.struct(F.array_min(F.transform(spans, lambda s: s["start"])).alias("start"),
                    F.array_max(F.transform(spans, lambda s: s["end"])).alias("end"), spans.alias("spans"))


def _holds_strict(span: Column) -> Column:
    def meets(other: Column) -> Column:
        return F.coalesce((other["start"] < span["end"]) & (other["end"] > span["start"]), F.lit(False))

    return F.exists("strict", lambda block: meets(block) & F.exists(block["spans"], meets))


def _evident(kind: str, span: Column) -> Column:
    """Whether check digits, or a national format after a word that names it, show a proposal to be personal data."""
    hit, before = span["hit"], span["before"]
    if kind == "likely_account":
        packed = F.regexp_replace(hit, " ", "")
        turned = F.concat(F.substring(packed, 5, 34), F.substring(packed, 1, 4))

        def add(rest: Column, character: Column) -> Column:
            code = F.ascii(character)
            return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

        return F.aggregate(F.regexp_extract_all(turned, F.lit("[A-Z0-9]"), F.lit(0)), F.lit(0), add) == 1
    if kind == "likely_number":
        size = F.length(F.regexp_replace(hit, "[^0-9]", ""))
        phone = hit.rlike(r"^\(?0[0-9]|^\(?[2-9][0-9]{2}\)?[\x20.\-/]{0,2}[0-9]{3}[\x20.-]?[0-9]{4}$") & before.rlike(
            r"(?i)\b(?:tel|phone|call|mobile|fax|cell)[^0-9]*$")
        identity = before.rlike(r"(?i)\b(?:ssn|social security|passport|tax id|national id|identity)[^0-9]*$")
        return size.between(7, 14) & (phone | identity)
    return F.lit(False)


def _searched(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, a column of spans for each pattern and generator, and ``strict`` with all strict spans in blocks."""
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))

    def checked(kind: str) -> Column:
        return F.filter(matches(F.col("text"), PATTERNS[kind], NEEDED.get(kind, "")), lambda s: _passes(kind, s["hit"])).alias(kind)

    strict = [checked(kind) for kind in PATTERNS]
    wide = [matches(F.col("text"), pattern, NEEDED.get(kind, "")).alias(kind) for kind, pattern in GENERATORS.items()]
    return texts.select("id", *strict, *wide).withColumn("strict", F.transform(_blocks(F.concat(*PATTERNS)), _reach))


def _tree(node, values: Column) -> Column:
    """A fitted tree as nested conditions on the features."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    return F.when(values[split.featureIndex()] <= split.threshold(), _tree(node.leftChild(), values)).otherwise(_tree(node.rightChild(), values))


def boosted_score(model: GBTClassificationModel, values: Column) -> Column:
    """The chance that a proposal with these features is personal data."""
    margin = sum((weight * _tree(tree._java_obj.rootNode(), values) for weight, tree in zip(model.treeWeights, model.trees)), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def _examples(searched: DataFrame) -> DataFrame:
    """kind, values, label, apart, times: all proposals, counted by what the trees see; ``apart`` ones set the thresholds."""
    def examples(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            F.lit(kind).alias("kind"), features(kind, s).alias("values"), (_holds_strict(s) | _evident(kind, s)).cast("double").alias("label"),
            (F.pmod(F.xxhash64("id", s["start"], s["hit"]), F.lit(4)) == 0).alias("apart")))

    proposals = searched.select(F.explode(F.concat(*map(examples, GENERATORS))).alias("p")).select("p.*")
    return proposals.groupBy("kind", "values", "label", "apart").agg(F.count(F.lit(1)).alias("times"))


def _teach(searched: DataFrame) -> tuple[GBTClassificationModel | None, dict[str, float]]:
    """The trees, and for each generator the score from which proposals count."""
    examples = settled(_examples(searched))
    taught, kept = examples.filter("not apart"), examples.filter("apart")
    if taught.select("label").distinct().count() < 2:
        return None, {}
    trees = GBTClassifier(featuresCol="vector", weightCol="times", maxIter=10, maxDepth=3, seed=3)
    model = trees.fit(taught.withColumn("vector", array_to_vector("values")))
    scored = kept.select("kind", "label", "times", F.floor(boosted_score(model, F.col("values")) * 100).alias("score"))
    thresholds: dict[str, float] = {}
    seen = dict.fromkeys(GENERATORS, (0, 0))
    for row in scored.groupBy("kind", "score").agg(F.sum("times").alias("rows"), F.sum(F.col("label") * F.col("times")).alias("true")).orderBy(F.desc("score")).collect():
        rows, true = seen[row.kind] = seen[row.kind][0] + row.rows, seen[row.kind][1] + row.true
        if true >= PRECISION * rows:
            thresholds[row.kind] = row.score / 100
    return model, thresholds


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``personal``: spans (kind, start, end) by kind, strict ones first, then by start."""
    searched = settled(_searched(docs, id_col, text_col))
    model, thresholds = _teach(searched)

    def likely(kind: str, span: Column) -> Column:
        return boosted_score(model, features(kind, span)) >= thresholds[kind] if kind in thresholds else _evident(kind, span)

    def listed(kind: str) -> Column:
        spans = F.col(kind)
        if kind in GENERATORS:
            spans = F.filter(spans, lambda s: ~_holds_strict(s) & likely(kind, s))
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return searched.select(F.col("id").alias(id_col), F.concat(*map(listed, [*PATTERNS, *GENERATORS])).alias("personal"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: matches of each strict pattern, a digest of their places, and every span."""
    found = find_personal_data(read_documents(spark, data_dir))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("personal", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *map(counted, PATTERNS), F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans"))
