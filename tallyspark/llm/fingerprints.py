"""I-Match fingerprints: documents with the same informative terms share them.

A term is informative when its share of documents, and so its inverse document
frequency, lies within a band: neither everywhere nor rare. The informative
terms are the lexicon. Several random orders thin the lexicon by halves; in
each, the thinnest subset in which a document still has terms is the one whose
sorted terms are hashed. Two documents agree on such a hash about as often as
they share a term, so the share of equal hashes tells how alike they are.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_corpus

#: Informative terms are in at least and at most these shares of all documents.
BAND = (0.002, 0.2)
HASHES = 16
_SLOTS = 8192
_DIGITS = 8


def distinct_terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased runs of letters and digits of a text."""
    terms = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(terms, lambda t: t != ""), lambda t: F.xxhash64(t))


def learn_lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> str:
    """The hashes of the informative terms as JSON, dealt to slots for a quick look-up.

    Every document counts. There are at most (mean distinct terms of a
    document) / (lower end of the band) such terms, however many documents
    there are, so they may go to every task.
    """
    counts = docs.select(F.explode(distinct_terms(F.col(text))).alias("term")).groupBy("term").count()
    rows = docs.count()
    kept = counts.where(F.col("count").between(max(2, band[0] * rows), max(2, band[1] * rows)))
    slots: list[list[int]] = [[] for _ in range(_SLOTS)]
    for row in kept.select("term").collect():
        slots[row[0] % _SLOTS].append(row[0])
    return json.dumps(slots)


def fingerprint(text: Column, lexicon: str, hashes: int = HASHES) -> Column:
    """The fingerprint of a text: ``hashes`` groups of eight hexadecimal digits.

    Texts without informative terms are told by all of their terms, and those
    without terms by the text itself; null reads as empty.
    """
    text = F.coalesce(text, F.lit(""))
    slots = F.from_json(F.lit(lexicon), "array<array<bigint>>")
    known = lambda t: F.array_contains(F.get(slots, F.pmod(t, F.lit(_SLOTS)).cast("int")), t)

    def of(terms: Column) -> Column:
        informative = F.filter(terms, known)
        told_by = F.when(F.size(informative) > 0, informative).when(F.size(terms) > 0, terms).otherwise(F.array(F.xxhash64(text)))
        return _let(told_by, lambda t: F.concat(*(_thinned_hash(t, k) for k in range(hashes))))

    return _let(distinct_terms(text), of)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for a row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _power_above(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(number)))


def _thinned_hash(terms: Column, order: int) -> Column:
    """The hash of a document's terms in the thinnest of the ``order``-th lexicon subsets that has any."""
    # A term is in the subset of a half, a quarter, ... of all terms if its drawn number is below a half, a quarter, ...
    # of 2 ** 62. The thinnest subset that holds the lowest number ends at the next power of two.
    drawn = F.transform(terms, lambda t: F.shiftrightunsigned(F.xxhash64(t, F.lit(order)), 2))
    thinnest = lambda numbers: _let(_power_above(F.array_min(numbers)), lambda end: F.filter(numbers, lambda x: x < end))
    return F.right(F.lpad(F.hex(F.xxhash64(F.sort_array(_let(drawn, thinnest)))), 16, "0"), F.lit(_DIGITS))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes of two fingerprints, from 0 to 1."""
    groups = F.sequence(F.lit(1), F.length(a), F.lit(_DIGITS))
    same = F.size(F.filter(groups, lambda i: F.substring(a, i, F.lit(_DIGITS)) == F.substring(b, i, F.lit(_DIGITS))))
    return same / F.size(groups)


def with_next(docs: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """Add ``next_<column>``: its value in the next document in descending order of ``doc_id``, after the last the first.

    Documents are dealt to ranges of ids. The document that opens a range also
    goes to the range before it, where it follows the last one, so each text
    is shuffled once. Repeated ids follow each other in the order of their
    texts; null ids come last.
    """
    docs = docs.withColumns({"_id": F.coalesce("doc_id", F.lit(-(2**63))), "_tie": F.xxhash64("text")})
    ends = docs.agg(F.percentile_approx("_id", [i / buckets for i in range(1, buckets + 1)], 100 * buckets),
                    F.max(F.struct("_id", "_tie"))).first()
    if ends[1] is None:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns}).drop("_id", "_tie")
    tops = sorted({*ends[0], ends[1][0]}, reverse=True)
    top_array = F.from_json(F.lit(json.dumps(tops)), "array<bigint>")
    # A range's number: how many ranges begin at this id or above it.
    bucket = F.size(F.filter(top_array, lambda top: top >= F.col("_id")))
    opens = F.array_contains(top_array, F.col("_id"))
    before = F.when(F.col("_id") == tops[0], len(tops)).otherwise(F.col("_bucket") - 1)
    guest = F.struct(before.alias("bucket"), (F.col("_id") == tops[0]).cast("int").alias("late"), F.lit(True).alias("guest"))
    home = F.struct(F.col("_bucket").alias("bucket"), F.lit(0).alias("late"), F.lit(False).alias("guest"))
    dealt = (docs.withColumn("_bucket", bucket)
             .withColumn("_at", F.explode(F.when(opens, F.array(home, guest)).otherwise(F.array(home)))))
    order = Window.partitionBy("_at.bucket").orderBy(F.col("_at.late"), F.desc("_id"), F.col("_tie"))
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("not _at.guest")
            .drop("_id", "_tie", "_bucket", "_at"))


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How fingerprints follow an edit: each text against itself with its last third replaced, and against the next text."""
    docs = read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(docs)
    docs = docs.withColumn("fingerprint", fingerprint(F.col("text"), lexicon))
    pairs = with_next(docs, ["text", "fingerprint"], 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    cut = F.floor(F.length(text) / 3).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - cut), F.substring(following, F.lit(1), cut))
    marked = pairs.select("doc_id", F.length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                          "fingerprint", fingerprint(edited, lexicon).alias("edited_fingerprint"), "next_fingerprint")
    return marked.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                         likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
