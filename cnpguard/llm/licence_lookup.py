"""Find licences by the digest of their canonical text.

Case, punctuation, line breaks, copyright lines and equivalent spellings vary between
copies of one licence. Both the known licences and the scanned texts are brought into one
canonical form, and whole texts are then compared by digest in a hash join. The same
lookup on single lines finds the one-line notices that grant a licence inside a document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpguard.llm.licence_texts import LICENCE_TEXTS, full_texts
from cnpguard.sources.tables import read_table

# Spellings that licence-matching guidelines treat as equal, applied in this order.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
    ("organisation", "organization"), ("whilst", "while"), ("copyright owner", "copyright holder"),
    ("merchantibility", "merchantability"), ("per cent", "percent"), ("https", "http"),
    ("this work is licensed", "licensed"), ("this software is licensed", "licensed"), ("this file is licensed", "licensed"),
)
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(copyright\b[^\n]*(\d{4}|\(c\)|©)|\(c\)\s*\d{4}|©|all rights reserved)[^\n]*$"


def canonical(text: F.Column) -> F.Column:
    """Lower-case words of a text joined by single spaces, without copyright lines."""
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " "))
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT_SPELLINGS, words)


def digest(text: F.Column) -> F.Column:
    """Digest of the canonical text; null for texts without a word."""
    plain = canonical(text)
    return F.when(plain != "", F.sha2(plain, 256))


def known_digests(spark: SparkSession, texts: dict[str, list[str]] = LICENCE_TEXTS) -> DataFrame:
    """One row (digest, licence) per distinct canonical text of the known licences."""
    rows = [(name, text) for name, variants in texts.items() for text in variants] + full_texts()
    known = spark.createDataFrame(rows, "licence string, text string")
    return known.select(digest(F.col("text")).alias("known_digest"), "licence").groupBy("known_digest").agg(
        F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: text digest, the licence that the whole text is, and licences its lines grant.

    ``known`` has the columns known_digest and licence. Null, empty and purely symbolic
    texts have no digest and match nothing. Repeated rows are each looked up and answered.
    Lines are looked up inside their row, so neither long documents nor lines that very
    many documents share move any text between tasks.
    """
    notices = known.agg(F.map_from_entries(F.collect_set(F.struct("known_digest", "licence"))).alias("notices"))
    rows = docs.select(F.col(f"`{id_column}`").alias(id_column), F.col(f"`{text}`").cast("string").alias("body"))
    # A notice names a licence or grants permission, so other lines need no digest.
    candidate = F.filter(F.split("body", "\n"), lambda line: F.lower(line).rlike("licen[sc]e|permission|copying"))
    found = F.transform(candidate, lambda line: F.element_at(F.col("notices"), digest(line)))
    looked_up = rows.withColumn("text_digest", digest(F.col("body"))).join(F.broadcast(notices)).withColumn(
        "line_licences", F.array_sort(F.array_distinct(F.filter(F.coalesce(found, F.array()), lambda x: x.isNotNull()))))
    return looked_up.join(known, F.col("text_digest") == F.col("known_digest"), "left").select(
        id_column, "text_digest", F.col("licence").alias("text_licence"), "line_licences")


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences of every document."""
    return find_licences(read_table(spark, source_dir, "documents"), known_digests(spark))
