"""Quality rules from how a public tokenizer vocabulary splits a text.

Natural text of a language that a vocabulary covers needs few tokens per word, hardly
any single-byte tokens, and spreads over many different tokens. Markup, random strings,
broken encodings and one repeated phrase leave that range. The rule measures
characters per token, the share of byte-fallback tokens and the entropy of the token
distribution of every whole text, and rejects texts outside the band of their language,
which follows from the trusted texts in it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpguard.llm.text_batches import measure_texts, split_words
from cnpguard.sources.tables import read_table, write_and_reload

VOCABULARY = "piece_bpe_32k.model"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = T.StructType([
    T.StructField(n, T.LongType()) for n in
    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_byte_tokens")
] + [T.StructField("token_entropy", T.DoubleType())])


@dataclass(frozen=True)
class Band:
    """Accepted range of one language: characters per token, share of byte tokens, entropy in bits."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


# Trusted texts of a language outside these quantiles are as unusual as what the rule rejects. With fewer
# trusted texts than MIN_TRUSTED the quantiles say little, and the language keeps its fixed band.
QUANTILE = 0.005
MIN_TRUSTED = 100

# Fixed bands by language code; other languages, and rows without one, take the widest band.
BANDS = {
    "en": Band(1.5, 8.0, 0.05, 4.0),
    "de": Band(1.4, 8.0, 0.05, 4.0),
    "fr": Band(1.4, 8.0, 0.05, 4.0),
    "es": Band(1.4, 8.0, 0.05, 4.0),
}
ANY_LANGUAGE = Band(0.3, 12.0, 0.6, 3.0)


@lru_cache(maxsize=4)
def _vocabulary(path: str):
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    return pieces, np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])


def repeated_window_words(rows: np.ndarray, codes: np.ndarray, width: int = 3) -> np.ndarray:
    """Marks the words that lie in a window of ``width`` words which occurs again in the same row."""
    marked = np.zeros(len(codes), dtype=bool)
    n = len(codes) - width + 1
    if n < 1:
        return marked
    inside = rows[:n] == rows[width - 1:]
    key = rows[:n]
    for k in range(width):  # number the distinct prefixes, one word longer each time, so keys stay exact
        key = np.unique(key * (codes.max() + 1) + codes[k:n + k], return_inverse=True)[1]
    repeated = np.flatnonzero(inside & (np.bincount(key[inside], minlength=key.max() + 1)[key] > 1))
    for k in range(width):
        marked[repeated + k] = True
    return marked


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, rows = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    rows = rows.filter(filled).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = lines.filter(filled).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    if not len(codes):
        return np.zeros(len(texts), dtype=np.int64)
    distinct = np.unique(rows * (codes.max() + 1) + codes) // (codes.max() + 1)
    return np.bincount(rows, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def text_measures(texts: pa.Array, vocabulary: str) -> dict[str, np.ndarray]:
    """The fields of ``MEASURES`` for a slice of texts; a null text has no words and zeros everywhere.

    Every distinct word is tokenized once with its leading word mark, which is how it is
    tokenized inside a text, because no piece of the vocabulary spans two words.
    """
    pieces, is_byte = _vocabulary(vocabulary)
    n = len(texts)
    rows, codes, words = split_words(texts)
    encoded = pieces.encode(words.to_pylist(), num_threads=1) if len(words) else []
    lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
    tokens = np.fromiter((t for e in encoded for t in e), dtype=np.int64, count=int(lengths.sum()))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    byte_tokens = np.concatenate([[0], np.cumsum(is_byte[tokens])])

    def per_text(value_of_word: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights=value_of_word[codes], minlength=n).astype(np.int64)

    # Entropy: one entry per token of the texts, counted by (text, token).
    counts = lengths[codes]
    offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    used = tokens[np.repeat(starts[codes], counts) + offsets]
    keys = np.sort(np.repeat(rows, counts) * len(is_byte) + used)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(keys)))
    total = np.bincount(rows, weights=counts, minlength=n)
    surprise = np.bincount(keys[first] // len(is_byte), weights=times * np.log2(np.maximum(times, 1)), minlength=n)
    safe = np.maximum(total, 1)
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": per_text(pc.utf8_length(words).to_numpy(zero_copy_only=False)),
        "n_symbols": per_text(pc.count_substring_regex(words, r"[#*$%&|<>]").to_numpy(zero_copy_only=False)),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": np.bincount(rows[repeated_window_words(rows, codes)], minlength=n),
        "n_tokens": total.astype(np.int64),
        "n_byte_tokens": per_text(byte_tokens[starts[1:]] - byte_tokens[starts[:-1]]),
        "token_entropy": np.maximum(np.log2(safe) - surprise / safe, 0.0),
    }


def _in_band(lang: F.Column, bands: dict[str, Band], other: Band) -> F.Column:
    chars = F.col("word_chars") / F.greatest("n_tokens", F.lit(1))
    byte_share = F.col("n_byte_tokens") / F.greatest("n_tokens", F.lit(1))

    def inside(b: Band) -> F.Column:
        return (chars.between(b.min_chars_per_token, b.max_chars_per_token)
                & (byte_share <= b.max_byte_share) & (F.col("token_entropy") >= b.min_entropy))

    verdict = inside(other)
    for code, band in bands.items():
        verdict = F.when(lang == code, inside(band)).otherwise(verdict)
    return verdict


def apply_rules(docs: DataFrame, vocabulary: str, keep: list[str], text: str = "text", lang: str = "lang",
                bands: dict[str, Band] = BANDS, other: Band = ANY_LANGUAGE) -> DataFrame:
    """Every row of ``docs`` with its measures, ``base_failed`` and ``kept``.

    ``document`` is a struct of the columns in ``keep``, which must include ``lang``.
    Texts that are null, empty or blank have no words, so they fail the base rule.
    Repeated rows each get the same verdict, and an empty table gives no rows.
    """
    measured = measure_texts(docs, text, MEASURES, lambda t: text_measures(t, vocabulary), keep)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & _in_band(F.col("document")[lang], bands, other))


def trusted_bands(docs: DataFrame, labels: DataFrame, vocabulary: str) -> dict[str, Band]:
    """Bands by language, from quantiles of the measures over its good, non-toxic texts that pass the base rule.

    The limit on byte tokens is never below the fixed one, as a rare symbol is no fault.
    """
    good = write_and_reload(
        labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id").distinct(), "trusted_ids")
    trusted = docs.select("doc_id", "lang", "text").join(good, "doc_id", "left_semi")
    chars, share = F.col("word_chars") / F.col("n_tokens"), F.col("n_byte_tokens") / F.col("n_tokens")

    def quantile(measure: F.Column, q: float) -> F.Column:
        return F.percentile_approx(measure, F.lit(q), F.lit(10_000))

    rows = apply_rules(trusted, vocabulary, ["lang"]).where("NOT base_failed AND document.lang IS NOT NULL").groupBy(
        F.col("document.lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("n"), quantile(chars, QUANTILE).alias("low"), quantile(chars, 1 - QUANTILE).alias("high"),
        quantile(share, 1 - QUANTILE).alias("bytes"), quantile(F.col("token_entropy"), QUANTILE).alias("entropy")).where(
        F.col("n") >= MIN_TRUSTED).collect()
    found = {r.lang: Band(r.low, r.high, r.bytes, r.entropy) for r in rows}
    return BANDS | {lang: replace(b, max_byte_share=max(b.max_byte_share, BANDS.get(lang, ANY_LANGUAGE).max_byte_share))
                    for lang, b in found.items()}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def tokenizer_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, source_dir, "documents")
    bands = trusted_bands(docs, read_table(spark, source_dir, "labels"), default_vocabulary())
    out = apply_rules(docs, default_vocabulary(), keep=["doc_id", "lang"], bands=bands)
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return out.select("document.doc_id", *base, "base_failed", "kept", "n_tokens", "n_byte_tokens", "token_entropy")


def keep_accepted(docs: DataFrame, vocabulary: str, bands: dict[str, Band] = BANDS) -> DataFrame:
    """The documents that the rules accept, with their columns unchanged."""
    return apply_rules(docs, vocabulary, keep=docs.columns, bands=bands).where("kept").select("document.*")
