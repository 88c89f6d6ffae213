"""Exact token counts of whole texts, also for documents too long to encode in one call.

A token of the byte-level vocabularies used here never runs from a visible character into
the white space behind it, and what follows such a place is split the same way whatever
stands before it. These places are stable boundaries:

- texts up to one chunk are cut there into segments, and each distinct segment is encoded
  once, because the same segments come back in millions of texts;
- longer documents are encoded in overlapping chunks with offsets. Two neighbours are
  spliced at the last stable boundary in their overlap at which both end a token. Where
  the overlap has none, as in a long run without white space, it is widened and both are
  encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpguard.llm.text_batches import measure_texts
from cnpguard.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
TOKEN_LIMIT = 1024
CACHED_SEGMENTS = 400_000

COUNTS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

_SEGMENT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_STABLE = re.compile(r"(?<=\S)[ \t-\r]")
# White space besides the ASCII kinds: it may join a run that starts or ends with a space.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def spliced_count(text: str, token_ends: Callable[[str], np.ndarray], chunk: int = CHUNK_CHARS,
                  overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a long text from overlapping chunks; ``token_ends`` gives the end offset of each token."""
    total, start, width = 0, 0, overlap
    ends = token_ends(text[:chunk + width])
    counted = 0  # tokens of the current chunk that lie before its splice with the previous one
    while start + chunk < len(text):
        following = start + chunk
        ahead = token_ends(text[following:following + chunk + width])
        splice = None
        for place in _STABLE.finditer(text, following + 1, min(following + width, len(text))):
            p = place.start()
            left = np.searchsorted(ends, p - start, side="right")
            right = np.searchsorted(ahead, p - following, side="right")
            if left and right and ends[left - 1] == p - start and ahead[right - 1] == p - following:
                splice = left, right
        if splice is None and following + width < len(text):
            width *= 2
            ends = token_ends(text[start:following + width])
            continue
        if splice is None:  # the overlap reaches the end of the text, so this chunk does too
            break
        total += int(splice[0]) - counted
        start, ends, counted, width = following, ahead, int(splice[1]), max(overlap, width)
    return total + len(ends) - counted


def count_tokens(texts: pa.Array, vocabulary: str, chunk: int = CHUNK_CHARS) -> np.ndarray:
    """Tokens per text as the library counts them, without added special tokens; null counts as empty."""
    tokenizer, cache = _tokenizer(vocabulary)

    def token_ends(part: str) -> np.ndarray:
        return np.array([end for _, end in tokenizer.encode(part, add_special_tokens=False).offsets], dtype=np.int64)

    counts = np.zeros(len(texts), dtype=np.int64)
    segmented: dict[int, list[str]] = {}
    for i, text in enumerate(texts.to_pylist()):
        if not text:
            continue
        if len(text) > chunk:
            counts[i] = spliced_count(text, token_ends, chunk)
        elif _OTHER_SPACE.search(text):
            counts[i] = len(tokenizer.encode(text, add_special_tokens=False))
        else:
            segmented[i] = _SEGMENT.findall(text)
    if len(cache) > CACHED_SEGMENTS:
        cache.clear()
    new = list({s for segments in segmented.values() for s in segments if s not in cache})
    for at in range(0, len(new), 20_000):
        part = new[at:at + 20_000]
        cache.update(zip(part, map(len, tokenizer.encode_batch(part, add_special_tokens=False)), strict=True))
    for i, segments in segmented.items():
        counts[i] = sum(map(cache.__getitem__, segments))
    return counts


def with_token_counts(docs: DataFrame, vocabulary: str, keep: list[str], text: str = "text") -> DataFrame:
    """``document`` (a struct of the columns in ``keep``), UTF-8 bytes and tokens of every row of ``docs``.

    Null and empty texts have 0 bytes and tokens. Repeated rows are each counted, and an
    empty table gives no rows.
    """

    def measure(texts: pa.Array) -> dict[str, np.ndarray]:
        size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        return {"n_bytes": size.astype(np.int64), "n_tokens": count_tokens(texts, vocabulary)}

    return measure_texts(docs, text, COUNTS, measure, keep)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds the context limit."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counted = with_token_counts(read_table(spark, source_dir, "documents"), vocabulary, keep=["doc_id"])
    return counted.select("document.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
