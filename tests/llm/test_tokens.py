"""Token ids and counts equal those of the libraries, also where long texts are split."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cnpguard.llm import sentencepiece_scan, token_counts

_RNG = random.Random(8)
TEXTS = [
    "", None, " ", "a", "  two  spaces ", "it's 12 34\t\n x", "<|endoftext|> a<|endoftext|>b \n\n<s> <0x0A>", "a   b  c",
    "a\xa0 \xa0b \u3000c\u2028 d" * 9, "x" * 3000, "aaaa " * 700, " " * 900, "日本語テキスト。" * 90, "€ \U0001f600ok" * 200, "▁▁a ▁b" * 40,
    "".join(_RNG.choice("abcdehiklnorstu") for _ in range(4000)),
    " ".join("".join(_RNG.choice(["the", "er", "in", "g", "ß", "é"]) for _ in range(_RNG.randrange(1, 6))) for _ in range(900)),
]
DOCS = "doc_id long, text string, part string, n_tokens string"


@pytest.mark.parametrize("chunk", [80, 700, 65_536])
def test_counts_equal_the_library(chunk):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    library = Tokenizer.from_file(path)
    want = [len(library.encode(t or "", add_special_tokens=False)) for t in TEXTS]
    assert token_counts.count_tokens(pa.array(TEXTS), path, chunk).tolist() == want


def test_counted_rows(spark):
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(TEXTS)] * 2, DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    rows = token_counts.with_token_counts(docs, path, ["doc_id"]).collect()
    assert {(r.document.doc_id, r.n_bytes) for r in rows} == {(i, len((t or "").encode())) for i, t in enumerate(TEXTS)}
    assert len(rows) == 2 * len(TEXTS)
    assert token_counts.with_token_counts(docs.limit(0), path, ["doc_id"]).count() == 0


@pytest.mark.parametrize("chunk", [90, 700, 65_536])
def test_sentencepiece_ids_equal_the_library_and_decode_to_the_text(spark, chunk):
    path = sentencepiece_scan.default_vocabulary()
    library = sentencepiece_scan.vocabulary_at(path).library
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(TEXTS)] + [(0, "", "", "")], DOCS)
    encoded = sentencepiece_scan.encode_texts(docs, path, ["doc_id"], chunk=chunk)
    parts = sorted(sentencepiece_scan.decode_texts(encoded, path).collect(), key=lambda r: r.part)
    assert (max(r.part for r in parts) > 0) == (max(len(t or "") for t in TEXTS) > chunk)
    for i, text in enumerate(TEXTS):
        own = [r for r in parts if r.document.doc_id == i]
        assert [t for r in own for t in r.token_ids] == library.encode(text or "") * (2 if i == 0 else 1)
        assert "".join(r.text for r in own) == (text or "").replace("▁", " ")
    assert sentencepiece_scan.encode_texts(docs.limit(0), path, ["doc_id"]).count() == 0
