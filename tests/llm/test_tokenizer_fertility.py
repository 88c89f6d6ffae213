import math
import os
import re
from collections import Counter

import sentencepiece
from pyspark.sql.functions import avg, col

from cnpguard.llm.tokenizer_fertility import apply_rules, default_vocabulary, keep_accepted, trusted_bands

DOCS = "doc_id long, text string, lang string, n_words string, kept string"
PROSE = ("The harbour was quiet before sunrise and a few gulls followed the first boat out to sea. Nobody on the pier "
         "spoke much, because everyone knew that the storm had taken two nets and most of the winter bait. By noon the "
         "wind had turned, so the older men mended ropes while their children counted crates near the market hall.")
TEXTS = [
    PROSE, PROSE + "\n" + PROSE, "a b c a b c a b c", "same line\nsame line\n \n \nother", "x#*$ %&|<>\x0b\x0c y\r\nz", None, "", " \n\t ",
    "one two", "ÄÖ Ü ß \U0001f600 漢字", "spam " * 60, " ".join(f"{i * 7919:x}一{i}" for i in range(80)),
]


def measures(text, pieces):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = Counter(x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    tokens = [t for w in words for t in pieces.encode(w)]
    entropy = -sum(n / len(tokens) * math.log2(n / len(tokens)) for n in Counter(tokens).values())
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(lines.values()) - len(lines),
            len(repeated), len(tokens), sum(pieces.is_byte(t) for t in tokens), round(entropy, 9))


def test_measures_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "en", "", "") for i, t in enumerate(TEXTS)] * 2, DOCS)
    rows = apply_rules(docs, default_vocabulary(), ["doc_id", "lang"]).collect()
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_tokens, r.n_byte_tokens, round(r.token_entropy, 9))
        want = measures(TEXTS[r.document.doc_id], pieces)
        assert got[:7] == want[:7] and abs(got[7] - want[7]) < 1e-6
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_prose_stays_and_repeated_or_random_text_goes(spark):
    docs = spark.createDataFrame([(i, t, "en", "", "") for i, t in enumerate(TEXTS)], DOCS)
    kept = keep_accepted(docs, default_vocabulary())
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [0]
    assert keep_accepted(docs.limit(0), default_vocabulary()).count() == 0


def test_bands_of_trusted_texts_reject_held_out_poor_ones_and_keep_clean_ones(spark):
    """Bands from the even documents of a labelled corpus, judged on the odd ones."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    bands = trusted_bands(docs, labels.where("doc_id % 2 = 0"), default_vocabulary())
    held_out = docs.join(labels.where("doc_id % 2 = 1"), "doc_id")
    out = apply_rules(held_out, default_vocabulary(), ["quality", "lang"], bands=bands).where("NOT base_failed")
    kept = {r.quality: r.share for r in out.groupBy("document.quality").agg(avg(col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.5 and kept[1] > 0.95
