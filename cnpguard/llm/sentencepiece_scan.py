"""SentencePiece encoding and decoding, with giant documents encoded chunk by chunk.

The result equals the library's for its BPE models. A segmentation is the BPE one exactly
when BPE leaves every two neighbouring pieces as they are. So encoding is a best-path
search in which such neighbours score 0 and all others minus infinity, and a long text
can be searched in parallel:

1. every chunk gives a transfer matrix: for each piece that may cross its left boundary
   and each that may cross its right one, whether a path of score 0 joins them;
2. the matrices of a document are combined in order by max-plus products, which fixes
   the piece at every boundary;
3. every chunk is traced back on its own between its two boundary pieces.

Matrices are kept sparse, as the pairs that score 0. Texts of up to one chunk have no
boundary; their words are looked up in the library once per distinct word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpguard.llm.text_batches import text_slices
from cnpguard.sources.tables import read_table, write_and_reload

VOCABULARY = "piece_bpe_32k.model"
CHUNK_CHARS = 65_536
SPACE = "▁"


class PieceVocabulary:
    """Pieces of a SentencePiece BPE model and the rule by which two of them can be neighbours."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)}
        as_bytes = {i for i in ids if self.library.is_byte(i)}
        names = self.library.id_to_piece(list(ids))
        self.ids = {names[i]: i for i in ids if i not in special and i not in as_bytes}
        self.scores = {name: self.library.get_score(i) for name, i in self.ids.items()}
        self.byte_ids = {int(names[i][3:5], 16): i for i in as_bytes}
        self.longest = max(map(len, self.ids))
        values = {v: k for k, v in self.byte_ids.items()}
        self.as_text = [b"" if i in special else bytes([values[i]]) if i in values else
                        names[i].replace(SPACE, " ").encode() for i in ids]
        self.neighbours: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """BPE of a short string: join the best-scoring neighbours, leftmost first, until none is a piece."""
        parts = list(text)
        while True:
            joins = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joins:
                return parts
            i = min(joins)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def can_follow(self, left: str, right: str) -> bool:
        key = left, right
        if key not in self.neighbours:
            if len(self.neighbours) > 1_000_000:
                self.neighbours.clear()
            self.neighbours[key] = self.merged(left + right) == [left, right]
        return self.neighbours[key]

    def is_piece(self, part: str) -> bool:
        """Whether a string can be one node of a path: a piece, or any single character."""
        return len(part) == 1 or part in self.ids

    def ids_of(self, part: str) -> list[int]:
        return [self.ids[part]] if part in self.ids else [self.byte_ids[b] for b in part.encode()]


@lru_cache(maxsize=2)
def vocabulary_at(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


def crossing(vocab: PieceVocabulary, text: str, at: int) -> list[tuple[int, int]]:
    """All (start, end) of possible pieces over the character before ``at``; ``[(0, 0)]`` at the text's start."""
    if at == 0:
        return [(0, 0)]
    spans = [(s, e) for s in range(max(0, at - vocab.longest), at) for e in range(at, min(len(text), s + vocab.longest) + 1)]
    return [(s, e) for s, e in spans if vocab.is_piece(text[s:e]) and vocab.merged(text[s:e]) == [text[s:e]]]


def search(vocab: PieceVocabulary, text: str, entries: list[tuple[int, int]], end: int) -> list[dict[int, tuple[int, int]]]:
    """Paths from the entry pieces to all pieces over the character before ``end``.

    Item p maps the start of each piece that ends at p to (entries that reach it as a bit
    set, start of the piece before it, or -1 for an entry).
    """
    reached: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(text) + 1)]
    for bit, (s, e) in enumerate(entries):
        reached[e][s] = (1 << bit, -1)
    first = min(e for _, e in entries)
    for p in range(first + 1, min(len(text), end + vocab.longest - 1) + 1):
        here = reached[p]
        for s in range(max(first, p - vocab.longest), min(p, end)):
            before = reached[s]
            if not before or s in here and here[s][1] == -1:
                continue
            piece = text[s:p]
            if not vocab.is_piece(piece):
                continue
            for start, (origins, _) in before.items():
                if start == s or vocab.can_follow(text[start:s], piece):
                    known = here.get(s)
                    here[s] = (origins | known[0] if known else origins, start)
    return reached


def word_cuts(text: str, begin: int, end: int) -> tuple[int, int] | None:
    """First and last word start within a chunk, if it has any.

    No piece runs into a word start, so every path passes there, and between two of them
    the only path of score 0 is the library's encoding of the words.
    """
    first = re.compile(f"(?<=[^{SPACE}]){SPACE}").search(text, begin, end)
    if first is None:
        return None
    last = text.rfind(SPACE, first.start(), end)
    while last > first.start() and text[last - 1] == SPACE:
        last -= 1
    return first.start(), last


def exits(reached: list[dict[int, tuple[int, int]]], end: int) -> list[tuple[int, int, int]]:
    """Pieces (start, end, entries) over the character before ``end`` that a path reaches."""
    return [(s, p, origins) for p in range(end, len(reached)) for s, (origins, before) in reached[p].items()
            if s < end and before != -1]


def transfer(vocab: PieceVocabulary, text: str, begin: int, end: int) -> list[tuple[int, int, int, int]]:
    """Non-zero part of a chunk's transfer matrix: entry piece and exit piece as offsets to their boundaries.

    A chunk with word starts is the product of three factors: from the entry pieces to the
    first word start, the words between, which always score 0, and from the last word
    start to the exit pieces. So only its two ends are searched.
    """
    entries = crossing(vocab, text, begin)
    cuts = word_cuts(text, begin, end)
    if cuts is None:
        pairs = [(entries[bit], (s, e)) for s, e, origins in exits(search(vocab, text, entries, end), end)
                 for bit in range(len(entries)) if origins >> bit & 1]
    else:
        arriving = search(vocab, text[:cuts[0]], [x for x in entries if x[1] <= cuts[0]], cuts[0])[cuts[0]].values()
        inside = [x for x in entries if x[1] <= cuts[0]]
        live = [x for bit, x in enumerate(inside) if any(origins >> bit & 1 for origins, _ in arriving)]
        leaving = exits(search(vocab, text, [(cuts[1], cuts[1])], end), end)
        pairs = [(x, (s, e)) for x in live for s, e, _ in leaving]
    return [(a - begin, b - begin, c - end, d - end) for (a, b), (c, d) in pairs]


def trace(vocab: PieceVocabulary, text: str, entry: tuple[int, int], leave: tuple[int, int], end: int) -> list[int]:
    """Ids of the pieces behind the entry piece up to and including the exit piece."""

    def back(reached: list, piece: tuple[int, int], origin: tuple[int, int]) -> list[int]:
        parts = []
        while piece != origin:
            start, stop = piece
            parts.append(text[start:stop])
            piece = reached[stop][start][1], start
        return [i for part in reversed(parts) for i in vocab.ids_of(part)]

    cuts = word_cuts(text, entry[1], end)
    if cuts is None:
        return back(search(vocab, text, [entry], end), leave, entry)
    first, last = cuts
    head = search(vocab, text[:first], [entry], first)
    words = vocab.library.encode(text[first + 1:last].replace(SPACE, " ")) if last > first else []
    return [*back(head, (next(iter(head[first])), first), entry), *words,
            *back(search(vocab, text, [(last, last)], end), leave, (last, last))]


def encode_short(vocab: PieceVocabulary, texts: pa.Array) -> pa.ListArray:
    """Ids of texts by looking up each distinct word once.

    No piece has a space behind another character, so words between single spaces are
    encoded independently. Texts with other spacing go to the library as they are.
    """
    texts = pc.fill_null(texts, "")
    uneven = pc.match_substring_regex(texts, "^ |  | $").to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(pc.if_else(pa.array(uneven), "", texts), " ")
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    encoded = vocab.library.encode(coded.dictionary.to_pylist(), num_threads=1)
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    tokens = np.fromiter((t for e in encoded for t in e), np.int32, int(lengths.sum()))
    starts = np.cumsum(lengths) - lengths
    counts = lengths[codes]
    ends = np.cumsum(counts)
    ids = tokens[np.repeat(starts[codes] - (ends - counts), counts) + np.arange(counts.sum())]
    offsets = np.concatenate([[0], ends])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    result = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
    if uneven.any():
        rows = np.flatnonzero(uneven)
        own = pa.array(vocab.library.encode(texts.take(pa.array(rows)).to_pylist(), num_threads=1), pa.list_(pa.int32()))
        order = np.arange(len(texts))
        order[rows] = len(texts) + np.arange(len(rows))
        result = pa.concat_arrays([result, own]).take(pa.array(order))
    return result


def _encode_short_rows(rows: DataFrame, path: str) -> DataFrame:
    schema = T.StructType([rows.schema["document"], T.StructField("part", T.IntegerType()),
                           T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, texts in text_slices(batch, batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [some.column("document"), pa.array(np.zeros(len(texts), np.int32)),
                     encode_short(vocabulary_at(path), texts)], names=schema.names)

    return rows.mapInArrow(run, schema)


def _chunk_rows(long_rows: DataFrame, chunk: int, margin: int) -> DataFrame:
    """Chunks of long texts with ``margin`` characters of context on both sides, written to shared storage."""
    marked = long_rows.select(
        F.monotonically_increasing_id().alias("row"), "document",
        F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)).alias("text"))
    sized = marked.withColumn("size", F.length("text"))
    # The last chunk takes in a rest shorter than the margin, so that no piece can span a whole chunk.
    last_start = F.greatest(F.col("size") - 1 - margin, F.lit(0))
    cut = sized.select("row", "document", "text", "size", F.posexplode(F.sequence(F.lit(0), last_start, F.lit(chunk))))
    begin = F.greatest(F.col("col") - margin, F.lit(0))
    end = F.when(F.col("col") + chunk > last_start, F.col("size")).otherwise(F.col("col") + chunk)
    return write_and_reload(cut.select(
        "row", F.when(F.col("pos") == 0, F.col("document")).alias("document"), F.col("pos").alias("part"),
        F.substring(F.col("text"), begin + 1, end + margin - begin).alias("text"),
        (F.col("col") - begin).cast("int").alias("begin"), (end - begin).cast("int").alias("end")), "long_text_chunks")


def _boundary_pieces(matrices: pd.DataFrame) -> pd.DataFrame:
    """Piece at every chunk boundary of one document: forward products, then back from the text's end."""
    steps, reach = [], {(0, 0)}
    for part, rows in matrices.sort_values("part").groupby("part"):
        pairs = zip(rows["in_start"], rows["in_end"], rows["out_start"], rows["out_end"], strict=True)
        step = {(c, d): (a, b) for a, b, c, d in pairs if (a, b) in reach}
        steps.append((part, step))
        reach = set(step)
    leave = next(s for s in reach if s[1] == 0)
    out = []
    for part, step in reversed(steps):
        entry = step[leave]
        out.append((matrices["row"].iloc[0], part, *entry, *leave))
        leave = entry
    return pd.DataFrame(out, columns=["row", "part", "in_start", "in_end", "out_start", "out_end"])


def _encode_long_rows(long_rows: DataFrame, path: str, chunk: int, margin: int) -> DataFrame:
    chunks = _chunk_rows(long_rows, chunk, margin)
    pairs = "row long, part int, in_start int, in_end int, out_start int, out_end int"

    def matrices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(r.row, r.part, *m) for r in frame.itertuples()
                                for m in transfer(vocabulary_at(path), r.text, r.begin, r.end)],
                               columns=[c.split()[0] for c in pairs.split(", ")])

    tasks = chunks.select("row", "part", "text", "begin", "end").repartition("row", "part")
    edges = tasks.mapInPandas(matrices, pairs).groupBy("row").applyInPandas(_boundary_pieces, pairs)
    traced = "row long, part int, token_ids array<int>"

    def traces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({
                "row": frame["row"], "part": frame["part"],
                "token_ids": [trace(vocabulary_at(path), r.text, (r.begin + r.in_start, r.begin + r.in_end),
                                    (r.end + r.out_start, r.end + r.out_end), r.end) for r in frame.itertuples()]})

    ids = chunks.drop("document").join(edges, ["row", "part"]).mapInPandas(traces, traced)
    owners = chunks.where("part = 0").select("row", "document")
    return ids.join(owners, "row").select("document", "part", "token_ids")


def encode_texts(docs: DataFrame, vocabulary: str, keep: list[str], text: str = "text",
                 chunk: int = CHUNK_CHARS) -> DataFrame:
    """Token ids of every whole text: ``document`` (a struct of ``keep``), ``part`` and ``token_ids``.

    A text of up to ``chunk`` characters is one row with part 0, a longer one has a row per
    chunk, to be joined in order of ``part``. Null and empty texts have no ids, repeated
    rows are each encoded, and an empty table gives no rows.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"),
                       F.col(f"`{text}`").cast("string").alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    margin = vocabulary_at(vocabulary).longest
    return _encode_short_rows(rows.where(~is_long), vocabulary).unionByName(
        _encode_long_rows(rows.where(is_long), vocabulary, chunk, margin))


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds the ``text`` of each row's ids; the texts of a document's parts join to the whole one."""
    schema = T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = vocabulary_at(vocabulary).as_text.__getitem__
        for batch in batches:
            parts = batch.column("part").to_numpy()
            ids = batch.column("token_ids")
            texts = [b"".join(map(piece, ids[i].values.to_numpy().tolist()))[0 if parts[i] else 1:].decode("utf-8", "replace")
                     for i in range(len(ids))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    encoded = encode_texts(read_table(spark, source_dir, "documents"), default_vocabulary(), keep=["doc_id"])
    return decode_texts(encoded, default_vocabulary()).select(
        "document.doc_id", "part", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "text")
