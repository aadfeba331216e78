"""SentencePiece encoding and decoding with the unigram model's best path.

The pieces of a model file are put into a double-array trie over UTF-8 bytes, in
which a space stands for the word marker.  A text is cut where no piece can reach
across, which is before nearly every word.  The distinct parts of a batch are then
solved together: all start positions walk the trie at once, and the Viterbi step
moves through all parts by one byte at a time.  Solved parts are remembered.

A character without a piece becomes one token per UTF-8 byte, so decoding gives
back every text exactly, a literal marker character included.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "▁"
#: Parts remembered by a task before it forgets those that the texts at hand do not have.
_REMEMBERED = 100_000
#: Bytes of new parts solved at once.
_AT_ONCE = 30_000
#: Texts encoded or decoded at once.
_ROWS = 200


@dataclass
class PieceModel:
    """Pieces as bytes, their log scores, the trie, and where texts can be cut."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece_at: np.ndarray
    parts: str


def build_trie(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Double array over ``words``: from state s, byte b leads to ``base[s] + b`` if
    ``check`` there is s; ``value`` there is the word's number or -1."""
    children: list[dict[int, int]] = [{}]
    number = [-1]
    for word, value in words.items():
        node = 0
        for byte in word:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                number.append(-1)
            node = children[node][byte]
        number[node] = value
    size = len(children) + 512
    base, check, value = [0] * size, [-1] * size, [-1] * size
    check[0] = 0
    # Nodes with one child fill the gaps; others are placed from ``roomy`` on, which
    # moves up when places get hard to find.
    state, first_free, roomy = {0: 0}, 257, 257
    for node, following in enumerate(children):
        if not following:
            continue
        codes = sorted(following)
        begin = at = first_free - codes[0] if len(codes) == 1 else roomy
        while any(check[at + code] >= 0 for code in codes):
            at += 1
            if at + 256 >= len(check):
                base += [0] * size
                check += [-1] * size
                value += [-1] * size
        if len(codes) > 1 and at - begin > 50:
            roomy = at - 25
        here = state[node]
        base[here] = at
        for code in codes:
            check[at + code] = here
            state[following[code]] = at + code
            value[at + code] = number[following[code]]
        while check[first_free] >= 0:
            first_free += 1
            if first_free + 512 >= len(check):
                base += [0] * size
                check += [-1] * size
                value += [-1] * size
    return np.array(base, np.int32), np.array(check, np.int32), np.array(value, np.int32)


def load_piece_model(path: str) -> PieceModel:
    """Read a SentencePiece model file that has byte pieces.

    A file trained by merges scores its pieces by rank; ranks are turned into log
    probabilities by Zipf's law.  Scores of other files are used as they are.
    """
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_file=path)
    count = source.get_piece_size()
    pieces, byte_ids, words = [b""] * count, np.full(256, -1, np.int32), {}
    scores = np.array([source.get_score(i) for i in range(count)])
    for i in range(count):
        name = source.id_to_piece(i)
        if source.is_byte(i):
            code = int(name[3:5], 16)
            byte_ids[code], pieces[i] = i, bytes([code])
        elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
            pieces[i] = name.replace(MARKER, " ").encode()
            words[pieces[i]] = i
    if (byte_ids < 0).any():
        raise ValueError(f"{path} has no piece for some bytes")
    ids = np.fromiter(words.values(), np.int64)
    ranks = -scores[ids]
    if np.array_equal(np.sort(ranks), np.arange(len(ids))):
        scores[ids] = -np.log(ranks + 1) - math.log(sum(1 / (rank + 1) for rank in range(len(ids))))
    inner_space = any(re.search(rb"[^ ] ", word) for word in words)
    inner_break = any(b"\n" in word and len(word) > 1 for word in words)
    parts = r"(?s).+" if inner_space else r" *[^ ]+| +" if inner_break else r"\n| *[^ \n]+| +"
    return PieceModel(pieces, scores, byte_ids, *build_trie(words), parts)


def best_paths(model: PieceModel, parts: list[bytes]) -> list[bytes]:
    """The best-scoring pieces of each part, as the bytes of an int32 array."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum(lengths)
    begins = ends - lengths
    limit = np.repeat(ends, lengths)
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    # One edge per character for those without a piece, worse than any piece.
    spans = np.diff(heads, append=len(data))
    edges = [(heads, heads + spans, np.full(len(heads), -1, np.int32), np.full(len(heads), model.scores.min() - 10.0))]
    start, at, state = heads, heads, np.zeros(len(heads), np.int64)
    while len(start):
        following = model.base[state] + data[at]
        good = model.check[following] == state
        start, at, state = start[good], at[good] + 1, following[good]
        piece = model.piece_at[state]
        found = piece >= 0
        edges.append((start[found], at[found], piece[found], model.scores[piece[found]]))
        more = at < limit[start]
        start, at, state = start[more], at[more], state[more]
    start, end, piece, score = map(np.concatenate, zip(*edges))
    # Node n of a part of m bytes: places n + (parts before it), so that each part has m + 1.
    owner = np.repeat(np.arange(len(parts)), lengths)[start]
    depth = end - begins[owner]
    span = end - start
    order = np.argsort((depth * (len(data) + 1) + end) * (span.max() + 1) + span)
    start, end, piece, score, owner, depth = (x[order] for x in (start, end, piece, score, owner, depth))
    best = np.full(len(data) + len(parts), -np.inf)
    best[begins + np.arange(len(parts))] = 0
    back, token = np.zeros(len(best), np.int64), np.zeros(len(best), np.int32)
    start, end = start + owner, end + owner
    steps = np.flatnonzero(np.diff(depth, prepend=-1))
    for a, b in zip(steps, np.append(steps[1:], len(depth))):
        total = best[start[a:b]] + score[a:b]
        groups = np.flatnonzero(np.diff(end[a:b], prepend=-1))
        top = np.maximum.reduceat(total, groups)
        winners = np.flatnonzero(total == np.repeat(top, np.diff(groups, append=b - a)))
        winners = winners[np.diff(end[a:b][winners], prepend=-1) != 0] + a
        best[end[winners]], back[end[winners]], token[end[winners]] = top, start[winners], piece[winners]
    # Walk back from the ends of all parts together.
    place, part = ends + np.arange(len(parts)), np.arange(len(parts))
    first = begins + part
    next_ = np.zeros(len(best), np.int64)
    while len(part):
        next_[back[place]] = place
        place = back[place]
        open_ = place > first[part]
        place, part = place[open_], part[open_]
    lower = np.flatnonzero(next_)
    upper = next_[lower]
    part, ids = np.repeat(np.arange(len(parts)), lengths + 1)[lower], token[upper]
    size = np.where(ids < 0, upper - lower, 1)
    offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    tokens = np.repeat(ids, size)
    raw = tokens < 0
    tokens[raw] = model.byte_ids[data[(np.repeat(lower - part, size) + offset)[raw]]]
    cuts = np.cumsum(np.bincount(np.repeat(part, size), minlength=len(parts))) * 4
    flat = tokens.astype(np.int32).tobytes()
    return [flat[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]


class PieceEncoder:
    """Encodes texts one after another and remembers the parts it has solved."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.cut = re.compile(model.parts).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as the bytes of an int32 array."""
        cuts = [self.cut(f" {text}") if text else [] for text in texts]
        wanted = set().union(*cuts)
        if len(self.known) > _REMEMBERED:
            self.known = {part: self.known[part] for part in wanted.intersection(self.known)}
        new = list(wanted.difference(self.known))
        raw = [part.encode() for part in new]
        size, first = 0, 0
        for i, part in enumerate(raw, 1):
            size += len(part)
            if size >= _AT_ONCE or i == len(raw):
                self.known.update(zip(new[first:i], best_paths(self.model, raw[first:i])))
                size, first = 0, i
        return [b"".join(map(self.known.__getitem__, parts)) for parts in cuts]


def _encode(model_of):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_of.value)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                index = part.schema.get_field_index("text_")
                tokens = encoder.encode(part.column(index).to_pylist())
                offsets = np.cumsum([0, *map(len, tokens)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(tokens), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), ids], names=["id", "text", "token_ids"])

    return run


def _decode(pieces_of):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(pieces_of.value, pa.binary())
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                ids = part.column("token_ids")
                offsets = pc.cumulative_sum(pc.fill_null(pc.list_value_length(ids), 0))
                offsets = pa.concat_arrays([pa.array([0], pa.int32()), offsets])
                lists = pa.ListArray.from_arrays(offsets, pieces.take(ids.flatten()), mask=ids.is_null())
                texts = pc.binary_join(lists, b"")
                try:
                    texts = texts.cast(pa.string())
                except pa.ArrowInvalid:  # tokens that no text has, such as half a character
                    texts = pa.array([text and text.decode(errors="replace") for text in texts.to_pylist()], pa.string())
                yield part.append_column("decoded", pc.utf8_slice_codeunits(texts, 1))

    return run


def encode_texts(docs: DataFrame, model: PieceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, the text and its ``token_ids`` per input row.  Null and empty texts have
    no tokens; other texts begin with a word marker of their own."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text_"))
    model_of = docs.sparkSession.sparkContext.broadcast(model)
    encoded = rows.mapInArrow(_encode(model_of), "id long, text string, token_ids array<int>")
    return encoded.toDF(id_column, text_column, "token_ids")


def decode_tokens(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """The input with ``decoded``, the text that ``token_ids`` stand for (null: null).
    Bytes that are not UTF-8 become replacement characters."""
    pieces_of = encoded.sparkSession.sparkContext.broadcast(model.pieces)
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in encoded.schema)
    return encoded.mapInArrow(_decode(pieces_of), f"{fields}, decoded string")


def default_piece_model() -> PieceModel:
    """The 32,000-piece model of the folder that ``TOKENIZER_DIR`` names."""
    return load_piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_and_check(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokens of all documents, and whether decoding them gives the text again
    (a null text counts as the empty one)."""
    decoded = decode_tokens(encode_texts(docs, model), model)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("decodes_exactly"),
    )


def run_encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece tokens of all ``documents``."""
    return encode_and_check(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_piece_model())
