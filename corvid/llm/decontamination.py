"""Benchmark passages in training documents, by spaced seeds.

A spaced seed hashes five words out of six or seven neighbours and ignores the
rest, so a substituted word at an ignored place does not hide a copy.  With the
three masks used here, every stretch of 8 to 13 words with at most one word in five
replaced has a seed that is unharmed.  Benchmark texts of fewer words have one seed,
made of all their words.  Hashes of the benchmark and of the documents
are joined, and each hit is verified on the words around it.

A bit table of fixed size, filled from the benchmark, keeps nearly all document
hashes out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.components import numbered
from corvid.llm.words import byte_codes, hash_words, mix, text_pieces, without_marks, word_starts

MASKS = ("110111", "1101011", "1100111")
#: Words in a row that make a copy, at most a fifth of them replaced.
STRETCH = 13
#: Benchmark texts with fewer words are looked for as a whole, with no word replaced.
SHORTEST = 8
_WHOLE = tuple("1" * size for size in range(1, SHORTEST))
_BITS = 24
_AROUND = STRETCH + max(map(len, MASKS))


def _seeds(words: np.ndarray, number: int, mask: str) -> np.ndarray:
    """The hash at each place; the last places wrap round and are invalid."""
    value = np.full(len(words), number + 1, np.uint64)
    for offset, used in enumerate(mask):
        if used == "1":
            value = mix(value * np.uint64(0xA0761D6478BD642F) + np.roll(words, -offset))
    return value


def _hits(bits_of, short_sizes: frozenset[int] = frozenset()):
    """Seeds of each text with the word hashes around them.  ``bits_of`` holds the hashes
    worth sending, and ``short_sizes`` the word counts of the short benchmark texts;
    without ``bits_of`` the texts are those of the benchmark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = byte_codes(fold_case=True)
        bits = bits_of.value if bits_of else None
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                starts, row_words = word_starts(data, offsets)
                words = hash_words(*without_marks(data, starts), codes)
                rows = np.repeat(np.arange(end - first), np.diff(row_words))
                left = row_words[1:][rows] - np.arange(len(words))
                seeds, places = [], []
                for number, mask in enumerate(MASKS + _WHOLE):
                    whole = number >= len(MASKS)
                    if whole and bits is not None and len(mask) not in short_sizes:
                        continue
                    values = _seeds(words, number, mask)
                    good = left >= len(mask)
                    if bits is None:
                        sizes = np.diff(row_words)[rows]
                        good &= sizes == len(mask) if whole else sizes >= SHORTEST
                    else:
                        slot = values >> np.uint64(64 - _BITS)
                        good &= (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                    at = np.flatnonzero(good)
                    if whole:  # further copies of a short text in one row tell nothing new
                        pairs = np.stack([rows[at].astype(np.uint64), values[at]])
                        at = at[np.sort(np.unique(pairs, axis=1, return_index=True)[1])]
                    places.append(at)
                    seeds.append(values[at])
                places = np.concatenate(places)
                near = places[:, None] + np.arange(-_AROUND, _AROUND)
                row = rows[places]
                outside = (near < row_words[row][:, None]) | (near >= row_words[row + 1][:, None])
                around = np.where(outside, 0, words[np.clip(near, 0, max(len(words) - 1, 0))] if len(words) else 0).astype(np.uint64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(places) + 1, dtype=np.int32) * 2 * _AROUND), pa.array(around.ravel().view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first).take(pa.array(row)), pa.array(np.concatenate(seeds).view(np.int64)),
                     pa.array((places - row_words[row]).astype(np.int32)), pa.array(np.diff(row_words)[row].astype(np.int32)), lists],
                    names=["id", "seed", "place", "n_words", "around"],
                )

    return run


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hits with a long enough stretch of equal words, and where it starts."""
    for batch in batches:
        a, b = (batch.column(name).flatten().to_numpy().reshape(-1, 2 * _AROUND) for name in ("around", "item_around"))
        equal = np.cumsum(np.pad((a == b) & (a != 0), ((0, 0), (1, 0))), axis=1)
        stretch = np.minimum(batch.column("item_words").to_numpy(), STRETCH)
        most, start = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for size in np.unique(stretch):
            rows = stretch == size
            counts = equal[rows, size:] - equal[rows, :-size]
            start[rows], most[rows] = counts.argmax(1), counts.max(1)
        good = most >= np.where(stretch < SHORTEST, stretch, stretch - stretch // 5)
        first = np.maximum(batch.column("place").to_numpy() - _AROUND + start, 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").filter(pa.array(good)), batch.column("item").filter(pa.array(good)),
             pa.array(first[good].astype(np.int64)), pa.array(most[good])],
            names=["id", "item", "first_word", "equal_words"],
        )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Documents that hold ``STRETCH`` words of a benchmark text in a row (all its words
    if it has fewer) with at most a fifth replaced, or none if the text has fewer than
    ``SHORTEST``.

    Words are compared without regard to A-Z case and ASCII punctuation, which counts
    only in words that have nothing else.  Returns
    one row per input row and benchmark text: both ids, ``first_word`` (where the best
    stretch begins) and ``equal_words`` in it.  Null and empty texts match nothing;
    rows of the benchmark without an id are left out.
    """
    # Ids may be null or come again, so a row is known by its number as well.
    key = "struct<row:long,id:long>"
    fields = "seed long, place int, n_words int, around array<long>"
    items = benchmark.where(F.col(item_column).isNotNull()).select(F.col(item_column).cast("long"), item_text_column)
    seeds = items.mapInArrow(_hits(None), f"id long, {fields}")
    short_sizes = frozenset(row["n_words"] for row in seeds.where(F.col("n_words") < SHORTEST).select("n_words").distinct().collect())
    slot = F.shiftrightunsigned("seed", 64 - _BITS)
    table = seeds.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - _BITS}) & 63 as int))")).alias("bits"))
    bits = np.zeros(2 ** (_BITS - 6), np.int64)
    for row in table.toLocalIterator():
        bits[row["word"]] = row["bits"]
    bits_of = docs.sparkSession.sparkContext.broadcast(bits.view(np.uint64))
    row = F.struct(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"))
    hits = docs.select(row, text_column).mapInArrow(_hits(bits_of, short_sizes), f"id {key}, {fields}")
    wanted = seeds.select("seed", F.col("id").alias("item"), F.col("n_words").alias("item_words"), F.col("around").alias("item_around"))
    verified = hits.drop("n_words").join(wanted, "seed").mapInArrow(_verify, f"id {key}, item long, first_word long, equal_words long")
    best = verified.groupBy("id", "item").agg(F.max(F.struct("equal_words", (-F.col("first_word")).alias("first"))).alias("best"))
    return best.select(
        F.col("id.id").alias(id_column), F.col("item").alias(item_column), (-F.col("best.first")).alias("first_word"), "best.equal_words"
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", least_words: int = SHORTEST) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, unchanged.

    Benchmark texts of fewer than ``least_words`` words are no reason to drop a document: a
    word or a short phrase stands in many that never saw the benchmark.
    """
    rows = numbered(docs)
    benchmark = benchmark.where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= least_words)
    found = find_benchmark_passages(rows.select("row", F.col("doc")[text_column].alias("text")), benchmark, id_column="row")
    return rows.join(found.select("row"), "row", "left_anti").select("doc.*")


def run_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_passages(docs, benchmark)
