"""Removal of long passages that occur more than once, over compacted word k-mers.

In a De Bruijn graph of a corpus every window of ``WINDOW`` words is an edge, and a
passage that occurs twice is a path of edges with two sources each.  The graph is
never held edge by edge:

* Neighbouring windows whose least k-mer of ``SEED`` words is the same one form a
  *path*, which never holds a window twice.  Equal windows have equal least k-mers, so repeats can be looked for
  among the paths of one k-mer, and there is one path for about fourteen windows.
* A path that is the same from end to end in several places does not branch:
  all its windows repeat, which one count shows.
* A path whose k-mer occurs in other surroundings too may branch.  Such paths, and
  one source of each path they may share a window with, are opened again in the
  texts at their coordinates, and their windows are counted singly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.components import numbered, stored
from corvid.llm.words import byte_codes, hash_windows, hash_words, mix, slide_minimum, text_pieces, window_rows, word_starts

WINDOW = 35
SEED = 8


def _paths(window: int, seed: int):
    """(seed k-mer, hash of the path, document, first word, windows) per path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = byte_codes()
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                starts, row_words = word_starts(data, offsets)
                at, rows = window_rows(row_words, window)
                if not len(at):
                    continue
                words = hash_words(data, starts, codes)
                edges = hash_windows(words, window)[at]
                kmers = hash_windows(words, seed)
                least = slide_minimum(kmers, window - seed + 1)[at]
                heads = np.flatnonzero(np.diff(least, prepend=-1))
                sizes = np.diff(heads, append=len(at))
                place = np.arange(len(at)) - np.repeat(heads, sizes)
                paths = mix(np.add.reduceat(edges * (2 * place + 1).astype(np.uint64), heads) + sizes.astype(np.uint64))
                ids = batch.column(0).slice(first, end - first).take(pa.array(rows[heads]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kmers[least[heads]].view(np.int64)), pa.array(paths.view(np.int64)), ids,
                     pa.array((at[heads] - row_words[rows[heads]]).astype(np.int32)), pa.array(sizes.astype(np.int32))],
                    names=["seed", "path", "id", "start", "size"],
                )

    return run


def _open_paths(window: int):
    """The single windows of the listed paths: hash, weight, document, first word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = byte_codes()
        for batch in batches:
            lists = batch.column("paths")
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            paths = lists.flatten()
            begin, size, sources = (paths.field(name).to_numpy(zero_copy_only=False) for name in ("start", "size", "sources"))
            for first, end, data, offsets in text_pieces(batch.column("text")):
                starts, row_words = word_starts(data, offsets)
                edges = hash_windows(hash_words(data, starts, codes), window)
                part = slice(bounds[first], bounds[end])
                rows = np.repeat(np.arange(end - first), np.diff(bounds[first : end + 1]))
                sizes = size[part]
                inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                start = np.repeat(begin[part], sizes) + inner
                rows = np.repeat(rows, sizes)
                ids = batch.column("id").slice(first, end - first).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edges[row_words[rows] + start].view(np.int64)), pa.array(np.repeat(sources[part], sizes)),
                     ids, pa.array(start.astype(np.int32))],
                    names=["edge", "sources", "id", "start"],
                )

    return run


def _without_spans(window: int):
    """Texts without the words that the listed windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                counts.append(len(words))
                if spans.is_valid and len(spans):
                    change = np.zeros(len(words) + 1, np.int32)
                    begin, size = (spans.values.field(name).to_numpy(zero_copy_only=False) for name in ("start", "size"))
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + size + window - 1, -1)
                    clear = np.cumsum(change[:-1]) == 0
                    words = [word for word, keep in zip(words, clear.tolist()) if keep]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            digests = [hashlib.sha256(text).hexdigest() for text in texts]
            kept = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), kept, pa.array(digests, pa.string())],
                names=["id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    return run


def repeated_windows(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Coordinates of all windows that occur again: ``id``, ``start`` (first word) and
    ``size`` (so many windows follow one another), from columns ``id`` and ``text``."""
    paths = docs.select("id", "text").mapInArrow(_paths(window, seed), "seed long, path long, id long, start int, size int")
    again = paths.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    shared = stored(paths.join(again, "seed"), "paths")
    kinds = shared.groupBy("seed", "path").agg(
        F.count("*").alias("sources"), F.min(F.struct("id", "start", "size")).alias("source")
    )
    whole = shared.join(kinds.where("sources > 1").select("seed", "path"), ["seed", "path"]).select("id", "start", "size")
    branching = kinds.groupBy("seed").agg(F.min("sources").alias("fewest")).where("fewest = 1").select("seed")
    opened = (
        kinds.join(branching, "seed")
        .groupBy("source.id")
        .agg(F.collect_list(F.struct("source.start", "source.size", F.least("sources", F.lit(2)).alias("sources"))).alias("paths"))
    )
    windows = stored(
        docs.join(opened, "id").select("id", "text", "paths").mapInArrow(_open_paths(window), "edge long, sources long, id long, start int"),
        "windows",
    )
    repeated = windows.groupBy("edge").agg(F.sum("sources").alias("n")).where("n > 1").select("edge")
    single = windows.where("sources = 1").join(repeated, "edge").select("id", "start", F.lit(1).alias("size"))
    return whole.unionAll(single)


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW
) -> DataFrame:
    """Cut out every word that lies in a window of ``window`` words occurring twice.

    A second occurrence may be in the same document, and windows are judged on
    the texts as given, so no copy of a repeated passage stays.  Words are runs of
    non-space characters, compared as they are.  Returns per input row: the id,
    ``n_words``, ``n_removed``, ``kept_text`` (remaining words joined by one space) and
    ``kept_sha256`` of that text.  Null, empty and blank texts give no words and the
    empty text.  Ids may be null or come again.
    """
    rows = numbered(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")))
    found = repeated_windows(rows.select(F.col("row").alias("id"), "doc.text"), window)
    spans = found.groupBy(F.col("id").alias("row")).agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    cut = rows.join(spans, "row", "left").select("doc.id", "doc.text", "spans").mapInArrow(
        _without_spans(window), "id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    )
    return cut.withColumnRenamed("id", id_column)


def run_remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and digests of ``documents`` after removing repeated passages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
