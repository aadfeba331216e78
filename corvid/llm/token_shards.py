"""Token sequences in training order, in binary files of fixed stride.

Documents are tokenised and packed into sequences of equal length.  A keyed
Feistel network permutes the sequence numbers: it is a bijection on a power of
four, and numbers that land beyond the last sequence walk on until they are inside.
So every sequence has its place in a global shuffle without any sort by random
keys, and the same key gives the same order again.

Shard k holds places k * ``per_shard`` onwards, each ``length`` little-endian 16-bit
ids.  The sequence at place p starts at byte (p mod ``per_shard``) * ``length`` * 2 of
shard p div ``per_shard``, which is all a reader needs to resume anywhere.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.components import stored
from corvid.llm.words import mix
from corvid.session import work_path

LENGTH = 1024
PER_SHARD = 8192
ROUNDS = 4
#: Token ids leave a third to a half of their bits unused, so what is stored or sent
#: on the way to the shards is packed at this Zstandard level.
PACKING_LEVEL = 9
#: Splits text into stretches that byte pairs are merged within.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The place of each number below ``count`` in the order that ``key`` stands for."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.uint64(key) + np.arange(1, ROUNDS + 1, dtype=np.uint64))
    places = numbers.astype(np.uint64)
    walking = np.ones(len(places), bool)
    while walking.any():
        left, right = places[walking] >> half, places[walking] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right ^ round_key) & mask)
        places[walking] = (left << half) | right
        walking = places >= np.uint64(count)
    return places.astype(np.int64)


def _pack(ranks_file: str, length: int):
    """Sequences of each task's documents, an end mark after each document and to
    fill the last sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        with open(ranks_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        end = len(ranks)
        encode = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        task, number, rest = TaskContext.get().partitionId(), 0, np.zeros(0, np.uint16)

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            sequences = [row.tobytes() for row in tokens.astype("<u2").reshape(-1, length)]
            numbers = np.arange(number, number + len(sequences))
            number += len(sequences)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(sequences), task, np.int32)), pa.array(numbers), pa.array(sequences, pa.binary())], names=["task", "number", "tokens"]
            )

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                texts = batch.column(0).slice(first, 500).to_pylist()
                rest = np.concatenate([rest, *[np.array([*encode(text), end], np.uint16) for text in texts if text]])
                full = len(rest) // length * length
                yield rows(rest[:full])
                rest = rest[full:]
        if len(rest):
            yield rows(np.pad(rest, (0, length - len(rest)), constant_values=end))

    return run


def _place(first_of: dict[int, int], count: int, key: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=PACKING_LEVEL)
        for batch in batches:
            firsts = np.array([first_of[task] for task in batch.column("task").to_pylist()], np.int64)
            places = permute(firsts + batch.column("number").to_numpy(), count, key)
            packed = pa.array([codec.compress(tokens.as_buffer(), asbytes=True) for tokens in batch.column("tokens")], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(places), packed], names=["place", "packed"])

    return run


def _write(folder: str, per_shard: int, length: int):
    """Write each shard of a sorted partition under a name of its own first, so that a
    repeated task replaces whole files only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        codec = pa.Codec("zstd")
        files, root = fs.FileSystem.from_uri(folder)
        shard, count, stream, draft, done = -1, 0, None, "", []

        def finish() -> None:
            if stream is not None:
                stream.close()
                name = f"shard-{shard:08d}.bin"
                files.move(draft, f"{root}/{name}")
                done.append({"shard": shard, "file": f"{folder}/{name}", "first_place": shard * per_shard, "n_sequences": count})

        for batch in batches:
            for place, packed in zip(batch.column("place").to_pylist(), batch.column("packed")):
                if place // per_shard != shard:
                    finish()
                    shard, count = place // per_shard, 0
                    draft = f"{root}/.{shard}-{uuid.uuid4().hex}"
                    stream = files.open_output_stream(draft)
                stream.write(codec.decompress(packed.as_buffer(), 2 * length))
                count += 1
        finish()
        schema = pa.schema([("shard", pa.int64()), ("file", pa.string()), ("first_place", pa.int64()), ("n_sequences", pa.int64())])
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    return run


def write_token_shards(
    docs: DataFrame, folder: str, ranks_file: str, text_column: str = "text", length: int = LENGTH, per_shard: int = PER_SHARD, key: int = 1
) -> DataFrame:
    """Write the shards into the new folder ``folder``, which all executors must reach,
    and return one row per file: ``shard``, ``file``, ``first_place``, ``n_sequences``.

    ``ranks_file`` is a byte-pair vocabulary of at most 65,535 tokens; the number
    after the last one ends a document.  Null and empty texts are left out.  Without
    any text there are no files.
    """
    from pyarrow import fs

    sequences = docs.select(text_column).mapInArrow(_pack(ranks_file, length), "task int, number long, tokens binary")
    level = {"compression": "zstd", "parquet.compression.codec.zstd.level": str(PACKING_LEVEL)}
    sequences = stored(sequences, "sequences", **level)
    first_of, count = {}, 0
    for row in sequences.groupBy("task").agg(F.count("*").alias("n")).orderBy("task").collect():
        first_of[row["task"]] = count
        count += row["n"]
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    placed = sequences.mapInArrow(_place(first_of, count, key), "place long, packed binary")
    shards = max(1, -(-count // per_shard))
    ordered = placed.repartitionById(shards, F.expr(f"cast(place div {per_shard} as int)")).sortWithinPartitions("place")
    return ordered.mapInArrow(_write(folder, per_shard, length), "shard long, file string, first_place long, n_sequences long")


def run_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of all ``documents`` in the shared folder."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    written = write_token_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), work_path(spark, "shards"), ranks_file)
    return stored(written, "shard-list")
