"""Near-duplicate documents by an inverted join over MinHash coordinates.

A document is the set of its word shingles.  Its signature holds, for each of
``COORDINATES`` hash functions, the least hash in the set; two sets agree in a
coordinate with a chance equal to their Jaccard similarity.  Documents are
posted under the coordinate values they have, and pairs that agree in at least
``MATCHES`` coordinates are confirmed on the full sets.

* Equal sets become one document first, however many copies there are.
* Two documents with ``MATCHES`` values in common share one among the
  ``COORDINATES - MATCHES + 1`` rarest of each, so only those are posted
  (the prefix) and values that no other document has are skipped.  What a very
  common passage contributes is a frequent value, which few documents post.
* A pair that meets under several values is merged under the first of them only.
* A long posting list is cut into blocks, and each pair of blocks is one piece of
  work.  Pairs are counted inside the task; what leaves it is one row per
  document, never one per pair.

With 16 coordinates and 5 matches, a pair at the threshold of 0.8 is missed with a
chance of 3 in a million, more similar pairs less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.components import connected_components, numbered, stored
from corvid.llm.words import byte_codes, hash_windows, hash_words, mix, text_pieces, window_rows, word_starts

COORDINATES = 16
MATCHES = 5
#: Documents of a posting list that are compared with each other at once.
BLOCK = 512
#: Columns of the membership table that are multiplied at once.
_COLUMNS = 4096

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z read as a-z.  A text
    with fewer words is one shingle; one without words has none."""
    codes = byte_codes(fold_case=True)
    for first, end, data, offsets in text_pieces(texts):
        starts, row_words = word_starts(data, offsets)
        hashes = hash_words(data, starts, codes)
        windows = hash_windows(hashes, shingle_words)
        for row in range(end - first):
            a, b = row_words[row], row_words[row + 1]
            if b - a >= shingle_words:
                yield np.unique(windows[a : b - shingle_words + 1])
            elif b > a:
                yield mix(np.array([(hashes[a:b] * np.arange(3, 2 * (b - a) + 3, 2, dtype=np.uint64)).sum() + np.uint64(b - a)]))
            else:
                yield np.zeros(0, np.uint64)


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for members in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(members))
                if len(members):
                    spread = mix(members)
                    keys.append((spread.sum(), mix(spread).sum()))
                    signatures.append(np.array([mix(members ^ seed).min() for seed in _SEEDS]))
                else:
                    keys.append((0, 0))
                    signatures.append(np.zeros(COORDINATES, np.uint64))
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            flat = np.concatenate([*signatures, np.zeros(0, np.uint64)]).view(np.int64)
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=["doc", "n_shingles", "key1", "key2", "signature"],
            )

    return run


def _list_parts(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Offsets from 0 and the values of a list column."""
    offsets = column.offsets.to_numpy(zero_copy_only=False)
    return offsets - offsets[0], column.flatten()


def _agreeing(signatures: np.ndarray, posted: np.ndarray, coordinate: int, blocks: np.ndarray, crossing: bool) -> np.ndarray:
    """Which pairs (row < column) have enough matches and are to be merged under
    ``coordinate``, the first in which both are posted with the same value."""
    n = len(signatures)
    matches = np.zeros((n, n), np.int8)
    earlier = np.zeros((n, n), bool)
    for k in range(signatures.shape[1]):
        same = signatures[:, k, None] == signatures[None, :, k]
        matches += same
        if k < coordinate:
            bit = (posted >> k) & 1 == 1
            earlier |= same & bit[:, None] & bit[None, :]
    wanted = np.triu((matches >= MATCHES) & ~earlier, 1)
    if crossing:
        wanted &= blocks[:, None] != blocks[None, :]
    return wanted


def _posting_arrays(batch: pa.RecordBatch):
    """(row, offsets slice, ids, signatures, posted, blocks) per posting list."""
    offsets, members = _list_parts(batch.column("members"))
    ids, posted, blocks = (members.field(name).to_numpy(zero_copy_only=False) for name in ("id", "posted", "block"))
    signatures = members.field("signature").flatten().to_numpy(zero_copy_only=False).reshape(-1, COORDINATES)
    for row in range(batch.num_rows):
        part = slice(offsets[row], offsets[row + 1])
        yield row, part, ids[part], signatures[part], posted[part], blocks[part]


def _worth_checking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each posting list that have a partner to be confirmed there."""
    for batch in batches:
        lists, ids = [], []
        keys = zip(*(batch.column(name).to_pylist() for name in ("coordinate", "value", "left", "right")))
        for (row, _, docs, signatures, posted, blocks), (coordinate, value, left, right) in zip(_posting_arrays(batch), keys):
            wanted = _agreeing(signatures, posted, coordinate, blocks, left != right)
            found = docs[wanted.any(0) | wanted.any(1)]
            ids.append(found)
            lists.extend([(coordinate, value, left, right)] * len(found))
        columns = list(zip(*lists)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([*ids, np.zeros(0, np.int64)]), pa.int64()), pa.array(columns[0], pa.int32()),
             pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int32())],
            names=["id", "coordinate", "value", "left", "right"],
        )


def _with_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = batch.schema.get_field_index("text")
            sets = list(shingle_sets(batch.column(index), shingle_words))
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            yield batch.set_column(index, "shingles", pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))

    return run


def shared_counts(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sizes of the pairwise intersections of n sets, as an n x n table.  Members
    that only one set has are left out, the others are multiplied in strips."""
    n = len(offsets) - 1
    _, number, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    shared = counts[number] > 1
    number = (np.cumsum(counts > 1) - 1)[number[shared]]
    owner = owner[shared]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    total = np.zeros((n, n), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, _COLUMNS):
        a, b = np.searchsorted(number, (start, start + _COLUMNS))
        table = np.zeros((n, min(_COLUMNS, number[b - 1] - start + 1)), np.float32)
        table[owner[a:b], number[a:b] - start] = 1
        total += table @ table.T
    return total.astype(np.int64)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """(member, root) rows that connect what a symmetric link table connects."""
    rows, left = [], linked.any(1)
    while left.any():
        root = int(left.argmax())
        reached = np.zeros(len(linked), bool)
        reached[root] = True
        front = reached.copy()
        while front.any():
            front = linked[front].any(0) & ~reached
            reached |= front
        left &= ~reached
        rows += [(int(i), root) for i in np.flatnonzero(reached) if i != root]
    return rows


def _confirmed(percent: int):
    """Links between the documents of a posting list that their full sets confirm."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            lists, members = _list_parts(batch.column("members"))
            all_ids = members.field("id").to_numpy(zero_copy_only=False)
            set_offsets, shingles = _list_parts(members.field("shingles"))
            shingles = shingles.to_numpy(zero_copy_only=False)
            for first, end in zip(lists[:-1], lists[1:]):
                ids, offsets = all_ids[first:end], set_offsets[first : end + 1]
                common = shared_counts(shingles[offsets[0] : offsets[-1]], offsets - offsets[0])
                sizes = np.diff(offsets)
                linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
                np.fill_diagonal(linked, False)
                for i, root in spanning_links(linked):
                    a.append(ids[i])
                    b.append(ids[root])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _links(sets: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar documents among ``sets`` (one row per
    different set: id, signature), confirmed on the texts in ``docs`` (id, text)."""
    postings = sets.select("id", F.posexplode("signature").alias("coordinate", "value"))
    frequent = postings.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    # Per document the values that others have too, rarest first; those before
    # them in the prefix are its own alone.
    prefix = (
        postings.join(frequent, ["coordinate", "value"])
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "coordinate", "value"))).alias("shared"))
        .withColumn("kept", F.lit(1 - MATCHES) + F.size("shared"))
        .where("kept > 0")
        .select("id", F.slice("shared", 1, F.col("kept")).alias("shared"))
        .withColumn("posted", F.expr("aggregate(shared, 0, (bits, x) -> bits | shiftleft(1, x.coordinate))"))
    )
    member = F.struct("id", "signature", "posted", "block").alias("member")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    lists = (
        prefix.join(sets.select("id", "signature"), "id")
        .select("id", "signature", "posted", F.explode("shared").alias("at"))
        .select("id", "signature", "posted", "at.*")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("coordinate", "value", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), member)
        .groupBy("coordinate", "value", "left", "right")
        .agg(F.collect_list("member").alias("members"))
        .where(F.size("members") > 1)
    )
    wanted = lists.mapInArrow(_worth_checking, "id long, coordinate int, value long, left int, right int")
    places = wanted.groupBy("id").agg(F.collect_list(F.struct("coordinate", "value", "left", "right")).alias("places"))
    with_text = places.join(docs.select("id", "text"), "id").select("id", "places", "text")
    place = "array<struct<coordinate:int,value:long,left:int,right:int>>"
    with_sets = with_text.mapInArrow(_with_sets(shingle_words), f"id long, places {place}, shingles array<long>")
    groups = (
        with_sets.select("id", "shingles", F.explode("places").alias("place"))
        .groupBy("place")
        .agg(F.collect_list(F.struct("id", "shingles")).alias("members"))
    )
    return groups.mapInArrow(_confirmed(percent), "a long, b long")


def _grouped(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``near_duplicates`` with the number of each row, from ``row``, ``id`` and ``text``."""
    # In the order in which the documents of a group are preferred.
    doc = F.struct(F.col("id").isNull().alias("no_id"), "id", "row").alias("doc")
    sets = stored(
        rows.select(doc, "text").mapInArrow(
            _signatures(shingle_words),
            "doc struct<no_id:boolean,id:long,row:long>, n_shingles long, key1 long, key2 long, signature array<long>",
        ),
        "signatures",
    )
    same = ["n_shingles", "key1", "key2"]
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc").alias("first"))
    firsts = sets.select(F.col("doc.row").alias("id"), "signature").join(classes.select(F.col("first.row").alias("id")), "id", "left_semi")
    components = connected_components(_links(firsts, rows.select(F.col("row").alias("id"), "text"), shingle_words, percent))
    heads = (
        components.join(classes.select("first", F.col("first.row").alias("node")), "node")
        .groupBy("component")
        .agg(F.min("first").alias("head"))
    )
    linked = components.join(heads, "component").select("node", "head")
    members = classes.join(linked, F.col("first.row") == F.col("node"), "left").select(*same, F.coalesce("head", "first").alias("head"))
    return sets.join(members, same, "left").select(
        "doc.row",
        "doc.id",
        "n_shingles",
        F.coalesce("head.id", "doc.id").alias("component_id"),
        F.coalesce(F.col("head.row") == F.col("doc.row"), F.lit(True)).alias("kept"),
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group the documents whose shingle sets are similar, directly or through others.

    Returns one row per input row: the id, ``n_shingles`` (size of its set),
    ``component_id`` (least id reachable over links, its own included) and
    ``kept`` (true for one row of each group, which has that least id).  Two documents
    are linked when their intersection is at least ``percent`` hundredths of their
    union.  A text of fewer than ``shingle_words`` words is one shingle.  Null, empty
    and blank texts have no shingles and no links.  Ids may be null or come again; a
    group in which no row has an id has a null component.
    """
    rows = numbered(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))).select("row", "doc.*")
    return _grouped(rows, shingle_words, percent).drop("row").withColumnRenamed("id", id_column)


def without_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """The rows that ``near_duplicates`` keeps, unchanged."""
    rows = numbered(docs)
    read = rows.select("row", F.col("doc")[id_column].cast("long").alias("id"), F.col("doc")[text_column].alias("text"))
    copies = _grouped(read, shingle_words, percent).where("not kept").select("row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def run_near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among ``documents`` by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)
