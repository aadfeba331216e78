"""Near-duplicate embeddings by product quantisation with inverted lists.

Vectors of length one are assigned to the nearest of a few coarse centres, and the
rest of each vector is stored as one code per subspace.  A query looks its
subspaces up in tables of distances and adds them; candidates are compared exactly.

Two vectors of cosine c are at most r = sqrt(2 - 2 c) apart.  A partner's approximate
distance is therefore at most r plus the error of its code, which is stored with it,
so the codes lose nothing.  A partner in another list lies across the border between
the two, so one of both is within r / 2 of it, and that one asks the other's list.  No
link is lost.

Equal vectors are one vector with a count.  A list meets those that ask it in one group;
only lists or visitors too many for a task's memory are cut into blocks, so a vector is
moved about once per list that it asks.  A group returns sums and links that connect what
is similar, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.components import connected_components, stored

#: Vectors that centres and codes are fitted on (about; picked by a hash).
TRAINING_VECTORS = 10_000
#: At most 64, as a vector notes the lists that it asks in one integer.
CENTRES = 64
SUBSPACES = 8
CODES = 64
#: Numbers in the vectors of either side of a group (32 MB).
BLOCK_VALUES = 4_000_000
#: Queries and members whose distances are looked up at once, so that they stay in the cache.
TILE = (256, 1_024)


@dataclass
class VectorIndex:
    """Coarse centres, and per subspace the code vectors of what they leave."""

    centres: np.ndarray
    codebooks: list[np.ndarray]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and code error of each vector."""
        lists = _nearest(vectors, self.centres)
        rest = vectors - self.centres[lists]
        parts = np.array_split(rest, len(self.codebooks), axis=1)
        codes = np.stack([_nearest(part, book) for part, book in zip(parts, self.codebooks)], axis=1)
        error = sum(((part - book[codes[:, i]]) ** 2).sum(1) for i, (part, book) in enumerate(zip(parts, self.codebooks)))
        return lists, codes, np.sqrt(error)

    def near_lists(self, vectors: np.ndarray, lists: np.ndarray, radius: float) -> np.ndarray:
        """Which other lists each vector asks for partners within ``radius``.

        Two partners in different lists have the border between them, so one of them is
        within half the radius of it.  That one asks the other's list; if both are,
        both ask.
        """
        squares = _squares(vectors, self.centres)
        own = squares[np.arange(len(vectors)), lists]
        apart = np.sqrt(_squares(self.centres, self.centres))[lists]
        near = squares - own[:, None] <= radius * apart + 1e-9
        near[np.arange(len(vectors)), lists] = False
        return near

    def within(self, queries: np.ndarray, where: int, codes: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Queries and coded vectors of one list whose table-lookup distance is at most the
        ``reach`` of the latter."""
        parts = np.array_split(queries - self.centres[where], len(self.codebooks), axis=1)
        tables = [np.ascontiguousarray(_squares(book, part), np.float32) for part, book in zip(parts, self.codebooks)]
        found, most = [], (reach**2).astype(np.float32)[:, None]
        for start in range(0, len(codes), TILE[1]):
            tile = slice(start, start + TILE[1])
            total = tables[0][codes[tile, 0]]
            for i, table in enumerate(tables[1:], 1):
                total += table[codes[tile, i]]
            member, query = np.nonzero(total <= most[tile])
            found.append((query, member + start))
        return tuple(np.concatenate(side) for side in zip(*found))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def _nearest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _squares(a, b).argmin(1)


def _means(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centres by k-means, started from vectors spread over the sample."""
    centres = np.unique(vectors, axis=0)
    centres = centres[np.random.default_rng(5).permutation(len(centres))[:count]]
    for _ in range(rounds):
        lists = _nearest(vectors, centres)
        sizes = np.bincount(lists, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, lists, vectors)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def fit_vector_index(sample: np.ndarray) -> VectorIndex:
    """Centres and codebooks from a sample of unit vectors (at least one)."""
    centres = _means(sample, CENTRES)
    rest = sample - centres[_nearest(sample, centres)]
    return VectorIndex(centres, [_means(part, CODES) for part in np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _place(index_of, radius: float):
    """Each vector with its list, its codes and the other lists that it has to ask, as an
    array and as the bits of a number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = index_of.value
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _matrix(batch.column("unit"))
            lists, codes, error = index.encode(unit)
            asked = index.near_lists(unit, lists, radius)
            bits = (asked.astype(np.uint64) << np.arange(asked.shape[1], dtype=np.uint64)).sum(1, dtype=np.uint64).view(np.int64)
            ends = np.concatenate([[0], asked.sum(1).cumsum()]).astype(np.int32)
            asks = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(asked)[1].astype(np.int32)))
            steps = pa.array(np.arange(len(unit) + 1, dtype=np.int32) * codes.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), batch.column("unit"), pa.array(lists.astype(np.int32)),
                 pa.ListArray.from_arrays(steps, pa.array(codes.astype(np.int32).ravel())), pa.array(error), asks, pa.array(bits)],
                names=["id", "copies", "unit", "home", "codes", "error", "asks", "bits"],
            )

    return run


def _compare(index_of, least: float, radius: float):
    """Partners (with copies) of the queries and members of a list, and links that connect them."""

    def run(key: tuple[pa.Scalar, ...], members: pa.Table, queries: pa.Table) -> pa.Table:
        index, where = index_of.value, key[0].as_py()
        partners = {"id": [], "partners": [], "other": []}

        def add(ids: np.ndarray, counts: np.ndarray, others: np.ndarray | None = None) -> None:
            partners["id"].append(pa.array(ids, pa.int64()))
            partners["partners"].append(pa.array(counts, pa.int64()))
            partners["other"].append(pa.nulls(len(ids), pa.int64()) if others is None else pa.array(others, pa.int64()))

        if members.num_rows and queries.num_rows:
            ids, copies, error, bits = (members[name].to_numpy() for name in ("id", "copies", "error", "bits"))
            unit, codes = _matrix(members["unit"].combine_chunks()), _matrix(members["codes"].combine_chunks())
            asking, asking_copies, home = (queries[name].to_numpy() for name in ("id", "copies", "home"))
            wanted = _matrix(queries["unit"].combine_chunks())
            hosts, first = np.zeros(len(ids), np.int64), np.full(len(ids), -1)
            for start in range(0, len(asking), TILE[0]):
                q, m = index.within(wanted[start : start + TILE[0]], where, codes, radius + error + 1e-4)
                q += start
                # If both of two partners ask, the pair counts where the one of the lower list does.
                twice = (home[q] > where) & (bits.view(np.uint64)[m] >> home[q].astype(np.uint64) & np.uint64(1) == 1)
                q, m = (side[~twice & (asking[q] != ids[m])] for side in (q, m))
                right = [np.einsum("ij,ij->i", wanted[q[i : i + 20_000]], unit[m[i : i + 20_000]]) >= least for i in range(0, len(q), 20_000)]
                if not right:
                    continue
                q, m = (side[np.concatenate(right)] for side in (q, m))
                counts = np.bincount(q - start, weights=copies[m], minlength=1).astype(np.int64)
                add(asking[start : start + len(counts)][counts > 0], counts[counts > 0])
                # Members ask within their list themselves, but not the lists of visitors.
                guests = home[q] != where
                hosts += np.bincount(m[guests], weights=asking_copies[q[guests]], minlength=len(ids)).astype(np.int64)
                # All partners of a member are connected through the first one.
                new, at = np.unique(m, return_index=True)
                first[new] = np.where(first[new] < 0, q[at], first[new])
                a, b = np.divmod(np.unique(q * len(asking) + first[m]), len(asking))
                add(asking[a[a != b]], np.zeros((a != b).sum()), asking[b[a != b]])
            add(ids[hosts > 0], hosts[hosts > 0])
            add(ids[first >= 0], np.zeros((first >= 0).sum()), asking[first[first >= 0]])
        return pa.table({name: pa.chunked_array(parts, pa.int64()) for name, parts in partners.items()})

    return run


def list_groups(placed: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """Members of each list and those that ask it, itself included, in groups ``list, a, b``
    of at most about ``block`` rows a side, in which each member meets each query once."""
    dealt = placed.withColumn("hash", F.xxhash64("id"))
    visits = dealt.select(F.explode(F.array_append("asks", F.col("home"))).alias("list"), "home", "hash", "id", "copies", "unit")
    counts = visits.groupBy("list").agg(F.ceil(F.count_if(F.col("list") == F.col("home")) / block).alias("m"), F.ceil(F.count("*") / block).alias("q"))
    counts = F.broadcast(stored(counts, "list-sizes"))  # one row per centre

    def each(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    members = dealt.withColumnRenamed("home", "list").join(counts, "list").select(
        "list", F.pmod("hash", "m").alias("a"), each("q").alias("b"), "id", "copies", "unit", "codes", "error", "bits"
    )
    queries = visits.join(counts.where("m > 0"), "list").select("list", each("m").alias("a"), F.pmod("hash", "q").alias("b"), "id", "copies", "unit", "home")
    return members, queries.toDF(*queries.columns)  # columns of their own, as both sides come from one table


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one in double precision; null where there is no direction."""
    for batch in batches:
        units = []
        for vector in batch.column(1):
            values = np.array(vector.as_py() or [], dtype=float)
            top = np.abs(values).max() if len(values) and np.isfinite(values).all() else 0
            units.append((values / top) / np.linalg.norm(values / top) if top else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.list_(pa.float64()))], names=["id", "unit"])


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least_cosine: float = 0.95) -> DataFrame:
    """Per vector ``n_links`` (others with a cosine of at least ``least_cosine``),
    ``component_id`` (least id reachable over links, its own included) and ``kept``.

    Null, empty and zero vectors and those with null or non-finite components link
    with nothing.  Vectors of different length are never compared.  Ids must be
    distinct and not null.
    """
    spark = vectors.sparkSession
    units = stored(vectors.select(F.col(id_column).cast("long").alias("id"), vector_column).mapInArrow(_normalise, "id long, unit array<double>"), "units")
    classes = stored(units.where("unit is not null").groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes")
    radius = math.sqrt(max(0.0, 2 - 2 * least_cosine))
    results = []
    sizes = {row["size"]: row["n"] for row in classes.groupBy(F.size("unit").alias("size")).agg(F.count("*").alias("n")).collect()}
    for size, n in sizes.items():
        own = classes.where(F.size("unit") == size)
        share = min(1.0, TRAINING_VECTORS / n) * 1_000_000
        sample = own.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("unit").toPandas()["unit"]
        sample = np.stack(sample) if len(sample) else np.stack(own.select("unit").limit(1).toPandas()["unit"])
        index_of = spark.sparkContext.broadcast(fit_vector_index(sample))
        placed = own.mapInArrow(_place(index_of, radius), "id long, copies long, unit array<double>, home int, codes array<int>, error double, asks array<int>, bits long")
        placed = stored(placed, "lists")
        members, queries = list_groups(placed, max(1, BLOCK_VALUES // size))
        pairs = members.groupBy("list", "a", "b").cogroup(queries.groupBy("list", "a", "b"))
        results.append(stored(pairs.applyInArrow(_compare(index_of, least_cosine, radius), "id long, partners long, other long"), "partners"))
    found = results[0] if results else spark.createDataFrame([], "id long, partners long, other long")
    for more in results[1:]:
        found = found.unionAll(more)
    partners = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    components = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = (
        classes.withColumnRenamed("id", "first_id")
        .join(partners, F.col("first_id") == F.col("id"), "left").drop("id")
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select("unit", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    )
    component = F.coalesce("component_id", "id")
    return units.join(known, "unit", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def run_near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
