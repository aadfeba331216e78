"""Language identification by known words, backing off to character n-grams.

A text's words vote with their log frequency in each language.  A word that the
model does not know is looked at through its character n-grams, the longest ones
first: as soon as some n-grams of a length are known, their mean log frequency
stands for the word.  The model is a table of bounded size: the ``WORDS`` most
frequent words and, for each length up to ``LONGEST``, the ``GRAMS`` most frequent
n-grams of a bounded sample of labelled documents.  It goes to every task, and
texts are neither shuffled nor joined.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.components import stored

#: Labelled documents to learn from, per language (about; picked by a hash of the id).
DOCUMENTS_PER_LANGUAGE = 2_000
WORDS = 50_000
GRAMS = 20_000
LONGEST = 4
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")
#: Unknown words remembered by a task before it starts anew.
_REMEMBERED = 200_000


def _grams(word: str, size: int) -> list[str]:
    """The n-grams of a word between two boundary marks."""
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (size 0) and n-grams (size n) per language, summed up per batch."""
    for batch in batches:
        words: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words.update((lang, word) for word in _WORD.findall(text.lower()))
        terms: Counter = Counter()
        for (lang, word), n in words.items():
            terms[lang, 0, word] += n
            for size in range(1, LONGEST + 1):
                for gram in _grams(word, size):
                    terms[lang, size, gram] += n
        langs, sizes, names = zip(*terms) if terms else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(sizes, pa.int32()), pa.array(names, pa.string()), pa.array(terms.values(), pa.int64())],
            names=["lang", "size", "term", "n"],
        )


@dataclass
class LanguageModel:
    """Log frequencies by language of words (``tables[0]``) and n-grams (``tables[n]``)."""

    languages: list[str]
    terms: list[dict[str, int]]
    tables: list[np.ndarray]

    def scorer(self) -> "_WordScores":
        return _WordScores(self)


class _WordScores(dict):
    """Row of ``scores`` for each word; an unknown word gets its row when first met."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.terms[0])
        self.model = model
        self.scores = np.zeros((len(self) + 1024, len(model.languages)))
        self.scores[: len(self)] = model.tables[0]

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        for size in range(LONGEST, 0, -1):
            known = self.model.terms[size]
            found = [known[gram] for gram in _grams(word, size) if gram in known]
            if found:
                self.scores[row] = self.model.tables[size][found].mean(0)
                break
        self[word] = row
        return row


def fit_language_model(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", id_column: str = "doc_id") -> LanguageModel:
    """Learn from labelled documents; rows without a label or text are left out."""
    rows = docs.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"), F.col(id_column).alias("id")).where(
        "lang is not null and text is not null"
    )
    sizes = {row["lang"]: row["n"] for row in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, DOCUMENTS_PER_LANGUAGE / n)]) if sizes else None
    if shares is None:
        return LanguageModel([], [{} for _ in range(LONGEST + 1)], [np.zeros((0, 0))] * (LONGEST + 1))
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    counts = picked.select("lang", "text").mapInArrow(_count_terms, "lang string, size int, term string, n long")
    counts = stored(counts.groupBy("size", "term", "lang").agg(F.sum("n").alias("n")), "terms")
    languages = sorted(sizes)
    terms, tables = [], []
    for size in range(LONGEST + 1):
        top = (
            counts.where(F.col("size") == size)
            .groupBy("term")
            .agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
            .orderBy(F.desc("total"), "term")
            .limit(GRAMS if size else WORDS)
            .collect()
        )
        table = np.array([[row["by_lang"].get(lang, 0) for lang in languages] for row in top], float).reshape(-1, len(languages))
        terms.append({row["term"]: i for i, row in enumerate(top)})
        tables.append(np.log((table + 0.5) / (table.sum(0) + 0.5 * (len(top) + 1))))
    return LanguageModel(languages, terms, tables)


class _Identifier:
    """Language and score of one text after another."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.seen = model.scorer()

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall((text or "").lower())
        if not self.model.languages or not any(any(map(str.isalpha, word)) for word in words):
            return UNKNOWN, 0.0
        if len(self.seen) > len(self.model.terms[0]) + _REMEMBERED:
            self.seen = self.model.scorer()
        rows = list(map(self.seen.__getitem__, words))
        total = self.seen.scores[rows].sum(0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _predict(model_of):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identify = _Identifier(model_of.value)
        for batch in batches:
            found = [identify(text.as_py()) for text in batch.column(1)]
            langs, scores = [x[0] for x in found], [x[1] for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"]
            )

    return run


def _filter(model_of, text_column: str, least_score: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identify = _Identifier(model_of.value)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_column))
            if identify.model.languages:
                found = [identify(text.as_py()) for text in texts]
                kept = [lang != UNKNOWN and score >= least_score for lang, score in found]
            else:
                kept = [any(map(str.isalpha, text.as_py() or "")) for text in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return run


def keep_identified(docs: DataFrame, model: LanguageModel, text_column: str = "text", least_score: float = 0.5) -> DataFrame:
    """The rows whose language can be told with at least ``least_score``, unchanged.  If the
    model has learned no language, all texts with a letter stay."""
    return docs.mapInArrow(_filter(docs.sparkSession.sparkContext.broadcast(model), text_column, least_score), docs.schema)


def predict_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (its probability under the model) per input row.

    Texts that are null or have no letter get ``und`` with score 0, as do all texts
    if the model has learned no language.  Equal scores go to the first language
    in alphabetical order.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id_"), F.col(text_column).alias("text_"))
    predicted = rows.mapInArrow(_predict(spark.sparkContext.broadcast(model)), "id long, lang_pred string, score double")
    return predicted.withColumnRenamed("id", id_column)


def held_out(id_column: str = "doc_id") -> Column:
    """A quarter of the documents by checksum of the id, kept away from learning."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from those that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()))
    return predict_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
