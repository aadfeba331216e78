"""From raw documents to tokens: a training corpus in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what its predecessor left
and ``sf_dir`` the folder of the input tables.  All but the last return the columns
of ``docs``.  Stages that hand texts to Python limit the session's Arrow batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.llm.components import stored
from corvid.llm.decontamination import without_benchmark_passages
from corvid.llm.language import fit_language_model, keep_identified
from corvid.llm.near_duplicates import without_near_duplicates
from corvid.llm.personal_data import redact
from corvid.llm.sentence_pieces import default_piece_model, encode_and_check
from corvid.session import limit_arrow_batches


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no text, no letters, or a toss-up."""
    limit_arrow_batches(spark)
    return keep_identified(docs, fit_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    limit_arrow_batches(spark)
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    limit_arrow_batches(spark)
    return without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece tokens of each document, checked by decoding them."""
    limit_arrow_batches(spark)
    return encode_and_check(docs, default_piece_model())


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one leaves."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
