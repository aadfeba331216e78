"""Jobs on whole texts keep little in memory at a time."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corvid.llm import sentence_pieces
from corvid.session import ARROW_BATCH_CONF


@pytest.fixture
def unlimited(spark):
    spark.conf.unset(ARROW_BATCH_CONF)
    yield spark
    spark.conf.unset(ARROW_BATCH_CONF)


def test_long_texts_reach_python_in_small_batches(unlimited):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes], pa.int64())], names=["size"])

    docs = unlimited.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long text "), 600).alias("text"))
    corpus_pipeline.encode(unlimited, docs, "")
    found = [row["size"] for row in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 18_000_000 and max(found) < 5_000_000


def test_a_limit_of_the_session_stays(unlimited):
    unlimited.conf.set(ARROW_BATCH_CONF, "9m")
    corpus_pipeline.encode(unlimited, unlimited.createDataFrame([(1, "a")], "doc_id long, text string"), "")
    assert unlimited.conf.get(ARROW_BATCH_CONF) == "9m"


def test_encoder_forgets_only_parts_that_are_not_in_use(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_REMEMBERED", 50)
    model = sentence_pieces.default_piece_model()
    encoder = sentence_pieces.PieceEncoder(model)
    texts = [" ".join(["common", *(f"word{n}" for n in range(first, first + 40))]) for first in range(0, 400, 40)]
    tokens = [encoder.encode([text])[0] for text in texts]
    assert tokens == sentence_pieces.PieceEncoder(model).encode(texts)
    assert b"".join(model.pieces[i] for i in np.frombuffer(tokens[-1], np.int32)).decode() == f" {texts[-1]}"
    solved = []
    monkeypatch.setattr(sentence_pieces, "best_paths", lambda model, parts: solved.extend(parts) or [b""] * len(parts))
    encoder.encode(["x common"])
    assert b" common" not in solved and len(encoder.known) < 50
