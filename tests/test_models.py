"""Model jobs at sf0.1: held-out quality against simple baselines, reload
equivalence and the shape of derived outputs."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from corvid.plans import colour, temperature
from corvid.sources.tables import read_table


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_colour_models_beat_majority(spark, sf01):
    colours = read_table(spark, sf01, "colour_words")
    assert colours.count() >= 4000
    for space in ("rgb", "lab"):
        fitted = colour.colour_model(spark, sf01, space)
        row = fitted.accuracy.collect()[0]
        validation = colours.where(colour.split_column(colour._colour_key(), 42) == "validation")
        top_share = validation.groupBy("word").count().agg(F.max("count")).first()[0] / validation.count()
        assert row["n_validation"] == validation.count()
        assert row["accuracy"] >= 0.5 and row["accuracy"] > top_share, (space, row, top_share)
        reloaded = PipelineModel.load(fitted.path)
        a = fitted.model.transform(validation).select("predicted_word").collect()
        b = reloaded.transform(validation).select("predicted_word").collect()
        assert a == b


def test_label_coding_matches_word_index(spark, sf01):
    index = {r["word"]: r["label_index"] for r in colour.colour_word_index(read_table(spark, sf01, "colour_words")).collect()}
    from pyspark.ml.feature import StringIndexerModel

    stages = colour.colour_model(spark, sf01, "rgb").model.stages
    labels = next(s for s in stages if isinstance(s, StringIndexerModel)).labels
    assert {w: i for i, w in enumerate(labels)} == index


def test_prediction_grid(spark, sf01):
    grid = colour.run_colour_prediction_grid(spark, sf01)
    words = {r["word"] for r in grid.select("word").distinct().collect()}
    training = {r["word"] for r in read_table(spark, sf01, "colour_words").select("word").distinct().collect()}
    assert grid.count() == 256 * 256
    assert words <= training and len(words) >= 3
    corner = grid.where("i = 0 AND j = 255").collect()[0]
    assert corner["lab_a"] == -100.0 and abs(corner["lab_b"] - 100.0) < 1e-9
    assert grid.where("r < 0 OR r > 255 OR g < 0 OR g > 255 OR b < 0 OR b > 255").count() == 0


def test_temperature_models(spark, sf01):
    seasonal = temperature.run_seasonal_tmax_model(spark, sf01).collect()[0]
    lagged = temperature.run_lagged_tmax_model(spark, sf01).collect()[0]
    assert seasonal["r2"] >= 0.5
    assert lagged["r2"] >= 0.6 and lagged["rmse"] < seasonal["rmse"] * 1.1


def test_saved_model_scores_its_own_join(spark, sf01):
    evaluated = temperature.run_evaluate_saved_model(spark, sf01).collect()[0]
    joined = temperature.run_tmax_with_previous_day(spark, sf01).count()
    assert evaluated["n"] == joined and evaluated["r2"] >= 0.6
    fitted = temperature.temperature_model(spark, sf01, lagged=True)
    rows = read_table(spark, sf01, "tmax_daily")
    before = fitted.model.transform(temperature.distinct_days(rows)).select("station", "date", "prediction")
    after = PipelineModel.load(fitted.path).transform(temperature.distinct_days(rows)).select("station", "date", "prediction")
    assert sorted(before.collect()) == sorted(after.collect())


def test_forecast_and_importances(spark, sf01):
    tmax = read_table(spark, sf01, "tmax_daily")
    lo, hi = tmax.agg(F.min("tmax"), F.max("tmax")).first()
    forecast = temperature.run_forecast_next_day(spark, sf01).collect()
    stations = tmax.select("station").distinct().count()
    assert len(forecast) == stations
    assert all(lo - 10 <= r["prediction"] <= hi + 10 for r in forecast)
    latest = {r["station"]: r["d"] for r in tmax.groupBy("station").agg(F.max("date").alias("d")).collect()}
    assert all((r["date"] - latest[r["station"]]).days == 1 for r in forecast)
    imp = {r["feature"]: r["importance"] for r in temperature.run_tmax_feature_importances(spark, sf01).collect()}
    assert set(imp) == {"day_of_year", "latitude", "longitude", "elevation", "yesterday_tmax"}
    assert abs(sum(imp.values()) - 1.0) < 1e-6 and all(0 <= v <= 1 for v in imp.values())
    assert imp["yesterday_tmax"] > imp["longitude"]


def test_split_is_stable_across_partitioning(spark, sf01):
    rows = read_table(spark, sf01, "tmax_daily")
    a = temperature.train_validation_split(rows)
    b = temperature.train_validation_split(rows.repartition(7))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("part = 'validation'").count() / a.count()
    assert abs(share - 0.25) < 0.03
