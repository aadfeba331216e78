"""Colour-survey jobs: colour-space columns, the label coding of colour
words, neural-network colour naming from RGB or L*a*b*, and a predicted
word map over one lightness slice of L*a*b* space."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.colour import hsv_exprs, lab_exprs, lab_select_sql, lab_to_rgb_bytes, rgb_to_hsv, rgb_to_lab
from corvid.operators.stats import classification_accuracy
from corvid.session import work_path
from corvid.sources.store import uniform_column
from corvid.sources.tables import read_table

COLOUR_LAB_SQL = "SELECT r, g, b, word, {} FROM colour_words".format(
    ", ".join(f"{e} AS {n}" for n, e in lab_exprs().items())
)

COLOUR_HSV_SQL = "SELECT r, g, b, word, {} FROM (SELECT *, r / 255.0 AS _r, g / 255.0 AS _g, b / 255.0 AS _b FROM colour_words)".format(
    ", ".join(f"{e} AS {n}" for n, e in hsv_exprs().items())
)

COLOUR_WORD_INDEX_SQL = """
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) - 1 AS INTEGER) AS label_index
FROM (SELECT word, count(*) AS n FROM colour_words WHERE word IS NOT NULL GROUP BY word)
"""

RGB_FEATURES_SQL = (
    "SELECT *, CAST(r AS DOUBLE) / 255e0 AS r_unit, CAST(g AS DOUBLE) / 255e0 AS g_unit, "
    "CAST(b AS DOUBLE) / 255e0 AS b_unit FROM __THIS__"
)
FEATURES = {"rgb": ["r_unit", "g_unit", "b_unit"], "lab": ["lab_l", "lab_a", "lab_b"]}


def colour_lab(colours: DataFrame) -> DataFrame:
    return rgb_to_lab(colours.select("r", "g", "b", "word"))


def colour_hsv(colours: DataFrame) -> DataFrame:
    return rgb_to_hsv(colours.select("r", "g", "b", "word"))


def colour_word_index(colours: DataFrame) -> DataFrame:
    """``word, n, label_index``: 0 for the most frequent word, ties by word.

    The numbering window runs over one row per distinct word, i.e. over the
    classifier's label set, not over the survey rows.
    """
    counts = colours.where(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("word"))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("int"))


def split_column(key: F.Column, seed: int, fraction: float = 0.75) -> F.Column:
    """``'train'`` or ``'validation'`` from a hash of the row key and seed,
    independent of partitioning and row order."""
    return F.when(uniform_column(seed, key, "split") < fraction, "train").otherwise("validation")


def _colour_key() -> F.Column:
    return F.concat_ws("|", "r", "g", "b", "word", "confidence")


@dataclass
class ColourModel:
    model: PipelineModel
    accuracy: DataFrame
    path: str


def fit_colour_model(
    colours: DataFrame,
    space: str,
    path: str,
    seed: int = 42,
    hidden: tuple[int, ...] = (300,),
    max_iter: int = 100,
) -> ColourModel:
    """Train a multilayer perceptron naming the colour word from RGB
    (channels / 255) or from L*a*b*; both feature steps are SQL stages of
    the saved model (the L*a*b* one followed by a standard scaler).  Labels
    follow :func:`colour_word_index`.  The fitted
    pipeline, label coding included, is saved to ``path``."""
    rows = colours.where(F.col("word").isNotNull()).withColumn("_part", split_column(_colour_key(), seed))
    features = SQLTransformer(statement=lab_select_sql() if space == "lab" else RGB_FEATURES_SQL)
    if space == "lab":
        # L*a*b* coordinates span about -100..100; centring and scaling them
        # after the exact conversion lets the network train as well as on
        # RGB units, which are used as they are.
        vectors = [
            VectorAssembler(inputCols=FEATURES[space], outputCol="lab_features"),
            StandardScaler(inputCol="lab_features", outputCol="features", withMean=True, withStd=True),
        ]
    else:
        vectors = [VectorAssembler(inputCols=FEATURES[space], outputCol="features")]
    indexer = StringIndexer(inputCol="word", outputCol="label", stringOrderType="frequencyDesc").fit(rows)
    n_words = len(indexer.labels)
    mlp = MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="label", layers=[3, *hidden, n_words], seed=seed, maxIter=max_iter
    )
    named = IndexToString(inputCol="prediction", outputCol="predicted_word", labels=indexer.labels)
    pipeline = Pipeline(stages=[features, *vectors, indexer, mlp, named])
    train = rows.where(F.col("_part") == "train").drop("_part")
    validation = rows.where(F.col("_part") == "validation").drop("_part")
    # The optimiser passes over the training rows once per iteration; keep
    # them (memory, spilling to disk) for the fit only.
    train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    model.write().save(path)
    acc = classification_accuracy(model.transform(validation), "word", "predicted_word")
    return ColourModel(model, acc.select("accuracy", F.col("n").alias("n_validation")), path)


def colour_model(spark: SparkSession, tables_dir: str, space: str, seed: int = 42) -> ColourModel:
    """The model of one space fitted on ``colour_words`` as it is now."""
    colours = read_table(spark, tables_dir, "colour_words")
    return fit_colour_model(colours, space, work_path(spark, f"colour_model_{space}"), seed)


def prediction_grid(spark: SparkSession, model: PipelineModel, lum: float = 70.0, resolution: int = 256) -> DataFrame:
    """``i, j, lab_a, lab_b, r, g, b, word``: the model's word for each point
    of the L*a*b* slice at lightness ``lum``, a and b from -100 to 100."""
    step = 200.0 / (resolution - 1)
    grid = spark.range(resolution * resolution).select(
        (F.col("id") / resolution).cast("int").alias("i"), (F.col("id") % resolution).cast("int").alias("j")
    )
    grid = grid.withColumns(
        {
            "lab_l": F.lit(float(lum)),
            "lab_a": F.lit(-100.0) + F.col("i") * step,
            "lab_b": F.lit(-100.0) + F.col("j") * step,
        }
    )
    coloured = lab_to_rgb_bytes(grid).withColumnsRenamed({"lab_a": "grid_a", "lab_b": "grid_b"}).drop("lab_l")
    scored = model.transform(coloured)
    return scored.select(
        "i", "j", F.col("grid_a").alias("lab_a"), F.col("grid_b").alias("lab_b"), "r", "g", "b",
        F.col("predicted_word").alias("word"),
    )


def _colours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "colour_words")


def run_colour_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return colour_lab(_colours(spark, tables_dir))


def run_colour_hsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return colour_hsv(_colours(spark, tables_dir))


def run_colour_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return colour_word_index(_colours(spark, tables_dir))


def run_colour_name_model_rgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return colour_model(spark, tables_dir, "rgb").accuracy


def run_colour_name_model_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return colour_model(spark, tables_dir, "lab").accuracy


def run_colour_prediction_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction_grid(spark, colour_model(spark, tables_dir, "lab").model)
