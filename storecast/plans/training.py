"""Training, evaluation and persistence of the high/low sales classifier.

The model is MLlib boosted trees over the twelve curated features, trained on
the keyed 80/20 split of complete curated rows.  Training is distributed (one
set of Spark jobs per tree level); the input is persisted once and the tree
lineage is checkpointed every 10 rounds to the shared checkpoint folder.
Metrics are aggregates over the held-out rows.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.operators import cleaning, metrics
from storecast.operators.split import split_side
from storecast.operators.tree_paths import Ensemble
from storecast.plans.curate import curate, curated_table, layer_paths, read_raw_sales, write_layers
from storecast.plans.ingest import curated_with_ingested
from storecast.schemas import FEATURES, LABEL
from storecast.session import saved_path, workspace
from storecast.sources.versions import current_version, make_current, new_version

# Boosting settings of the classifier.
ROUNDS = 200
DEPTH = 6
LEARNING_RATE = 0.1
ROW_SAMPLE = 0.8
FEATURE_SAMPLE = 0.8
SEED = 42
BINS = 256


def with_split(curated: DataFrame) -> DataFrame:
    """Complete curated rows with their 'train'/'test' side."""
    rows = cleaning.complete_cases(curated)
    return rows.withColumn("split", split_side(F.col("store"), F.col("date")))


def classifier_pipeline(features=FEATURES, rounds: int = ROUNDS) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", lossType="logistic",
                        maxIter=rounds, maxDepth=DEPTH, stepSize=LEARNING_RATE,
                        subsamplingRate=ROW_SAMPLE, featureSubsetStrategy=str(FEATURE_SAMPLE),
                        maxBins=BINS, seed=SEED, checkpointInterval=10)
    return Pipeline(stages=[assembler, gbt])


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def fit(train: DataFrame, features=FEATURES, rounds: int = ROUNDS) -> PipelineModel:
    """Fit the classifier on ``train`` (persisted for the many passes)."""
    data = _labelled(train).select(*features, "label").persist()
    try:
        return classifier_pipeline(features, rounds).fit(data)
    finally:
        data.unpersist()


def model_features(model: PipelineModel) -> list[str]:
    """The ordered feature list the model was trained on."""
    return list(model.stages[0].getInputCols())


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append ``prediction`` (int) and ``probability_1`` (class-1 probability)."""
    out = model.transform(df)
    return (out.withColumn("prediction", F.col("prediction").cast("int"))
            .withColumn("probability_1", vector_to_array(F.col("probability"))[1])
            .withColumn("probability_max", F.array_max(vector_to_array(F.col("probability"))))
            .drop("features", "rawPrediction", "probability"))


def save(model: PipelineModel, path: str) -> None:
    """Save the model as the current one at ``path``; its assembler stage keeps
    the ordered feature list, which is also written beside it as plain JSON for
    other readers."""
    spark = SparkSession.getActiveSession()
    version = new_version(path)
    model.write().save(posixpath.join(version, "model"))
    feats = json.dumps({"feature_cols": model_features(model)})
    spark.createDataFrame([(feats,)], "features string").coalesce(1) \
        .write.text(posixpath.join(version, "features"))
    make_current(spark, path, version)


def load(path: str) -> PipelineModel:
    """Reload a saved model; fails when it is absent."""
    spark = SparkSession.getActiveSession()
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved sales classifier at {path}")
    return PipelineModel.load(posixpath.join(version, "model"))


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Scored held-out rows (``split == 'test'``) with the true label."""
    test = rows.filter(F.col("split") == "test")
    return score(model, _labelled(test))


def write_reports(scored_all: DataFrame, model: PipelineModel, out_dir: str) -> None:
    """Confusion matrix, report, importances and per-split accuracy tables."""
    test = scored_all.filter(F.col("split") == "test")
    metrics.confusion_matrix(test, LABEL).write.mode("overwrite").parquet(posixpath.join(out_dir, "confusion"))
    metrics.classification_report(test, LABEL).write.mode("overwrite").parquet(posixpath.join(out_dir, "report"))
    metrics.split_accuracy(scored_all, label=LABEL).write.mode("overwrite") \
        .parquet(posixpath.join(out_dir, "split_accuracy"))
    importances(model).write.mode("overwrite").parquet(posixpath.join(out_dir, "importances"))


def importances(model: PipelineModel) -> DataFrame:
    """Importance per feature, rounded to 4 decimals and ranked (ties keep
    the feature order).  The table has one row per model feature."""
    spark = SparkSession.getActiveSession()
    names = model_features(model)
    values = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame([(n, float(v), i) for i, (n, v) in enumerate(zip(names, values))],
                               "feature string, importance double, position int")
    rounded = df.withColumn("importance", F.round("importance", 4))
    # Twelve rows: an unpartitioned window is fine here.
    ranked = rounded.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "position")))
    return ranked.select("feature", "importance", F.col("rank").cast("int"))


def train_and_evaluate(curated: DataFrame, model_dirs: Sequence[str], report_dir: str,
                       rounds: int = ROUNDS) -> DataFrame:
    """Train on the train side, save the model at each of ``model_dirs``, write the
    report tables and return the held-out metrics as (metric, value) rows."""
    rows = with_split(curated).persist()
    model = fit(rows.filter(F.col("split") == "train"), rounds=rounds)
    for path in model_dirs:
        save(model, path)
    scored_all = score(model, _labelled(rows)).persist()
    write_reports(scored_all, model, report_dir)
    test = scored_all.filter(F.col("split") == "test")
    result = metrics.metric_rows(test, LABEL).checkpoint(eager=True)
    rows.unpersist()
    scored_all.unpersist()
    return result


def model_dir(spark: SparkSession, tables_dir: str, name: str = "sales_classifier") -> str:
    """Where the classifier in service is saved."""
    return saved_path(spark, tables_dir, "models", name)


def export_model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the classifier trained on the export alone is saved; a refresh leaves it as it is."""
    return model_dir(spark, tables_dir, "export_classifier")


def load_in_service(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The classifier in service: the last one evaluated or refreshed, else the
    one trained on the export; fails when neither was saved."""
    service = model_dir(spark, tables_dir)
    trained = current_version(spark, service) is not None
    return load(service if trained else export_model_dir(spark, tables_dir))


def fitted_on_export(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> PipelineModel:
    """Fit the classifier on the train side of curated sales and save it."""
    rows = with_split(curated_table(spark, tables_dir))
    model = fit(rows.filter(F.col("split") == "train"), rounds=rounds)
    save(model, export_model_dir(spark, tables_dir))
    return model


def export_model(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> PipelineModel:
    """The saved classifier trained on the export; fitted and saved when absent."""
    path = export_model_dir(spark, tables_dir)
    if current_version(spark, path) is None:
        fitted_on_export(spark, tables_dir, rounds)
    return load(path)


def export_ensemble(spark: SparkSession, tables_dir: str) -> Ensemble:
    """The trees of the saved classifier trained on the export, scored in log-odds."""
    version = current_version(spark, export_model_dir(spark, tables_dir))
    trees = spark.read.parquet(posixpath.join(version, "model", "stages", "*", "data"))
    node, split = F.col("nodeData"), F.col("nodeData.split")
    rows = trees.select("treeID", node["id"], node["prediction"], split["featureIndex"],
                        F.coalesce(F.get(split["leftCategoriesOrThreshold"], F.lit(0)), F.lit(0.0)),
                        node["leftChild"], node["rightChild"]).collect()
    weights = PipelineModel.load(posixpath.join(version, "model")).stages[-1].treeWeights
    # The logistic loss takes half the log-odds as its margin.
    return Ensemble.from_rows([tuple(r) for r in rows], weights, scale=2.0)


# --- queries over a folder of tables -------------------------------------------------

def split_of_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete curated row's side of the keyed 80/20 split."""
    rows = with_split(curate(read_raw_sales(spark, tables_dir)))
    return rows.select("store", "date", "weekly_sales", "high_sales", "split")


def trained_metrics(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Build curated sales if needed, train, evaluate on held-out weeks, save."""
    curated = curated_table(spark, tables_dir)
    return train_and_evaluate(curated, [model_dir(spark, tables_dir), export_model_dir(spark, tables_dir)],
                              workspace(spark, "reports", fresh=True), rounds)


def held_out_predictions(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Fit and save the classifier, and score the held-out weeks with it."""
    model = fitted_on_export(spark, tables_dir, rounds)
    rows = with_split(curated_table(spark, tables_dir))
    scored = evaluate(model, rows)
    return scored.select("store", "date", "high_sales", "prediction",
                         F.col("probability_1").alias("probability"))


def held_out_logloss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out log-loss of the first r rounds, for every r.

    MLlib reports twice the usual binary log-loss for its logistic loss, so
    the figures are halved.
    """
    model = export_model(spark, tables_dir)
    rows = with_split(curated_table(spark, tables_dir)).filter(F.col("split") == "test")
    vectors = model.stages[0].transform(_labelled(rows))
    losses = model.stages[-1].evaluateEachIteration(vectors)
    return spark.createDataFrame([(i + 1, float(v) / 2.0) for i, v in enumerate(losses)],
                                 "round int, test_logloss double")


def feature_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each feature in the trained classifier, ranked."""
    return importances(export_model(spark, tables_dir))


def roundtrip_scores(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Held-out scores of a model as fitted, in memory, and of its saved-and-reloaded copy."""
    model = fitted_on_export(spark, tables_dir, rounds)
    reloaded = load(export_model_dir(spark, tables_dir))
    if model_features(reloaded) != list(FEATURES):
        raise AssertionError("reloaded feature order differs")
    rows = with_split(curated_table(spark, tables_dir)).filter(F.col("split") == "test")
    before = (score(model, rows)
              .withColumnRenamed("prediction", "prediction_before")
              .withColumnRenamed("probability_1", "probability_before")
              .drop("probability_max"))
    both = score(reloaded, before)
    return both.select("store", "date", "prediction_before",
                       F.col("prediction").alias("prediction_after"),
                       "probability_before", F.col("probability_1").alias("probability_after"))


def saved_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved classifier and measure it on the held-out weeks,
    using the saved features present in the table, in saved order."""
    model = load_in_service(spark, tables_dir)
    curated = curated_table(spark, tables_dir)
    feats = [f for f in model_features(model) if f in curated.columns]
    if feats != model_features(model):
        raise ValueError(f"curated table lacks features {set(model_features(model)) - set(feats)}")
    rows = with_split(curated)
    scored_all = score(model, _labelled(rows))
    write_reports(scored_all, model, workspace(spark, "reports", fresh=True))
    return metrics.metric_rows(scored_all.filter(F.col("split") == "test"), LABEL)


def refreshed_metrics(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Retrain on raw plus ingested sales and replace the saved model."""
    curated = curated_with_ingested(spark, tables_dir)
    staged, curated_path = layer_paths(spark, tables_dir, "with_ingest")
    curated = write_layers(curated, staged, curated_path)
    return train_and_evaluate(curated, [model_dir(spark, tables_dir)], workspace(spark, "reports", fresh=True), rounds)
