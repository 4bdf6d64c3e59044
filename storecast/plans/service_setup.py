"""Everything the service needs, built in one run from the raw exports."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.plans import retrieval, serving, training
from storecast.plans.curate import curate, layer_paths, read_raw_sales, write_layers
from storecast.session import saved_path, workspace
from storecast.sources.tables import read_table
from storecast.sources.versions import read_current, replace_table


def set_up_service(spark: SparkSession, tables_dir: str, rounds: int = training.ROUNDS) -> DataFrame:
    """Build layers, classifier and vectors anew, then serve the waiting prediction requests.

    Nothing saved earlier is used, so this is the first job to run on new
    tables; scoring jobs find the classifier that it leaves.  Returns the number of
    rows in each table that the run wrote, counted by reading them back.
    """
    staged, curated_path = layer_paths(spark, tables_dir)
    curated = write_layers(curate(read_raw_sales(spark, tables_dir)), staged, curated_path)
    model_dir = training.model_dir(spark, tables_dir)
    metrics = training.train_and_evaluate(curated, [model_dir, training.export_model_dir(spark, tables_dir)],
                                          workspace(spark, "reports", fresh=True), rounds)
    vectors = retrieval.embedded_catalog(spark, tables_dir)

    served = workspace(spark, "serving", fresh=True)
    log, rejected = posixpath.join(served, "prediction_log"), posixpath.join(served, "quarantine")
    serving.serve(training.load(model_dir), read_table(spark, tables_dir, "predict_requests"), log, rejected)
    saved = {
        "staged": read_current(spark, staged),
        "curated": curated,
        "metrics": replace_table(metrics, saved_path(spark, tables_dir, "metrics")),
        "vectors": vectors,
        "prediction_log": spark.read.parquet(log),
        "rejected_requests": spark.read.parquet(rejected),
    }
    return reduce(DataFrame.unionByName, [table.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("n_rows"))
                                          for name, table in saved.items()])
