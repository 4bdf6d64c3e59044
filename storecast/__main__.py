"""Run one job over a folder of tables from the command line.

    python -m storecast JOB TABLES_DIR [--out PATH] [--checkpoint-dir DIR] [--master URL]

The result is written as Parquet to ``--out`` when given, else its first rows
are printed.  ``--checkpoint-dir`` is only used when the cluster names no
``spark.checkpoint.dir``; it must be a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from storecast.plans import (anomalies, calibration, curate, curated_updates, drift, forecast, growth, ingest,
                             reconcile, retrieval, routing, service_setup, serving, store_forecast, training)
from storecast.session import build_session
from storecast.streaming import anomaly_stream, ingest_stream, live_features, route_stream, score_stream, search_stream

JOBS = {
    "curate": curate.curated_sales,
    "curated": curate.curated_table,
    "anomalies": anomalies.sales_anomalies,
    "detect-anomalies": anomalies.detected_anomalies,
    "anomaly-trend": anomalies.anomaly_trend,
    "validate-uploads": ingest.validated_sales_requests,
    "ingest": ingest.ingested_sales,
    "curate-with-ingest": ingest.curated_with_ingested_saved,
    "update-curated": curated_updates.refreshed_curated_sales,
    "like-for-like": growth.like_for_like_sales,
    "duplicate-uploads": ingest.duplicate_uploads,
    "late-uploads": ingest.late_uploads,
    "reconcile-sales": reconcile.reconciled_sales,
    "set-up": service_setup.set_up_service,
    "train": training.trained_metrics,
    "evaluate": training.saved_model_metrics,
    "refresh-model": training.refreshed_metrics,
    "feature-importances": training.feature_ranking,
    "score": serving.batch_scores,
    "forecast": forecast.next_week_forecasts,
    "forecast-amounts": store_forecast.store_forecasts,
    "serve": serving.served_predictions,
    "served-accuracy": serving.served_accuracy,
    "feature-drift": drift.feature_drift,
    "explain": serving.explained_predictions,
    "calibrate": calibration.calibrated_requests,
    "embed-catalog": retrieval.embedded_catalog,
    "index-catalog": retrieval.indexed_catalog,
    "upsert-knowledge": retrieval.upserted_knowledge,
    "dedupe-knowledge": retrieval.deduplicated_knowledge,
    "refresh-and-search": retrieval.refreshed_index_answers,
    "search": retrieval.searched_documents,
    "search-approx": retrieval.approx_cosine_hits,
    "search-growing-index": retrieval.growing_index_hits,
    "route": routing.routed_messages,
    "ingest-stream": ingest_stream.streamed_sales_log,
    "live-features": live_features.live_features,
    "anomaly-stream": anomaly_stream.streamed_outliers,
    "score-stream": score_stream.streamed_predictions,
    "search-stream": search_stream.streamed_answers,
    "route-stream": route_stream.streamed_routes,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storecast", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or args.checkpoint_dir
        if not configured:
            parser.error("no spark.checkpoint.dir set; pass --checkpoint-dir")
        spark.sparkContext.setCheckpointDir(configured)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
