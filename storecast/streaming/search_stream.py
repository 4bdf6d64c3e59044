"""Continuous search: landed search requests against a static knowledge index."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from storecast.plans.retrieval import search_answers
from storecast.session import saved_path
from storecast.sources.tables import read_table
from storecast.streaming import common

ANSWER_COLUMNS = ["query_id", "query", "rank", "content", "source"]


def search_batches(stream: DataFrame, docs: DataFrame, out_path: str, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(search_answers(batch, docs), out_path, batch_id)

    common.run_until_caught_up(stream, handle, checkpoint)


def streamed_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the search request table; every request's hits written once."""
    docs = read_table(spark, tables_dir, "knowledge_docs")
    base = saved_path(spark, tables_dir, "search_stream")
    out = posixpath.join(base, "answers")
    search_batches(common.read_stream(spark, tables_dir, "search_requests"), docs, out,
                   posixpath.join(base, "checkpoint"))
    return common.read_sink(spark, out, ANSWER_COLUMNS)
