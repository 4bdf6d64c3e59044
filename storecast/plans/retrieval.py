"""Knowledge index jobs: render catalog rows, embed them, keep the vector
table, and answer tables of search requests with their top-k documents.

Request tables are validated by column expressions, searched with the tiled
top-k join of ``operators.knn`` and joined back to document text by doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions import text as textf
from storecast.functions.vectors import valid_vector, zero_vector
from storecast.operators import cleaning, embedding, knn, vector_index
from storecast.operators.series import POS, number_rows
from storecast.operators.validation import search_check
from storecast.schemas import VECTOR_WIDTH
from storecast.session import saved_path
from storecast.sources.tables import read_table
from storecast.sources.versions import make_current, new_version, read_current, replace_table

CATALOG_SOURCE = "product_catalog"
CONTEXT_HITS = 3
INDEX = "knowledge_index"


# --- building blocks ------------------------------------------------------------------

def catalog_chunks(catalog: DataFrame) -> DataFrame:
    """product_id and chunk text of each catalog row (names normalised first)."""
    df = cleaning.normalize_columns(catalog)
    return df.select("product_id", textf.chunk_text(df).alias("chunk"))


def catalog_documents(catalog: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """One knowledge document per distinct catalog row, with a repeatable id
    derived from source, product_id and content."""
    distinct = catalog.distinct()
    docs = distinct.select(
        F.col("product_id"),
        textf.record_json(distinct).alias("content"),
        F.lit(CATALOG_SOURCE).alias("source"))
    docs = docs.withColumn("doc_id", F.sha2(F.concat_ws("|", "source", "product_id", "content"), 256))
    docs = embedding.embed(docs, "content", "content_vector", width)
    return docs.select("doc_id", "product_id", "content", "source", "content_vector")


def write_vector_table(docs: DataFrame, path: str, vector: str = "content_vector") -> DataFrame:
    """Replace the vector table at ``path`` and read it back; all vectors must
    share one width, or the earlier table stays."""
    version = new_version(path)
    docs.write.parquet(version)
    written = docs.sparkSession.read.parquet(version)
    widths = written.agg(F.countDistinct(F.size(vector)).alias("n")).first()["n"]
    if widths > 1:
        raise ValueError(f"vectors of {widths} different widths in {vector}")
    make_current(docs.sparkSession, path, version)
    return written


def accepted_searches(requests: DataFrame) -> DataFrame:
    """Search requests with a query and 1 <= top_k <= 10 (default 3)."""
    chk = search_check(F.col("query"), F.col("top_k"))
    return (requests.withColumn("k", chk["top_k"]).filter(chk["accepted"]))


def candidates(docs: DataFrame, exclude_zero: bool, width: int = VECTOR_WIDTH) -> DataFrame:
    """Documents with a valid vector, as (doc_id, vec)."""
    ok = valid_vector(F.col("content_vector"), width)
    if exclude_zero:
        ok = ok & ~zero_vector(F.col("content_vector"))
    return docs.filter(ok).select("doc_id", F.col("content_vector").alias("vec"))


def query_vectors(requests: DataFrame, exclude_zero: bool, width: int = VECTOR_WIDTH) -> DataFrame:
    ok = valid_vector(F.col("query_vector"), width)
    if exclude_zero:
        ok = ok & ~zero_vector(F.col("query_vector"))
    return requests.filter(ok).select(F.col("query_id").alias("qid"),
                                      F.col("query_vector").alias("vec"), "k")


def vectors_or_embedded(requests: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Each request's vector: the given one, or its embedded query text."""
    given = requests.filter(F.col("query_vector").isNotNull())
    missing = embedding.embed(requests.filter(F.col("query_vector").isNull()), "query",
                              "_embedded", width).withColumn("query_vector", F.col("_embedded")).drop("_embedded")
    return given.unionByName(missing)


def search(requests: DataFrame, docs: DataFrame, approximate: bool = False) -> DataFrame:
    """Top-k hits (query_id, rank, doc_id, score) of accepted requests that
    carry a vector; cosine similarity, zero vectors excluded."""
    q = query_vectors(requests, exclude_zero=True)
    d = candidates(docs, exclude_zero=True)
    hits = knn.approx_top_k(q, d) if approximate else knn.exact_top_k(q, d, "cosine")
    return hits.withColumnRenamed("qid", "query_id")


def with_text(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach content and source of each hit (join on doc_id)."""
    return hits.join(docs.select("doc_id", "content", "source"), "doc_id")


def context_lines(hits_with_text: DataFrame, key: str) -> DataFrame:
    """Per ``key``: its hits as '- {"content": C, "source": S}' lines in rank
    order, joined by newlines (a handful of rows per key)."""
    line = F.concat(F.lit('- {"content": '), textf.json_string(F.col("content")),
                    F.lit(', "source": '), F.coalesce(textf.json_string(F.col("source")), F.lit("null")),
                    F.lit("}"))
    per = hits_with_text.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("line")))).alias("_lines"))
    return per.select(key, F.array_join(F.transform("_lines", lambda s: s["line"]), "\n").alias("context"))


# --- queries over a folder of tables -------------------------------------------------

def chunk_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog row as 'name: value | ...' text."""
    return catalog_chunks(read_table(spark, tables_dir, "product_catalog"))


def record_text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog row as JSON object text with raw names and nulls kept."""
    catalog = read_table(spark, tables_dir, "product_catalog")
    return catalog.select("product_id", textf.record_json(catalog).alias("record_json"))


def query_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 64-wide vector of every non-null search query text."""
    req = read_table(spark, tables_dir, "search_requests").filter(F.col("query").isNotNull())
    return embedding.embed(req.select("query_id", "query"), "query").select("query_id", "embedding")


def embedded_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog chunks with their vectors, saved as the vector table."""
    chunks = chunk_rows(spark, tables_dir)
    vectors = embedding.embed(chunks, "chunk", "embedding")
    path = saved_path(spark, tables_dir, "catalog_vectors")
    return write_vector_table(vectors, path, "embedding")


def stored_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Knowledge documents with a valid 64-wide vector, saved and read back;
    the others are set aside in a quarantine table."""
    docs = read_table(spark, tables_dir, "knowledge_docs")
    ok = valid_vector(F.col("content_vector"))
    replace_table(docs.filter(~ok), saved_path(spark, tables_dir, "rejected_vectors"))
    return write_vector_table(docs.filter(ok).select("doc_id", "content", "source", "content_vector"),
                              saved_path(spark, tables_dir, "knowledge_vectors"))


def indexed_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Knowledge documents built from the distinct catalog rows, written to
    the index table."""
    docs = catalog_documents(read_table(spark, tables_dir, "product_catalog"))
    return replace_table(docs, saved_path(spark, tables_dir, INDEX))


def upsert(target: DataFrame, new: DataFrame) -> DataFrame:
    """Target rows whose id is not new, plus every new document."""
    cols = ["doc_id", "content", "source", "content_vector"]
    kept = target.select(*cols).join(new.select("doc_id"), "doc_id", "left_anti")
    return kept.unionByName(new.select(*cols))


def upserted_knowledge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge freshly built catalog documents into the knowledge index by id;
    the merged table is written as a new version of the index."""
    target = read_table(spark, tables_dir, "knowledge_docs")
    new = catalog_documents(read_table(spark, tables_dir, "product_catalog")).checkpoint()
    return replace_table(upsert(target, new), saved_path(spark, tables_dir, INDEX))


def deduplicate(docs: DataFrame) -> DataFrame:
    """One document per group of copies (same content, source and vector),
    the one with the smallest doc_id.  A partial min per partition keeps a
    large group of copies from landing whole on one task; texts are grouped by
    digest, so no sort compares long texts."""
    return (docs.groupBy(F.sha2("content", 256).alias("_digest"), "source", "content_vector")
            .agg(F.min(F.struct("doc_id", "content")).alias("_kept"))
            .select("_kept.doc_id", "_kept.content", "source", "content_vector"))


def deduplicated_knowledge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The knowledge index without loader re-run copies, written as the new index."""
    docs = read_table(spark, tables_dir, "knowledge_docs")
    return replace_table(deduplicate(docs), saved_path(spark, tables_dir, INDEX))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_searches(read_table(spark, tables_dir, "search_requests"))


def l2_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest documents by squared Euclidean distance."""
    q = query_vectors(_requests(spark, tables_dir), exclude_zero=False)
    d = candidates(read_table(spark, tables_dir, "knowledge_docs"), exclude_zero=False)
    hits = knn.exact_top_k(q, d, "l2")
    return hits.select(F.col("qid").alias("query_id"), "rank", "doc_id", F.col("score").alias("distance"))


def cosine_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top-k documents by cosine similarity."""
    docs = read_table(spark, tables_dir, "knowledge_docs")
    return search(_requests(spark, tables_dir), docs).select("query_id", "rank", "doc_id", "score")


def approx_cosine_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top-k by cosine similarity through k-means cells."""
    docs = read_table(spark, tables_dir, "knowledge_docs")
    return search(_requests(spark, tables_dir), docs, approximate=True) \
        .select("query_id", "rank", "doc_id", "score")


def growing_index_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top-k from a saved index that grows.

    The index is built from the documents whose id ends in a digit; the others
    join it as saved, and the requests are answered from it.
    """
    docs = candidates(read_table(spark, tables_dir, "knowledge_docs"), exclude_zero=True)
    path, first = saved_path(spark, tables_dir, "vector_index"), F.col("doc_id").rlike("[0-9]$")
    vector_index.build_index(docs.filter(first), path)
    vector_index.add_documents(docs.filter(~first), path)
    hits = vector_index.search_index(query_vectors(_requests(spark, tables_dir), exclude_zero=True), path)
    return hits.withColumnRenamed("qid", "query_id")


def search_answers(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """query_id, query, rank, content, source for every accepted request;
    requests without a vector are embedded from their text."""
    accepted = accepted_searches(requests)
    hits = search(vectors_or_embedded(accepted), docs)
    answered = with_text(hits, docs).join(accepted.select("query_id", "query"), "query_id")
    return answered.select("query_id", "query", "rank", "content", "source")


def searched_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the search request table with top-k documents."""
    return search_answers(read_table(spark, tables_dir, "search_requests"),
                          read_table(spark, tables_dir, "knowledge_docs"))


def saved_index_answers(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Hits of accepted free-text ``requests`` in the saved index; fails when there is none."""
    index = read_current(spark, saved_path(spark, tables_dir, "text_index"))
    if index is None:
        raise FileNotFoundError("no saved text index; refresh it first")
    q = embedding.embed(accepted_searches(requests), "query", "_vector").filter(~zero_vector(F.col("_vector")))
    hits = knn.exact_top_k(q.select(F.col("query_id").alias("qid"), F.col("_vector").alias("vec"), "k"),
                           index.filter(~zero_vector(F.col("content_vector")))
                           .select("doc_id", F.col("content_vector").alias("vec")), "cosine")
    return with_text(hits, index).select(F.col("qid").alias("query_id"), "rank", "content", "source", "score")


def refreshed_index_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the text index up to date with documents and catalog, then answer the search requests from it.

    The index holds each pair of content and source once.  Ids follow their
    order, so equal scores are ranked by content, then source.
    """
    chunks = chunk_rows(spark, tables_dir).select(F.col("chunk").alias("content"), F.lit(CATALOG_SOURCE).alias("source"))
    docs = read_table(spark, tables_dir, "knowledge_docs").select("content", "source").unionByName(chunks).distinct()
    numbered = number_rows(docs, ["content", "source"]).withColumn("doc_id", F.lpad(F.col(POS).cast("string"), 19, "0"))
    write_vector_table(embedding.embed(numbered.drop(POS), "content", "content_vector"),
                       saved_path(spark, tables_dir, "text_index"))
    return saved_index_answers(spark, tables_dir, read_table(spark, tables_dir, "search_requests"))


def text_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text search: the query text and every document's content are
    embedded by the same encoder at run time, then ranked by cosine."""
    requests = accepted_searches(read_table(spark, tables_dir, "search_requests"))
    docs = read_table(spark, tables_dir, "knowledge_docs")
    q = embedding.embed(requests, "query", "query_vector_text")
    q = q.filter(~zero_vector(F.col("query_vector_text"))).select(
        F.col("query_id").alias("qid"), F.col("query_vector_text").alias("vec"), "k")
    d = embedding.embed(docs.select("doc_id", "content"), "content", "text_vector")
    d = d.filter(~zero_vector(F.col("text_vector"))).select("doc_id", F.col("text_vector").alias("vec"))
    hits = knn.exact_top_k(q, d, "cosine").withColumnRenamed("qid", "query_id")
    return (with_text(hits, docs).join(requests.select("query_id", "query"), "query_id")
            .select("query_id", "query", "rank", "doc_id", "content", "source", "score"))


def contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-3 context text for every accepted request with a usable vector."""
    requests = _requests(spark, tables_dir)
    usable = requests.filter(valid_vector(F.col("query_vector")) & ~zero_vector(F.col("query_vector")))
    docs = read_table(spark, tables_dir, "knowledge_docs")
    hits = search(usable.withColumn("k", F.lit(CONTEXT_HITS)), docs)
    lines = context_lines(with_text(hits, docs), "query_id")
    return (usable.select("query_id").join(lines, "query_id", "left")
            .select("query_id", F.coalesce(F.col("context"), F.lit("")).alias("context")))


def search_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search request's effective top_k and whether it is accepted."""
    requests = read_table(spark, tables_dir, "search_requests")
    chk = search_check(F.col("query"), F.col("top_k"))
    return requests.select("query_id", chk["top_k"].alias("top_k"), chk["accepted"].alias("accepted"))
