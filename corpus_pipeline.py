"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame;
between stages the result is written as Parquet and read back.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.common import stored
from storecast.llm.language import UNKNOWN, identify, train_language_model
from storecast.llm.mixing import LEVELS, WEIGHTS, mix, with_mixing_levels
from storecast.llm.packing import pack_documents
from storecast.llm.simhash import near_duplicates
from storecast.llm.suffix_dedup import remove_repeats
from storecast.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set each document's language; texts without letters or a likely language go."""
    found = identify(docs.select(*COLUMNS), train_language_model(docs))
    return (found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
            .withColumn("lang", F.col("lang_pred")).select(*COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-duplicates."""
    kept = near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    return docs.select(*COLUMNS).join(kept, "doc_id", "left_semi")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that occur earlier; a character cut in half goes as a whole."""
    left = remove_repeats(docs, carry=("lang", "source"), as_text=True)
    return (left.withColumnRenamed("kept", "text").withColumn("n_chars", F.length("text").cast("long"))
            .select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pick documents for 80% of all tokens to the target weights, each at most once."""
    picked = mix(with_mixing_levels(docs), LEVELS, "doc_id", "tokens", WEIGHTS, share=0.8)
    return docs.select(*COLUMNS).join(picked.select("doc_id"), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4,096: the ids of each piece, with its sequence and offset."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated string removal", cut_repeated_strings),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
