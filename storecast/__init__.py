"""storecast: retail sales analytics on Spark DataFrames.

The package curates weekly store sales into model features, flags unusual
weeks, trains and serves a high/low sales classifier with MLlib, ingests and
validates JSON sales uploads (batch and Structured Streaming), embeds and
searches a product knowledge index, and routes chat messages to the context
that answers them.

Subpackages:

* ``sources``   readers and writers (tables, CSV, Parquet layers, JSON envelopes)
* ``functions`` column expressions (dates, text rendering, vectors, keywords)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     end-to-end jobs over whole tables
* ``streaming`` the same jobs as checkpointed Structured Streaming queries
"""

__version__ = "0.1.0"
