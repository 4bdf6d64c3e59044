"""Repeatable train/test assignment that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TEST_PERCENT = 20


def split_side(store: Column, date: Column, seed: int = SEED,
               test_percent: int = TEST_PERCENT) -> Column:
    """'test' or 'train' from the MD5 of '<seed>|<store>|<yyyy-mm-dd>'.

    The first 8 hex digits of the digest, read as an integer, modulo 100 pick
    the side, so a row's side depends only on its store and week: the same on
    every run, partitioning and row order, and shared by repeated rows.
    """
    key = F.concat(F.lit(f"{seed}|"), store.cast("string"), F.lit("|"),
                   F.date_format(date, "yyyy-MM-dd"))
    bucket = F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long"), F.lit(100))
    return F.when(bucket < test_percent, F.lit("test")).otherwise(F.lit("train"))
