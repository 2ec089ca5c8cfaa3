"""Helpers of the training-data operators: tables that cut a long plan, and
reproducible random numbers.

Intermediate tables go to the folder that ``spark.checkpoint.dir`` names,
which every executor of a cluster can reach. A lost executor then costs only
its running tasks: finished tables are read again, never recomputed.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder for intermediate tables. Only a session
    without one, such as a local test, gets a fresh local folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="shared-tables-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read
    back, so that later steps neither recompute it nor depend on lineage."""
    path = f"{shared_folder(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column) -> Column:
    """The fold 0 to 4 of a row key: crc32 of its text, modulo 5."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(5))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mixed(x: np.ndarray) -> np.ndarray:
    """splitmix64 finalizer: spreads every input bit over all 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def uniform(seed: np.ndarray, counter: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that depend on seed and counter alone, so a rerun,
    another partitioning or another batch size draws the same ones."""
    bits = mixed(mixed(seed + GOLDEN) + (counter.astype(np.uint64) + np.uint64(1)) * GOLDEN)
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
