"""Whole text files by path, with missing files reported as rows instead of errors.

The files below a root folder are read once, each as one row with its
whole content, and matched to the requested paths with a join, so the
existence check is part of the Spark job rather than a loop over paths on
the driver. A requested path names a file or a folder, relative to the root.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import path_exists

MISSING_FILE = "file not found"


def _relative(full: Column, root: str) -> Column:
    """``full`` (a file URI) relative to ``root``, without a scheme."""
    bare = F.regexp_replace(full, r"^file:(//)?", "")
    prefix = re.sub(r"^file:(//)?", "", root.rstrip("/")) + "/"
    return F.when(F.startswith(bare, F.lit(prefix)), F.substring(bare, len(prefix) + 1, 1 << 30)).otherwise(bare)


_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _file_source(spark: SparkSession, root: str) -> DataFrame:
    """The files below ``root`` as a binary-file scan.

    Folders are listed by a Spark job sized to the cluster's parallelism
    rather than one task per folder, which keeps listing a tree of many small
    folders fast; the session setting is restored afterwards.
    """
    previous = spark.conf.get(_LISTING_PARALLELISM, None)
    spark.conf.set(_LISTING_PARALLELISM, str(max(8, spark.sparkContext.defaultParallelism * 4)))
    try:
        return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    finally:
        if previous is None:
            spark.conf.unset(_LISTING_PARALLELISM)
        else:
            spark.conf.set(_LISTING_PARALLELISM, previous)


def read_documents(spark: SparkSession, root: str, requested: DataFrame, path_col: str = "path") -> DataFrame:
    """One row per requested path and file found under it.

    Columns: the requested ``path``, ``file`` (relative path of a file found,
    NULL when none), ``found``, ``text`` (whole file) and ``error`` (NULL,
    or "file not found").
    """
    if path_exists(spark, root):
        source = _file_source(spark, root)
        # Whole contents, one row per non-empty file.
        contents = source.select(_relative(F.col("path"), root).alias("file"),
                                 F.decode(F.col("content"), "UTF-8").alias("text"))
        # File scans skip empty files; the source's file listing supplies them with empty text.
        listing = (spark.createDataFrame([(unquote(p),) for p in source.inputFiles()], "uri string")
                        .select(_relative(F.col("uri"), root).alias("file")))
        files = (listing.join(contents, "file", "left")
                        .select("file", F.coalesce(F.col("text"), F.lit("")).alias("text")))
    else:
        files = spark.createDataFrame([], "file string, text string")
    parent = F.regexp_replace("file", "/[^/]*$", "")
    keyed = files.select("file", "text", F.explode(F.array_distinct(F.array(F.col("file"), parent))).alias("_key"))
    wanted = requested.select(F.regexp_replace(F.col(path_col), "/+$", "").alias("path"))
    joined = wanted.join(keyed, wanted["path"] == keyed["_key"], "left")
    found = F.col("file").isNotNull()
    return joined.select("path", "file", found.alias("found"), "text",
                         F.when(~found, F.lit(MISSING_FILE)).alias("error"))
