"""Listing the landing folders of the lake.

A landing lake has a physical root (a mount or bucket prefix) and logical
folders below it, one per feed (``/lake/landing/SIASUS/`` for outpatient
files, ``/lake/landing/SIHSUS/`` for hospital files).  Paths are reported in
their logical form, exactly as written (never URL-encoded).

The listing includes empty files and names starting with ``_`` or ``.``,
which Spark's file sources skip.  Spark tasks list each feed folder's first
level and then its sub-folders in parallel; every folder is listed once and no
file name passes through the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospflow.functions import names

LISTING_SCHEMA = "path string, feed string, name string, length long, modified_at timestamp"
LISTING_COLUMNS = ["path", "feed", "name", "length", "modified_at"]

DEFAULT_FEEDS = {
    names.OUTPATIENT_FEED: "/lake/landing/SIASUS/",
    names.HOSPITAL_FEED: "/lake/landing/SIHSUS/",
}


def plain_path(uri: str) -> str:
    """A ``file:`` URI, however many slashes it has, as an ordinary path; other locations stay."""
    return re.sub(r"^file:/+", "/", uri)


@dataclass(frozen=True)
class LandingLake:
    """Where the landing files live: physical ``root`` plus logical feed folders.

    A ``file:`` root is kept as an ordinary path, so that listing, reading and the paths that Spark reports agree.
    """

    root: str
    feeds: dict = field(default_factory=lambda: dict(DEFAULT_FEEDS))

    def __post_init__(self) -> None:
        object.__setattr__(self, "root", plain_path(self.root))

    def physical(self, logical: str) -> str:
        return self.root.rstrip("/") + logical

    def logical(self, physical: str) -> str:
        base = self.root.rstrip("/")
        return physical[len(base):] if base and physical.startswith(base) else physical


def _filesystem(uri: str):
    """File system and path of a location; Spark's names for S3 and for mounted folders are known."""
    import pyarrow.fs as pafs
    uri = re.sub(r"^dbfs:/+", "/dbfs/", re.sub(r"^s3[an]://", "s3://", plain_path(uri)))
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def _list_tree(rows) -> list[tuple]:
    import pyarrow.fs as pafs
    out = []
    for root_uri, logical_root, feed, recursive in rows:
        fs, base = _filesystem(root_uri)
        selector = pafs.FileSelector(base, recursive=bool(recursive), allow_not_found=True)
        for info in fs.get_file_info(selector):
            folder = info.type == pafs.FileType.Directory
            if info.type != pafs.FileType.File and (recursive or not folder):
                continue
            rel = info.path[len(base.rstrip("/")):]
            logical = logical_root.rstrip("/") + rel
            out.append((logical, feed, logical.rsplit("/", 1)[-1], 0 if folder else info.size,
                        pd.Timestamp(info.mtime) if info.mtime is not None else None, folder))
    return out


def _list_batches(batches):
    for pdf in batches:
        rows = _list_tree(pdf[["root_uri", "logical_root", "feed", "recursive"]].itertuples(index=False))
        yield pd.DataFrame(rows, columns=[*LISTING_COLUMNS, "folder"])


def list_landing(spark: SparkSession, lake: LandingLake) -> DataFrame:
    """Every file under the feed folders: path, feed, name, length, modified_at."""
    feeds = spark.createDataFrame([(lake.physical(folder), folder, feed, False) for feed, folder in lake.feeds.items()],
                                  "root_uri string, logical_root string, feed string, recursive boolean")
    schema = f"{LISTING_SCHEMA}, folder boolean"
    first = feeds.mapInPandas(_list_batches, schema).checkpoint()
    folders = (first.where("folder").repartition(spark.sparkContext.defaultParallelism)
               .select(F.concat(F.lit(lake.root.rstrip("/")), "path").alias("root_uri"), F.col("path").alias("logical_root"),
                       "feed", F.lit(True).alias("recursive")))
    return first.where("NOT folder").unionByName(folders.mapInPandas(_list_batches, schema)).select(*LISTING_COLUMNS)


def manifest(listing: DataFrame) -> DataFrame:
    """The listing with each name's extension (text after its last dot, NULL without)."""
    return listing.select("path", "feed", "name", names.extension("name").alias("extension"), "length")


def with_physical(files: DataFrame, lake: LandingLake) -> DataFrame:
    """Add the physical location of each logical path."""
    return files.withColumn("physical", F.concat(F.lit(lake.root.rstrip("/")), F.col("path")))


def _stat_batches(root: str, feeds: dict):
    import pyarrow.fs as pafs

    def stat(batches):
        for pdf in batches:
            rows = []
            for logical in pdf["path"]:
                feed = next((f for f, folder in feeds.items() if logical.startswith(folder)), None)
                if feed is None:
                    continue
                fs, local = _filesystem(root.rstrip("/") + logical)
                info = fs.get_file_info(local)
                if info.type != pafs.FileType.File:
                    continue
                rows.append((logical, feed, logical.rsplit("/", 1)[-1], info.size,
                             pd.Timestamp(info.mtime) if info.mtime is not None else None))
            yield pd.DataFrame(rows, columns=["path", "feed", "name", "length", "modified_at"])
    return stat


def stat_paths(lake: LandingLake, paths: DataFrame) -> DataFrame:
    """Listing rows for the given logical paths that exist as files under a feed folder.

    Used when notifications name the files: only those files are looked up,
    by Spark tasks, instead of listing the whole lake.
    """
    return paths.select("path").distinct().mapInPandas(_stat_batches(lake.root, dict(lake.feeds)), LISTING_SCHEMA)
