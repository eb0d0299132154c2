"""Small file-system calls through Hadoop's FileSystem, so any cluster URI works."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The path's file system and the path, as Hadoop objects."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def file_sizes(spark: SparkSession, paths: Iterable[str]) -> dict[str, int]:
    """Bytes of each file, by listing every folder once; names are as Spark's ``inputFiles`` gives them."""
    by_folder: dict[str, dict[str, str]] = {}
    for path in paths:
        folder, name = path.rsplit("/", 1)
        by_folder.setdefault(folder, {})[name] = path
    sizes = {}
    for folder, names in by_folder.items():
        # inputFiles gives URIs, in which special characters are escaped
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(folder))
        for status in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p):
            if status.getPath().getName() in names:
                sizes[names[status.getPath().getName()]] = status.getLen()
    return sizes
