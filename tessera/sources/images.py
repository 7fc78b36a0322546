"""Labelled image collections: ``<root>/<class folder>/<name>.<ext>``.

The listing may come from ``spark.read.format('binaryFile')`` over the root
or from a table with the same columns (``path``, ``modification_time``,
``length``, ``content``).  Only the path decides whether a file is a
labelled image; its bytes are not opened here.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

IMAGE_EXTENSIONS = ("jpg", "jpeg", "JPG", "JPEG")
#: Signature and header chunk that open a PNG file, and the chunk that ends it.
PNG_START = b"\x89PNG\r\n\x1a\n\x00\x00\x00\rIHDR"
PNG_END = b"\x00\x00\x00\x00IEND\xaeB`\x82"
#: Channels by PNG color type: gray, RGB, palette, gray with alpha, RGB with alpha.
PNG_CHANNELS = {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}


def read_binary_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """List files one folder below ``root`` with their bytes."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(root))


def _folder(spark: SparkSession, root: str):
    """The file system of ``root``, and ``root`` as that file system writes it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path).toString().rstrip("/")


def files_below(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """``read_binary_files`` with ``path`` relative to ``root``, starting with
    '/', however the root is written.  Spark's reader leaves out empty files."""
    start = len(_folder(spark, root)[1]) + 1
    return read_binary_files(spark, root, glob).withColumn("path", F.expr(f"substring(path, {start})"))


def empty_files(spark: SparkSession, root: str) -> DataFrame:
    """Files without content one folder below ``root``: ``path`` as in
    ``files_below``, and ``length``.  Comes from the listing alone."""
    fs, base = _folder(spark, root)
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/*/*")) or []
    paths = [f.getPath().toString()[len(base):] for f in found if f.getLen() == 0 and f.isFile()]
    return spark.createDataFrame([(p, 0) for p in paths], "path string, length long")


def png_shape(content: str = "content") -> Column:
    """Struct of height, width and n_channels from a PNG file's header; null
    unless the file has both its header and its closing chunk."""
    def number(at, size):
        return F.conv(F.hex(F.substring(content, at, size)), 16, 10).cast("int")

    channels = F.element_at(F.create_map(*[F.lit(v) for pair in PNG_CHANNELS.items() for v in pair]), number(26, 1))
    complete = (F.startswith(F.col(content), F.lit(PNG_START)) & F.contains(F.col(content), F.lit(PNG_END))
                & channels.isNotNull())
    return F.when(complete, F.struct(number(21, 4).alias("height"), number(17, 4).alias("width"),
                                     channels.alias("n_channels")))


def labelled_pattern(root: str, extensions: Sequence[str] = IMAGE_EXTENSIONS) -> str:
    exts = "|".join(re.escape(e) for e in extensions)
    return "^" + re.escape(root.rstrip("/")) + r"/([^/]+)/[^/]+\.(" + exts + ")$"


def labelled_images(files: DataFrame, root: str = "/data/photos",
                    extensions: Sequence[str] = IMAGE_EXTENSIONS) -> DataFrame:
    """Files exactly one folder below ``root`` whose extension is one of
    ``extensions`` (case-sensitive), with ``folder`` the folder name as is."""
    pattern = labelled_pattern(root, extensions)
    return (files.filter(F.col("path").rlike(pattern))
            .withColumn("folder", F.regexp_extract("path", pattern, 1)))


def class_position(folder_col, classes: list[str]):
    """0-based position of the folder in an ordered class list, -1 when absent."""
    arr = F.array(*[F.lit(c) for c in classes]) if classes else F.array().cast("array<string>")
    return (F.array_position(arr, folder_col) - 1).cast("int")
