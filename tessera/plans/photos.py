"""Jobs over a labelled photo collection (``photo_files``).

A labelled image is a file exactly one folder below the collection root with
a jpg/jpeg/JPG/JPEG extension; its folder is its class.  The jobs list the
images, clean up folder names into labels, build the stable split manifest,
count classes, export numbered copies and draw class-balanced samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import normalize_label
from tessera.operators import splits
from tessera.operators.ordinals import row_numbers
from tessera.operators.scores import read_label_list
from tessera.plans.common import output_dir, sub, write_parquet
from tessera.sources.images import class_position, empty_files, files_below, labelled_images, png_shape
from tessera.tables import read_table

PHOTO_ROOT = "/data/photos"
CLASSES_PATH = "models/bow_v1/classes.txt"
MAX_TRAINABLE = (1 << 27) - 1
MIN_IMAGES = 20


def _photos(spark, tables_dir):
    return labelled_images(read_table(spark, tables_dir, "photo_files").select("path", "length"), PHOTO_ROOT)


def list_labeled_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled images with their folder name and the folder's position in
    the class list (-1 when absent)."""
    classes = read_label_list(read_table(spark, tables_dir, "model_files"), CLASSES_PATH)
    return _photos(spark, tables_dir).select(
        "path", F.col("folder").alias("label_name"),
        class_position(F.col("folder"), classes).alias("class_id"), "length")


def import_image_folder(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The labelled images of a real folder of class subfolders, with label,
    size and channels.

    The table is written with each file's bytes; labelled files that are not
    complete PNG images go to the quarantine table beside it.  A file is read
    from storage once."""
    out = output_dir(spark, "import_image_folder", out_dir)
    files = labelled_images(files_below(spark, root, "*.{jpg,jpeg,JPG,JPEG}"), "")
    status = F.when(F.col("shape").isNull(), "unreadable").otherwise("image").alias("status")
    rows = (files.withColumn("shape", png_shape())
            .select(F.expr("substring(path, 2)").alias("path"), normalize_label("folder").alias("label"), "length",
                    "shape.*", "content", status))
    written = write_parquet(rows, sub(out, "files"), partition_by="status")
    empty = labelled_images(empty_files(spark, root), "").select(F.expr("substring(path, 2)").alias("path"), "length")
    written.filter("status = 'unreadable'").select("path", "length").unionByName(empty).write.mode(
        "overwrite").parquet(sub(out, "quarantine"))
    return written.filter("status = 'image'").select("path", "label", "length", "height", "width", "n_channels")


def label_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each folder's normalized label and how many folders share it."""
    per_folder = (_photos(spark, tables_dir).groupBy("folder")
                  .agg(F.count(F.lit(1)).alias("n_images"))
                  .withColumn("label", normalize_label("folder")))
    shared = per_folder.groupBy("label").agg(F.count(F.lit(1)).alias("n_folders"))
    return per_folder.join(shared, "label").select("folder", "label", "n_images", "n_folders")


def manifest(spark: SparkSession, tables_dir: str, testing_pct: float = 10.0,
             validation_pct: float = 10.0) -> DataFrame:
    images = _photos(spark, tables_dir).withColumn("label", normalize_label("folder"))
    return splits.hash_split(images, "path", testing_pct, validation_pct).select(
        "path", "label", "split", "p")


def class_inventory_of(manifest_df: DataFrame) -> DataFrame:
    """Images per label and split, with the warnings a trainer needs."""
    counts = manifest_df.groupBy("label").agg(
        F.count_if(F.col("split") == "training").alias("n_training"),
        F.count_if(F.col("split") == "testing").alias("n_testing"),
        F.count_if(F.col("split") == "validation").alias("n_validation"),
        F.count(F.lit(1)).alias("n_total"))
    n_labels = counts.count()
    return counts.select(
        "label", "n_training", "n_testing", "n_validation", "n_total",
        (F.col("n_total") < MIN_IMAGES).alias("few_images"),
        (F.col("n_total") > MAX_TRAINABLE).alias("too_many"),
        ((F.col("n_training") == 0) | (F.col("n_testing") == 0) | (F.col("n_validation") == 0))
        .alias("has_empty_split"),
        F.lit(n_labels < 2).alias("too_few_classes"))


def image_split_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stable training/testing/validation manifest, written partitioned by
    split, with the class inventory warnings written beside it."""
    out = output_dir(spark, "image_split_manifest", out_dir)
    written = write_parquet(manifest(spark, tables_dir), sub(out, "manifest"), partition_by="split")
    warnings = class_inventory_of(written).filter(
        "few_images OR too_many OR has_empty_split OR too_few_classes")
    warnings.write.mode("overwrite").parquet(sub(out, "warnings"))
    return written.select("path", "label", "split", "p")


def duplicate_image_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images whose bytes also occur in another split or under another label.

    Files are matched by length and digest, so no image bytes are shuffled."""
    files = read_table(spark, tables_dir, "photo_files").select("path", "content").filter(F.octet_length("content") > 0)
    keyed = files.select("path", F.octet_length("content").alias("size"), F.sha2("content", 256).alias("digest"))
    images = manifest(spark, tables_dir).select("path", "label", "split").join(keyed, "path")
    groups = images.groupBy("size", "digest").agg(
        F.count(F.lit(1)).alias("n_copies"), F.countDistinct("split").cast("int").alias("n_splits"),
        F.countDistinct("label").cast("int").alias("n_labels")).filter("n_splits > 1 OR n_labels > 1")
    return images.join(groups, ["size", "digest"]).select("path", "label", "split", "n_copies", "n_splits", "n_labels")


def class_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_inventory_of(manifest(spark, tables_dir))


def numbered_image_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number each folder's images 1..n by path and write their bytes,
    unchanged, under (folder, number)."""
    numbered = row_numbers(_photos(spark, tables_dir).select("path", "folder"), ["path"], groups=["folder"],
                           name="image_no", start=1)
    numbered = numbered.withColumn("image_no", F.col("image_no").cast("int"))
    content = read_table(spark, tables_dir, "photo_files").select("path", "content")
    out = sub(output_dir(spark, "numbered_image_export", out_dir), "images")
    numbered.join(content, "path").select("folder", "image_no", "path", "content").write.mode("overwrite") \
        .partitionBy("folder").parquet(out)
    return numbered.select("path", "folder", "image_no")


def balanced_sample(spark: SparkSession, tables_dir: str, split: str = "training",
                    n: int = 1000, seed: int = 11) -> DataFrame:
    """``n`` class-balanced draws with replacement from one split."""
    rows = manifest(spark, tables_dir).filter(F.col("split") == split).select("path", "label")
    return splits.balanced_sample(rows, "label", n, seed).select("draw_no", "path", "label")


# ------------------------------------------------------ the same results in SQL

LABELLED_SQL = r"""
WITH classes AS (
    SELECT line AS folder, CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS class_id
    FROM (SELECT DISTINCT line_no, line FROM model_files WHERE path = 'models/bow_v1/classes.txt')
),
images AS (
    SELECT path, length, content,
           regexp_extract(path, '^/data/photos/([^/]+)/[^/]+\.(jpg|jpeg|JPG|JPEG)$', 1) AS folder
    FROM photo_files
    WHERE regexp_matches(path, '^/data/photos/([^/]+)/[^/]+\.(jpg|jpeg|JPG|JPEG)$')
),
manifest AS (
    SELECT path, label, CASE WHEN p < 10 THEN 'validation' WHEN p < 20 THEN 'testing'
                             ELSE 'training' END AS split, p
    FROM (
        SELECT path, regexp_replace(lower(folder), '[^a-z0-9]+', ' ', 'g') AS label,
               (CAST(('0x' || right(sha1(regexp_replace(path, '_nohash_.*$', '')), 7)) AS BIGINT)
                    % 134217728) * 100.0 / 134217727 AS p
        FROM images
    )
)
"""

LIST_LABELED_IMAGES_SQL = LABELLED_SQL + """
SELECT i.path, i.folder AS label_name, coalesce(c.class_id, -1) AS class_id, i.length
FROM images i LEFT JOIN classes c ON c.folder = i.folder
"""

LABEL_NORMALIZATION_SQL = LABELLED_SQL + """
SELECT folder, label, n_images, count(*) OVER (PARTITION BY label) AS n_folders
FROM (SELECT folder, regexp_replace(lower(folder), '[^a-z0-9]+', ' ', 'g') AS label,
             count(*) AS n_images
      FROM images GROUP BY folder)
"""

IMAGE_SPLIT_MANIFEST_SQL = LABELLED_SQL + """
SELECT path, label, split, p FROM manifest
"""

CLASS_INVENTORY_SQL = LABELLED_SQL + """
SELECT label, n_training, n_testing, n_validation, n_total,
       n_total < 20 AS few_images, n_total > 134217727 AS too_many,
       (n_training = 0 OR n_testing = 0 OR n_validation = 0) AS has_empty_split,
       (count(*) OVER ()) < 2 AS too_few_classes
FROM (
    SELECT label, count(*) FILTER (WHERE split = 'training') AS n_training,
           count(*) FILTER (WHERE split = 'testing') AS n_testing,
           count(*) FILTER (WHERE split = 'validation') AS n_validation,
           count(*) AS n_total
    FROM manifest GROUP BY label
)
"""

NUMBERED_IMAGE_EXPORT_SQL = LABELLED_SQL + """
SELECT path, folder, CAST(row_number() OVER (PARTITION BY folder ORDER BY path) AS INTEGER) AS image_no
FROM images
"""
