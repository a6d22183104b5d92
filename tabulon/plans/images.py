"""Image tables: shape checks, validation with a quarantine, grids and rescaling.

Images are rows of (collection, label, height, width, flat row-major pixels).  All
work here is per-row array arithmetic in the JVM; only the shape census groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.order import ordinal
from tabulon.session import fresh_path
from tabulon.sources.tables import read_table

IMAGE_COLUMNS = ["image_id", "collection", "label", "height", "width", "pixels"]


def invalid_reason() -> Column:
    """First failing check, in order: null_pixels, wrong_size, null_element, null_label."""
    px = F.col("pixels")
    return (
        F.when(px.isNull(), F.lit("null_pixels"))
        .when(F.size(px) != F.col("height") * F.col("width"), F.lit("wrong_size"))
        .when(F.exists(px, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.col("label").isNull(), F.lit("null_label"))
    )


def valid_images_of(images: DataFrame) -> DataFrame:
    return images.where(invalid_reason().isNull()).select(*IMAGE_COLUMNS)


def quarantine_of(images: DataFrame) -> DataFrame:
    return images.select("image_id", invalid_reason().alias("reason")).where(F.col("reason").isNotNull())


def validate_images(spark: SparkSession, input_root: str, valid_path: str, quarantine_path: str) -> DataFrame:
    """Split images into valid rows and quarantined (image_id, reason) rows; write both."""
    images = read_table(spark, input_root, "images").withColumn("__reason", invalid_reason())
    images.where(F.col("__reason").isNull()).select(*IMAGE_COLUMNS).write.mode("overwrite").parquet(valid_path)
    images.where(F.col("__reason").isNotNull()).select(
        "image_id", F.col("__reason").alias("reason")
    ).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(valid_path)


def shapes_of(images: DataFrame) -> DataFrame:
    return images.groupBy(
        "collection", "height", "width", F.size("pixels").cast("int").alias("pixel_count")
    ).agg(F.count(F.lit(1)).alias("rows")).select(
        "collection", "height", "width",
        F.when(F.col("pixel_count") < 0, F.lit(None)).otherwise(F.col("pixel_count")).cast("int").alias("pixel_count"),
        "rows",
    )


def to_grid(pixels: Column | str, height: Column | str, width: Column | str) -> Column:
    """Row-major flat array -> array of ``height`` rows of ``width`` values."""
    px = F.col(pixels) if isinstance(pixels, str) else pixels
    h = F.col(height) if isinstance(height, str) else height
    w = F.col(width) if isinstance(width, str) else width
    return F.transform(F.sequence(F.lit(0), h - 1), lambda r: F.slice(px, r * w + 1, w))


def flatten_grid(grid: Column | str) -> Column:
    return F.flatten(F.col(grid) if isinstance(grid, str) else grid)


def rescale(pixels: Column | str, divisor: float = 255.0) -> Column:
    px = F.col(pixels) if isinstance(pixels, str) else pixels
    return F.transform(px, lambda x: x / F.lit(divisor))


def scans_of(images: DataFrame) -> DataFrame:
    """Valid scans with pixels scaled to [0, 1]."""
    return (
        valid_images_of(images)
        .where(F.col("collection") == "scans")
        .select("image_id", "label", rescale("pixels").alias("pixels"))
    )


def ordered_split_of(df: DataFrame, order_col: str, test_fraction: float = 0.5) -> DataFrame:
    """Leading rows by ``order_col`` (unique) train, the trailing ceil(f*n) rows test.

    Only the order column is sorted, to find the last training row; wide rows stay where they are.
    """
    n = df.select(F.count(F.lit(1))).scalar()
    ranked = ordinal(df.select(order_col), [], [F.asc(order_col)], name="__pos")
    last = ranked.where(F.col("__pos") <= n - F.ceil(F.lit(test_fraction) * n)).select(F.max(order_col)).scalar()
    return df.withColumn("split", F.when(F.col(order_col) <= last, F.lit("train")).otherwise(F.lit("test")))


def _images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "images")


def images_validate(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "images")
    return validate_images(spark, root, f"{base}/valid", f"{base}/quarantine")


def images_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """(image_id, reason) of every image the validation keeps out."""
    return quarantine_of(_images(spark, root))


def image_shapes(spark: SparkSession, root: str) -> DataFrame:
    return shapes_of(_images(spark, root))


def image_grid(spark: SparkSession, root: str) -> DataFrame:
    return valid_images_of(_images(spark, root)).select(
        "image_id", "collection", "label", to_grid("pixels", "height", "width").alias("grid")
    )


def scans_rescale(spark: SparkSession, root: str) -> DataFrame:
    return scans_of(_images(spark, root))


def digits_of(images: DataFrame) -> DataFrame:
    return valid_images_of(images).where(F.col("collection") == "digits")


def digits_ordered_split(spark: SparkSession, root: str, test_fraction: float = 0.5) -> DataFrame:
    digits = digits_of(_images(spark, root)).select("image_id")
    return ordered_split_of(digits, "image_id", test_fraction).select("image_id", "split")


# --- SQL definitions (DuckDB) --------------------------------------------------------

_VALID = (
    "(SELECT * FROM images WHERE pixels IS NOT NULL AND len(pixels) = height * width "
    "AND list_count(pixels) = len(pixels) AND label IS NOT NULL)"
)
IMAGES_VALIDATE_SQL = f"SELECT image_id, collection, label, height, width, pixels FROM {_VALID}"
IMAGES_QUARANTINE_SQL = """
SELECT image_id, CASE WHEN pixels IS NULL THEN 'null_pixels' WHEN len(pixels) <> height * width THEN 'wrong_size'
                      WHEN list_count(pixels) <> len(pixels) THEN 'null_element' ELSE 'null_label' END AS reason
FROM images
WHERE NOT (pixels IS NOT NULL AND len(pixels) = height * width AND list_count(pixels) = len(pixels) AND label IS NOT NULL)
"""
IMAGE_SHAPES_SQL = """
SELECT collection, height, width, len(pixels)::INTEGER AS pixel_count, count(*) AS rows
FROM images GROUP BY ALL
"""
IMAGE_GRID_SQL = f"""
SELECT image_id, collection, label,
       list_transform(range(0, height), lambda r: pixels[r * width + 1 : r * width + width]) AS grid
FROM {_VALID}
"""
SCANS_RESCALE_SQL = f"""
SELECT image_id, label, list_transform(pixels, lambda x: x / 255.0) AS pixels FROM {_VALID} WHERE collection = 'scans'
"""
DIGITS_ORDERED_SPLIT_SQL = f"""
SELECT image_id, CASE WHEN row_number() OVER (ORDER BY image_id) > count(*) OVER () - ceil(0.5 * count(*) OVER ())
                      THEN 'test' ELSE 'train' END AS split
FROM {_VALID} WHERE collection = 'digits'
"""
