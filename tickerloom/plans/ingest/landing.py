"""Land source files in the raw zone, which stores them exactly as received."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    md5,
    raise_error,
    translate,
    when,
)

from tickerloom.plans.ingest.deliveries import get_latest_deliveries
from tickerloom.sources.published import TableSet
from tickerloom.sources.raw_zone import read_files, write_files
from tickerloom.sources.scratch import resolve_output_folder
from tickerloom.sources.tables import read_table


def _validate_path_segment(column: str) -> Column:
    """Return the column unchanged, failing the job if a value could allow path traversal."""
    is_unsafe = col(column).rlike(r"(?:\A|/)\.{0,2}(?:/|\z)|\x00")
    error_message = format_string(f"Unsafe {column} in a delivery: '%s'", column)
    return when(is_unsafe, raise_error(error_message)).otherwise(col(column))


def _with_landing_path(deliveries: DataFrame) -> DataFrame:
    path = concat_ws(
        "/",
        lit("datasets"),
        _validate_path_segment("dataset_folder"),
        _validate_path_segment("file_name"),
    )
    with_folder = deliveries.withColumn(
        "dataset_folder", translate("dataset", "/", "_")
    )
    return with_folder.withColumn("path", path)


def _publish(files: DataFrame, root: str) -> DataFrame:
    files = files.select(
        "file_id", "kind", "path", "dataset_folder", "file_name", "content"
    )
    with TableSet(files.sparkSession, f"{root}/landing").update() as transaction:
        return transaction.replace("landed_files", write_files(files, root))


def land(deliveries: DataFrame, root: str) -> DataFrame:
    """Write the latest delivery for each path and publish a manifest."""
    return _publish(
        get_latest_deliveries(_with_landing_path(deliveries), ["path"]), root
    )


def land_current_files(
    deliveries: DataFrame, root: str, kind: str | None = None
) -> DataFrame:
    """Write the latest delivery of each file, optionally filtered by kind, and publish a manifest.

    Datasets such as ``a/b`` and ``a_b`` share a folder. If their paths collide, the newer file
    keeps the path and the older one is landed under ``displaced/<MD5 of its dataset>/``.
    """
    with_path = _with_landing_path(deliveries)
    latest_per_path = get_latest_deliveries(with_path, ["path"]).select(
        "file_id", col("path").alias("held")
    )
    fallback_path = concat_ws(
        "/", lit("displaced"), md5("dataset"), _validate_path_segment("file_name")
    )
    files = get_latest_deliveries(with_path)
    if kind:
        files = files.filter(col("kind") == kind)
    files = files.join(latest_per_path, "file_id", "left")
    return _publish(files.withColumn("path", coalesce("held", fallback_path)), root)


def read_landed_files(manifest: DataFrame, root: str, kind: str) -> DataFrame:
    """Read ``file_id`` and ``content`` of the landed files of one kind from the raw zone."""
    return read_files(manifest.filter(col("kind") == kind), root)


def land_source_files(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Land every source file under ``datasets/<dataset>/`` and return the manifest.

    A redelivery overwrites the earlier file. Size and checksum are computed from the written files.
    """
    manifest = land(
        read_table(spark, data_dir, "source_files"),
        resolve_output_folder(spark, output_root),
    )
    return manifest.select(
        "path", "dataset_folder", "file_name", "size_bytes", "sha256"
    )
