"""GeoJSON exports, written as a directory of standalone FeatureCollection files."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from wellstead.sources.exports import replacing


def export_geojson(
    df: DataFrame,
    path: str,
    geometry: Column,
    properties: Sequence[str],
    bundle_bytes: int = 8 << 20,
) -> DataFrame:
    """Write one feature per row, replacing any previous export.

    Each file holds about ``bundle_bytes`` of Arrow data, which is two to three times as large in
    JSON. Empty input produces a single empty collection. Returns the features as read back, with
    the columns ``type``, ``geometry`` and ``properties``.
    """
    spark = df.sparkSession
    feature = struct(
        lit("Feature").alias("type"),
        geometry.alias("geometry"),
        struct(*properties).alias("properties"),
    )
    batched_df = _batch_features(df.select(feature.alias("feature")), bundle_bytes)
    type_col = lit("FeatureCollection").alias("type")
    observation = Observation()
    collections_df = batched_df.select(type_col, "features").observe(
        observation, count("*").alias("files")
    )
    with replacing(spark, path) as staging_path:
        collections_df.write.options(maxRecordsPerFile=1, ignoreNullFields=False).json(
            staging_path
        )
        if not observation.get.get("files"):
            # For a plan with no partitions, Spark writes an empty file, which is invalid GeoJSON.
            empty_collection_df = spark.range(1, numPartitions=1).select(
                type_col, F.array().alias("features")
            )
            empty_collection_df.write.json(staging_path, mode="overwrite")
    exported_df = spark.read.schema(collections_df.schema).json(path, mode="FAILFAST")
    return exported_df.select(inline("features"))


def _batch_features(df: DataFrame, bundle_bytes: int) -> DataFrame:
    """Group features into arrays of bounded size within each partition, without a shuffle."""
    feature_type = df.schema["feature"].dataType.toNullable()
    arrow_type = to_arrow_type(feature_type)

    def batch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_single_row(chunks: list[pa.Array]) -> pa.RecordBatch:
            values = pa.concat_arrays(chunks)
            array = pa.ListArray.from_arrays([0, len(values)], values)
            return pa.record_batch([array], names=["features"])

        buffer = []
        for batch in batches:
            if sum(chunk.nbytes for chunk in buffer) >= bundle_bytes:
                yield to_single_row(buffer)
                buffer = []
            buffer.append(batch.column(0))
        # Spark writes a file for the first partition even if it is empty; it must be valid GeoJSON.
        if buffer or TaskContext.get().partitionId() == 0:
            yield to_single_row(buffer or [pa.array([], arrow_type)])

    return df.mapInArrow(
        batch_partition, StructType([StructField("features", ArrayType(feature_type))])
    )
