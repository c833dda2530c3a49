"""Loading delivery files whose columns have other types than expected, or are missing.

One Parquet read has one schema, so files are grouped by the types that they declare, each group
is read as it was written, and its columns are then converted. There are only as many groups as
there are combinations of types.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators.series import to_local_time
from sensorlake.schema import FILE_NAME, READING_COLUMNS, READING_SCHEMA, TIMESTAMP
from sensorlake.session import materialize
from sensorlake.sources.deliveries import BATCH_FILES, read_delivery_files, relative_file_name


def _declared(column: str) -> Column:
    return F.get(F.filter("fields", lambda field: field["name"] == column), F.lit(0))["type"]


def _batches(names: DataFrame) -> Iterator[list[str]]:
    """The values of the only column, so many at a time as one read takes, in order, so that few folders are in a batch."""
    values = (r[0] for r in names.orderBy(names.columns[0]).toLocalIterator())
    while batch := list(islice(values, BATCH_FILES)):
        yield batch


def _type_name(kind: pa.DataType) -> str:
    """The name of the type that Spark gives a column of a Parquet file."""
    if pa.types.is_timestamp(kind):
        return "timestamp" if kind.tz else "timestamp_ntz"
    names = {
        pa.float64(): "double", pa.float32(): "float", pa.int64(): "bigint", pa.int32(): "int",
        pa.date32(): "date", pa.bool_(): "boolean",
    }
    return names.get(kind, "string")


def read_footers(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """The columns of each of ``files`` as the file itself states them; absent and unreadable files have no row.

    Each file is fetched whole by the task that looks into it, which suits daily deliveries.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                try:
                    file = pq.ParquetFile(io.BytesIO(content.as_py()))
                    fields = [{"name": f.name, "type": _type_name(f.type)} for f in file.schema_arrow]
                    found.append({FILE_NAME: name, "fields": fields})
                except (pa.ArrowException, OSError):
                    continue
            kind = pa.list_(pa.struct([("name", pa.string()), ("type", pa.string())]))
            yield pa.RecordBatch.from_pylist(found, pa.schema([(FILE_NAME, pa.string()), ("fields", kind)]))

    kind = f"{FILE_NAME} string, fields array<struct<name: string, type: string>>"
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    there = listed.select("path", relative_file_name(root).alias(FILE_NAME)).join(files, FILE_NAME, "left_semi")
    parts = [spark.createDataFrame([], kind)]
    for paths in _batches(there.select("path")):
        contents = spark.read.format("binaryFile").load(paths).select(relative_file_name(root).alias(FILE_NAME), "content")
        parts.append(contents.mapInArrow(look, kind))
    return reduce(DataFrame.union, parts)


def declared_types(files: DataFrame, schemas: DataFrame) -> DataFrame:
    """Each file with the type that it declares for every reading column, null for a column that it lacks.

    The first of equal names counts. A file without a row in ``schemas`` has the expected types.
    """
    expected = {f.name: F.lit(f.dataType.simpleString()) for f in READING_SCHEMA}
    unknown = F.col("fields").isNull()
    return files.select(FILE_NAME).distinct().join(schemas.select(FILE_NAME, "fields"), FILE_NAME, "left").select(
        FILE_NAME, *[F.when(unknown, expected[c]).otherwise(F.lower(_declared(c))).alias(c) for c in READING_COLUMNS]
    )


def _as_readings(rows: DataFrame) -> DataFrame:
    """Rows in the reading schema: text is parsed, instants become UTC wall time, missing columns are null."""
    if TIMESTAMP in rows.columns and isinstance(rows.schema[TIMESTAMP].dataType, T.TimestampType):
        rows = to_local_time(rows, target_timezone="UTC", output=TIMESTAMP, iso_output=None)
    return rows.select(
        *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in READING_SCHEMA],
        FILE_NAME,
    )


def read_drifted_files(spark: SparkSession, root: str, files: DataFrame, schemas: DataFrame) -> DataFrame:
    """All rows of ``files`` (by ``file_name`` below ``root``) in the reading schema, with their file's name.

    ``schemas`` has the declared columns of each file; those of a file without a row there are
    taken from the file. What can't be read is passed over: :func:`incomplete_files` lists it.
    """
    undeclared = files.join(schemas, FILE_NAME, "left_anti")
    if not undeclared.isEmpty():
        schemas = schemas.select(FILE_NAME, "fields").union(read_footers(spark, root, undeclared).select(FILE_NAME, "fields"))
    types = materialize(declared_types(files, schemas), "declared-types")
    parts = [spark.createDataFrame([], T.StructType([*READING_SCHEMA.fields, T.StructField(FILE_NAME, T.StringType())]))]
    for kinds in types.select(*READING_COLUMNS).distinct().collect():
        schema = T.StructType.fromDDL(", ".join(f"`{c}` {kinds[c]}" for c in READING_COLUMNS if kinds[c]))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(kinds[c])) for c in READING_COLUMNS])
        for batch in _batches(types.where(same).select(FILE_NAME)):
            parts.append(_as_readings(read_delivery_files(spark, root, batch, schema)))
    return reduce(DataFrame.unionByName, parts)


def incomplete_files(spark: SparkSession, root: str, files: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``files`` of which ``rows`` has fewer rows than they state, with both numbers.

    ``n_rows`` is null for files that are absent or damaged so far that they state nothing.
    Without any column to read, Spark counts the rows that a file states.
    """
    # The digest makes Spark read all columns, so that only rows that can be read count as loaded.
    digest = F.max(F.xxhash64(*rows.columns)).alias("_digest")
    loaded = rows.groupBy(FILE_NAME).agg(F.count(F.lit(1)).alias("n_loaded"), digest).where("_digest IS NOT NULL").drop("_digest")
    count = F.count(F.lit(1)).alias("n_rows")
    names = files.select(FILE_NAME).dropna().distinct()
    parts = [read_delivery_files(spark, root, batch).groupBy(FILE_NAME).agg(count) for batch in _batches(names)]
    stated = reduce(DataFrame.union, parts, spark.createDataFrame([], f"{FILE_NAME} string, n_rows long"))
    compared = names.join(stated, FILE_NAME, "left").join(loaded, FILE_NAME, "left").fillna(0, ["n_loaded"])
    return compared.where(F.col("n_rows").isNull() | (F.col("n_loaded") < F.col("n_rows")))
