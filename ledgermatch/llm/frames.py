"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgermatch.llm.arrays import byte_lengths, split_by_size
from ledgermatch.session import estimated_bytes
from ledgermatch.sources.scratch import materialize

# Bytes of text a task processes at a time, unless a single text is larger.
SLICE_BYTES = 4 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def with_computed_columns(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[..., Sequence],
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` using an Arrow UDF, replacing any with the same names.

    ``func`` receives Arrow arrays of the non-null ``text`` and of ``extra_cols``, in slices of
    bounded text size. It returns one sequence of values per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start, stop in split_by_size(byte_lengths(arrays[0]), SLICE_BYTES):
            outputs = func(*(array[start:stop] for array in arrays))
            field_arrays = [
                pa.array(values, field.type)
                for values, field in zip(outputs, arrow_type, strict=True)
            ]
            results.append(
                pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))
            )
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so a downstream filter on its output doesn't evaluate it twice.
    compute_udf = arrow_udf(compute_batch, schema).asNondeterministic()
    temp_col = f"computed_{uuid.uuid4().hex}"
    computed_df = df.withColumn(temp_col, compute_udf(text, *extra_cols))
    return computed_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is too small to use every core; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimated_bytes(df) < parallelism * SLICE_BYTES
        else df
    )


def sample_by_hash(df: DataFrame, hash_col: Column, target_rows: int) -> DataFrame:
    """Sample about twice ``target_rows`` rows, keeping those with the lowest 64-bit ``hash_col``.

    A limit alone would shuffle ``target_rows`` rows from every partition into a single partition.
    """
    fraction = min(1.0, (2 * target_rows + 100) / max(df.count(), 1))
    return df.where(hash_col / 2.0**64 + 0.5 <= fraction)


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
