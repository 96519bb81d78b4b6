"""Apply Python functions to text in size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from listenlake.session import overridden
from listenlake.sources.workspace import materialize

# Arrow batches are held off-heap, with one copy in the JVM and one in the Python worker.
SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def iter_utf8_bytes(column: pa.Array) -> Iterator[bytes]:
    """Yield the bytes of each string, copying one at a time. Values must be non-null."""
    return (text.as_buffer().to_pybytes() for text in column)


def materialize_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Materialize a plan that sends long texts to Python, using small Arrow batches."""
    with overridden(df.sparkSession, SMALL_ARROW_BATCH_CONF):
        return materialize(df, label)


def map_texts(
    df: DataFrame,
    mapper_factory: Callable[[], Callable[[bytes], tuple]],
    fields: str,
    label: str,
) -> DataFrame:
    """Replace the ``text`` column with the ``fields`` computed from it and materialize the result.

    Each task calls ``mapper_factory`` once to get a function that maps text bytes to those fields.
    """
    passthrough_schema = df.drop("text").schema
    derived_schema = StructType.fromDDL(fields)
    arrow_types = [to_arrow_type(field.dataType) for field in derived_schema]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for batch in filter(len, batches):
            results = zip(*map(mapper, iter_utf8_bytes(batch["text"])))
            columns = [
                *batch.select(passthrough_schema.names).columns,
                *map(pa.array, results, arrow_types),
            ]
            yield pa.record_batch(
                columns, names=passthrough_schema.names + derived_schema.names
            )

    output_schema = StructType(passthrough_schema.fields + derived_schema.fields)
    return materialize_in_small_batches(
        df.mapInArrow(map_batches, output_schema), label
    )
