"""Apply a row-level Python function to a DataFrame, using Arrow with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 256

#: Takes one Arrow scalar per input column and yields zero or more output rows.
RowFunction = Callable[..., Iterable[Sequence]]


def flat_map(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    make_row_fn: Callable[[], RowFunction],
) -> DataFrame:
    """Flat-map ``input_cols`` to the columns declared in ``output_ddl``, passing the other columns through.

    ``make_row_fn`` runs once per task, so the function it returns can reuse lookup tables and caches across rows.
    """
    passthrough_schema = df.drop(*input_cols).schema
    output_schema = StructType.fromDDL(output_ddl)
    output_fields = list(to_arrow_schema(output_schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_fn = make_row_fn()
        for batch in batches:
            indexed_rows = enumerate(
                zip(*batch.select(input_cols).columns, strict=True)
            )
            results = (
                (row_idx, *result)
                for row_idx, values in indexed_rows
                for result in row_fn(*values)
            )
            while chunk := list(islice(results, _ROWS_PER_BATCH)):
                row_indices, *columns = zip(*chunk, strict=True)
                outputs = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, output_fields, strict=True)
                ]
                passthrough = [
                    batch[name].take(list(row_indices))
                    for name in passthrough_schema.names
                ]
                yield pa.record_batch(
                    [*passthrough, *outputs],
                    [*passthrough_schema.names, *output_schema.names],
                )

    return df.mapInArrow(map_batches, StructType([*passthrough_schema, *output_schema]))
