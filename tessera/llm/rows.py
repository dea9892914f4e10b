"""Computing columns from texts in Arrow batches, with the other columns carried along."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_ROWS = 500  # texts handled at a time, so that a worker's memory stays small

# Called once per task; returns the function that turns a list of texts (UTF-8
# bytes or None), and one more list per further input, into one Arrow array or
# Python list per computed column.
Start = Callable[[], Callable[..., Sequence]]


def annotate(documents: DataFrame, start: Start, added: str, carry: Sequence[Column | str] | None = None,
             inputs: Sequence[str] = ("text",)) -> DataFrame:
    """The carried columns of ``documents`` with the columns that ``start`` computes from ``inputs``.

    ``added`` is the DDL schema of the computed columns. Without ``carry``, the
    whole row travels in one struct column ``row``: its own column names can
    then never clash with computed ones, and ``select("row.*")`` restores it.
    """
    carried = documents.select(*(carry if carry is not None else [F.struct("*").alias("row")]))
    new = T.StructType.fromDDL(added)
    schema = T.StructType([*carried.schema.fields, *new.fields])
    read = [F.col(inputs[0]).cast("string").cast("binary"), *map(F.col, inputs[1:])]
    source = documents.select(*[c.alias(f"_input{i}") for i, c in enumerate(read)],
                              *(carry if carry is not None else [F.struct("*").alias("row")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        types = None
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                found = compute(*[part.column(i).to_pylist() for i in range(len(inputs))])
                types = types or arrow_types(new)
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                          for x, kind in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[len(inputs):], *arrays], names=schema.names)

    return source.mapInArrow(run, schema)


def arrow_types(schema: T.StructType) -> list[pa.DataType]:
    """The Arrow types of a schema's columns."""
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(field.dataType) for field in schema.fields]
