"""Running a function over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kestrel.session import small_batches

#: ASCII upper case to lower case; other bytes of UTF-8 text stay.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A string column as UTF-8 bytes, nulls as None."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def map_texts(docs: DataFrame, text_col: str, keep: Sequence[str], fields: StructType,
              start: Callable[[], Callable[[list[bytes | None]], list]]) -> DataFrame:
    """``docs`` as a struct column ``doc`` of the ``keep`` columns, with new
    columns beside it, so that no name of ``docs`` can clash with them.

    ``start`` runs once per task and returns a function from a list of texts
    to one list of values per field.
    """
    inside = text_col in keep
    packed = small_batches(docs).select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
                         *([] if inside else [F.col(text_col).alias("text")]))
    schema = StructType([StructField("doc", packed.schema["doc"].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        work = start()
        for batch in batches:
            doc = batch.column("doc")
            texts = (doc.field(text_col) if inside else batch.column("text")).cast(pa.binary())
            made = work(texts.to_pylist())
            yield pa.RecordBatch.from_arrays(
                [doc, *(pa.array(v, t) for v, t in zip(made, types, strict=True))],
                ["doc", *fields.names])

    return packed.mapInArrow(run, schema)
