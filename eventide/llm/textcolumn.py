"""Add a column that Python computes from one text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventide.session import ship_package


def add_from_text(
    df: DataFrame,
    text: str,
    name: str,
    kind: T.DataType,
    start: Callable[[], Callable[[pa.Array], pa.Array | list]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df``'s columns (or those in ``keep``) and the new column ``name`` of type ``kind``.

    ``start`` runs once in each task and returns the function that maps a
    batch of texts to values.  A column of ``df`` called ``name`` is replaced.
    """
    ship_package(df.sparkSession)
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() != name.lower()]
    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(name))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(name, kind)])
    arrow = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            values = compute(batch.column(len(kept)))
            values = values if isinstance(values, pa.Array) else pa.array(values, arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], names=schema.names)

    return rows.mapInArrow(run, schema)
