"""Adding columns computed from texts, batch by batch, without moving the rows."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.llm.arrays import PIECE_BYTES, pieces, release_memory


def add_text_columns(df: DataFrame, text: str, schema: str, start: Callable[[], Callable],
                     size: int = PIECE_BYTES) -> DataFrame:
    """``df`` with the columns of ``schema``, computed from column ``text``.

    ``start`` runs once in each task and returns the function that takes an Arrow
    array of texts and returns one array or list for each new column. All columns
    of ``df`` stay, except that a new column replaces one of the same name.
    """
    new = StructType.fromDDL(schema)
    names = {f.name.lower() for f in new}
    rows = df.select(F.col(text).cast("string").alias("text"), F.struct("*").alias("row"))
    out = StructType([rows.schema["row"], *new])

    def run(batches):
        score = None
        for part in pieces(batches, 0, size):
            score = score or start()
            found = score(part.column(0))
            yield part.select([1]).from_arrays(
                [part.column(1), *(x if isinstance(x, pa.Array) else pa.array(x) for x in found)],
                names=["row", *new.names])
        part = found = score = None
        release_memory()

    kept = [F.col("row")[c].alias(c) for c in df.columns if c.lower() not in names]
    return rows.mapInArrow(run, out).select(*kept, *new.names)
