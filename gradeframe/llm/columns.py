"""Columns computed from a text column by Arrow-batched Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from gradeframe.llm.textbytes import slices


def derive(docs: DataFrame, text: str, fields: str, work: Callable[[pa.Array], dict[str, object]]) -> DataFrame:
    """``docs`` with the columns ``fields`` (a DDL list), which ``work`` computes
    from slices of a few megabytes of the column ``text``.

    All other columns stay; those named like a new one are replaced.
    """
    schema = T.StructType.fromDDL(fields)
    types = {f.name: to_arrow_type(f.dataType) for f in schema}

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for start, stop in slices(batch):
                found = work(batch.slice(start, stop - start))
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(found[name], kind) for name, kind in types.items()], list(types)))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(types.items())))

    whole = next(f"derived{k}" for k in range(len(docs.columns) + 1) if f"derived{k}" not in docs.columns)
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in {f.lower() for f in types}]
    made = docs.withColumn(whole, F.arrow_udf(run, schema)(F.col(text).cast("string")))
    return made.select(*kept, *[F.col(whole)[name].alias(name) for name in types])
