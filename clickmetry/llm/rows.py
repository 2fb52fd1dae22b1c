"""Run a function of whole text columns over a table whose other columns stay as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def annotate(docs: DataFrame, measure: Callable[[pa.Array], list], result: str, column: str = "text") -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) and ``found``, what ``measure`` gives for each text.

    ``measure`` gets an Arrow array of texts and returns a value of type
    ``result`` (a DDL type) for each. As the input's columns lie inside ``row``, none can clash with the result.
    """
    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("found", T.DataType.fromDDL(result))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(schema["found"].dataType)
        for batch in batches:
            texts = batch["row"].field(column)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(measure(texts), kind)], names=["row", "found"])

    return docs.select(F.struct("*").alias("row")).mapInArrow(run, schema)
