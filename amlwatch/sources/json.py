"""JSON array files, as a dashboard feed delivers and consumes them.

A file holding one JSON array of objects cannot be split, so each file is
read whole by one task (``multiLine``); parallelism comes from many files.
The writer produces one array per partition.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amlwatch import schemas

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of every array element in the files at ``path``, typed by ``schema``.

    Missing keys read as null and keys outside the schema are ignored.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def read_alerts_json(spark: SparkSession, path: str) -> DataFrame:
    return read_json_arrays(spark, path, schemas.ALERTS)


def read_transactions_json(spark: SparkSession, path: str) -> DataFrame:
    return read_json_arrays(spark, path, schemas.TXNS)


def read_customers_json(spark: SparkSession, path: str) -> DataFrame:
    return read_json_arrays(spark, path, schemas.CUSTOMERS)


def _array_lines():
    """Per-partition function framing JSON documents as one array.

    Built as a closure so it is shipped to the Python workers by value and
    needs no installed copy of this package there.
    """

    def frame(batches):
        opened = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            lines = pdf["j"].astype(object).to_numpy()
            prefix = ["[" if (i == 0 and not opened) else "," for i in range(len(lines))]
            opened = True
            yield pd.DataFrame({"value": [p + line for p, line in zip(prefix, lines)]})
        yield pd.DataFrame({"value": ["]" if opened else "[]"]})

    return frame


def write_json_arrays(df: DataFrame, path: str) -> None:
    """Write each partition as one file holding a JSON array of row objects."""
    docs = df.select(
        F.to_json(F.struct(*df.columns), {"dateFormat": DATE_FORMAT, "timestampFormat": TIMESTAMP_FORMAT}).alias("j")
    )
    lines = docs.mapInPandas(_array_lines(), schema="value string")
    lines.write.mode("overwrite").text(path)
