"""CSV tables with a header, where several tokens mean 'missing'.

Spark's CSV reader takes a single ``nullValue``, so one stray ``NA`` would
turn an inferred numeric column into text.  Columns are therefore read as
text, every missing-value token is mapped to null, and the columns are cast
to their declared (or inferred) types afterwards, all in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values read as missing: the empty string and the usual NA/null/NaN spellings
# of common CSV readers, in their customary order.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]


def _as_missing(c: str):
    return F.when(F.col(c).isin(MISSING_TOKENS), F.lit(None)).otherwise(F.col(c))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV table; missing-value tokens become nulls before typing.

    With ``schema`` the named columns are cast to its types.  Without it,
    a column whose non-missing values all parse as numbers becomes double,
    others stay text (one aggregate pass decides).
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    cleaned = raw.select(*[_as_missing(c).alias(c) for c in raw.columns])
    if schema is not None:
        types = {f.name: f.dataType for f in schema.fields}
        return cleaned.select(
            *[_typed(c, types[c]).alias(c) if c in types else F.col(c) for c in cleaned.columns]
        )
    numeric = cleaned.agg(
        *[
            F.bool_and(F.col(c).isNull() | F.col(c).try_cast("double").isNotNull()).alias(c)
            for c in cleaned.columns
        ]
    ).first()
    return cleaned.select(
        *[F.col(c).try_cast("double").alias(c) if numeric[c] else F.col(c) for c in cleaned.columns]
    )


def _typed(c: str, dt: T.DataType):
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.to_timestamp(F.col(c)).cast(dt)
    return F.col(c).cast(dt)


FEATURE_CSV_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("ts", T.TimestampType())]
)


def read_feature_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A feature table delivered as CSV: ``station_id`` text, ``ts`` timestamp, all else double."""
    schema = T.StructType(
        list(FEATURE_CSV_SCHEMA.fields)
        + [T.StructField(c, T.DoubleType()) for c in columns if c not in ("station_id", "ts")]
    )
    return read_csv_table(spark, path, schema).select(*[f.name for f in schema.fields])
