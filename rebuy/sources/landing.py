"""Declared schemas and readers for the shop's landing data.

Landed order lines are read with a declared schema and bound by column name,
never by position and never with type inference.  A missing required column
fails the read immediately instead of surfacing later as a null column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Business columns of a landed order line, in table order.
BUSINESS_COLUMNS = [
    "transaction_id", "customer_id", "date", "time", "product", "category",
    "gender", "device_type", "delivery_type", "customer_login_type", "state",
    "state_1", "country", "city", "year_month", "transaction_result",
    "amount_us", "individual_price_us", "quantity",
]

# Landing metadata added by the loader.
LANDING_COLUMNS = ["source_file", "line_number", "ingested_at"]

RAW_COLUMNS = BUSINESS_COLUMNS + LANDING_COLUMNS

_LONG = {"transaction_id", "customer_id", "transaction_result", "quantity", "line_number"}

RAW_SCHEMA = T.StructType([
    T.StructField(
        name,
        T.LongType() if name in _LONG
        else T.TimestampNTZType() if name == "ingested_at"
        else T.StringType(),
        True)
    for name in RAW_COLUMNS
])

# Columns without which a landed line cannot be versioned or cleaned.
REQUIRED_RAW_COLUMNS = [
    "transaction_id", "customer_id", "date", "time", "product", "category",
    "device_type", "delivery_type", "customer_login_type", "state",
    "transaction_result", "amount_us", "individual_price_us", "quantity",
    "source_file", "line_number", "ingested_at",
]

# Header names written by the shop's CSV export, mapped to table names.  The
# export repeats the `State` header; tools that rename repeated headers call the
# second one `State.1`.
CSV_HEADER_NAMES = {
    "Transaction_id": "transaction_id",
    "customer_id": "customer_id",
    "Date": "date",
    "Time": "time",
    "Product": "product",
    "Category": "category",
    "Gender": "gender",
    "Device_Type": "device_type",
    "Delivery_Type": "delivery_type",
    "Customer_Login_type": "customer_login_type",
    "State": "state",
    "State.1": "state_1",
    "Country": "country",
    "City": "city",
    "Year_Month": "year_month",
    "Transaction_Result": "transaction_result",
    "Amount US$": "amount_us",
    "Individual_Price_US$": "individual_price_us",
    "Quantity": "quantity",
}

MANIFEST_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
    T.StructField("declared_rows", T.LongType(), True),
    T.StructField("byte_size", T.LongType(), True),
    T.StructField("checksum", T.StringType(), True),
    T.StructField("sender", T.StringType(), True),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType(), True),
    T.StructField("transaction_id", T.LongType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("model_version", T.StringType(), True),
    T.StructField("scored_at", T.TimestampNTZType(), True),
    T.StructField("probability", T.DoubleType(), True),
])


class MissingColumnsError(ValueError):
    """A landed table lacks columns that the jobs need."""


def bind_by_name(df: DataFrame, schema: T.StructType,
                 required: list[str] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name, casting to declared types.

    Required columns must exist; optional ones that are absent become typed
    nulls.  Extra columns are dropped, so the result always has the declared
    column order.
    """
    present = set(df.columns)
    missing = [c for c in (required or []) if c not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(f"`{field.name}`")
            if df.schema[field.name].dataType != field.dataType:
                src = src.cast(field.dataType)
            cols.append(src.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed order lines from parquet, with the declared schema."""
    df = spark.read.parquet(path)
    return bind_by_name(df, RAW_SCHEMA, REQUIRED_RAW_COLUMNS)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The sender's file manifest."""
    return bind_by_name(spark.read.parquet(path), MANIFEST_SCHEMA,
                        ["source_file", "declared_rows"])


def read_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Stored model probabilities."""
    return bind_by_name(spark.read.parquet(path), SCORES_SCHEMA,
                        ["score_id", "transaction_id", "model", "scored_at", "probability"])


def stream_landed_lines(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed order lines as an unbounded stream with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def drop_columns(df: DataFrame, columns: list[str], strict: bool = True) -> DataFrame:
    """Drop columns, failing on a missing one unless ``strict`` is off.

    Spark's ``drop`` ignores unknown names, which would hide a renamed or
    missing export column.
    """
    missing = [c for c in columns if c not in df.columns]
    if strict and missing:
        raise MissingColumnsError(f"cannot drop missing columns: {missing}")
    return df.drop(*[c for c in columns if c in df.columns])


# Export columns the model never uses: the repeated state header, the
# constant country, the city (fixed by the state) and the year-month text.
UNUSED_EXPORT_COLUMNS = ["state_1", "country", "city", "year_month"]
