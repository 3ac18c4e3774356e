"""Readers for delivered files: monthly extracts as CSV, the offer catalogue as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import RETENTION_POLICIES, SUBSCRIBER_EXTRACTS
from .versioned import write_next

#: UTF-8, a header line, quotes doubled inside quoted fields, white space kept, times with their offset.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def load_csv_table(spark: SparkSession, path: str | list[str], root: str, schema: T.StructType = SUBSCRIBER_EXTRACTS) -> DataFrame:
    """All rows of the CSV files that fit ``schema``, text character for character.

    Empty text and NaN become null.  A row with a value that doesn't fit its column, or with too few
    or too many fields, goes to the table ``quarantine`` as its raw text with its file.  A header with
    other names is an error.  Fields may hold line breaks, so each file is read by one task; the parsed
    rows are written below ``root`` too, so files are only parsed once, whatever reads the result.
    """
    text = T.StructType([*schema, T.StructField("_misfit", T.StringType())])
    options = {**CSV_FORMAT, "multiLine": True, "enforceSchema": False, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_misfit"}
    rows = write_next(spark.read.schema(text).options(**options).csv(path).withColumn("_file", F.input_file_name()), f"{root}/parsed")
    write_next(rows.where(F.col("_misfit").isNotNull()).select(F.col("_misfit").alias("row"), F.col("_file").alias("file")), f"{root}/quarantine")

    def clean(field: T.StructField):
        c = F.col(field.name)
        if field.dataType == T.StringType():
            return F.nullif(c, F.lit("")).alias(field.name)
        return F.when(~F.isnan(c), c).alias(field.name) if field.dataType == T.DoubleType() else c

    return rows.where(F.col("_misfit").isNull()).select([clean(f) for f in schema])


def read_offers(spark: SparkSession, path: str) -> DataFrame:
    """The offer catalogue from a JSON object that maps each policy_id to its offer."""
    offer = T.StructType([f for f in RETENTION_POLICIES if f.name != "policy_id"])
    offers = spark.read.text(path, wholetext=True).select(F.explode(F.from_json("value", T.MapType(T.StringType(), offer), {"mode": "FAILFAST"})).alias("policy_id", "offer"))
    return offers.select("policy_id", "offer.*")
