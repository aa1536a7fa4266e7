"""CSV and JSON export and import with declared schemas.

CSV: a header row, NULL as an empty unquoted field, the empty string as a quoted empty
field, quotes doubled, white space kept. Reading binds columns by position to the
declared types and fails on a malformed row. Line breaks inside fields need the
multi-line reader, which cannot split a file, so it is an option.

JSON: one object per line (JSON Lines, splittable) with NULL fields written as null;
reading binds fields by name with a fixed schema and fails on unparsable input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.integrity import conform
from marquee.schema import SCHEMAS

# Microsecond timestamps, no zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

# Marker read for unquoted empty fields, so that only they become NULL while a quoted
# empty field stays an empty string.
_NULL_MARK = "\u0000<null>\u0000"


# Booleans as CSV files spell them.
TRUE_WORDS, FALSE_WORDS = ("t", "true"), ("f", "false")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 1_000_000) -> None:
    """Export a table as UTF-8 CSV files with a header, booleans as t and f. Files are bounded
    in rows, since a file with line breaks inside fields is read by one task."""
    flags = {f.name: F.when(F.col(f.name), "t").when(~F.col(f.name), "f") for f in df.schema if f.dataType == T.BooleanType()}
    (
        df.withColumns(flags).write.mode(mode)
        .option("maxRecordsPerFile", rows_per_file)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, table: str | None = None, schema: T.StructType | None = None, multiline: bool = True) -> DataFrame:
    """Load CSV files with a header, binding columns by position to ``schema`` (or the
    declared schema of ``table``); a row that does not parse fails the load. Booleans may be
    written t and f or true and false."""
    schema = schema or SCHEMAS[table]
    flags = [f.name for f in schema if f.dataType == T.BooleanType()]
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name in flags else f.dataType) for f in schema])

    def flag(name: str):
        word = F.lower(name)
        wrong = F.raise_error(F.concat(F.lit(f"{name} is not a boolean: "), F.col(name))).cast("boolean")
        return F.when(word.isin(*TRUE_WORDS), True).when(word.isin(*FALSE_WORDS), False).when(word.isNotNull(), wrong)

    found = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return found.withColumns({name: flag(name) for name in flags})


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", array: bool = False, rows_per_file: int = 100_000) -> None:
    """Export one JSON object per row, NULL fields written as null.

    With ``array`` each file holds one JSON array of objects instead of JSON Lines. Rows
    are spread over buckets of about ``rows_per_file`` rows by a hash of their position
    (repeated rows land in different buckets), and each bucket becomes one array, so no
    array grows with the table."""
    if array:
        n = df.count()
        buckets = max(1, -(-n // rows_per_file))
        tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(buckets)))
        arrays = tagged.groupBy("_bucket").agg(
            F.to_json(
                F.collect_list(F.struct(*df.columns)),
                {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_FORMAT, "dateFormat": DATE_FORMAT},
            ).alias("value")
        )
        arrays.write.mode(mode).partitionBy("_bucket").text(path)
        return
    (
        df.write.mode(mode)
        .option("ignoreNullFields", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .json(path)
    )


def read_json(spark: SparkSession, path: str, table: str, array: bool = False) -> DataFrame:
    """Import JSON by field name with the declared types; a missing field reads as NULL
    and an unparsable file fails. ``array`` reads files holding one JSON array."""
    schema = SCHEMAS[table]
    reader = spark.read.schema(schema)
    if array:
        reader = reader.option("recursiveFileLookup", True)
    raw = (
        reader
        .option("mode", "FAILFAST")
        .option("multiLine", array)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .json(path)
    )
    return conform(raw, table)
