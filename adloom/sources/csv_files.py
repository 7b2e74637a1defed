"""CSV reader and writer that preserve strings exactly and distinguish nulls from empty strings."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting. Null is written as an empty field and an empty string as `""`.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of CSV files, each with a header."""
    df.write.csv(path, header=True, lineSep="\n", **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read CSV files with an explicit schema. Quoted fields may span multiple lines."""
    # The reader converts any string equal to `nullValue` to null, so use a sentinel that never occurs.
    return spark.read.csv(
        path,
        schema,
        header=header,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS
    )
