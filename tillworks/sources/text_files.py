"""Readers and writers for UTF-8 text and CSV files that round-trip losslessly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.ranking import with_totals_before

_BYTE_ORDER_MARK = "\ufeff"
_ROW_IDS_PER_TASK = 2**33

_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
CSV_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Nulls are written as empty fields and empty strings as "". The reader parses both as null unless
# nullValue is overridden, so set it to a sentinel containing Unicode noncharacters.
CSV_READ_OPTIONS = {**_DIALECT, "multiLine": "true", "nullValue": "\ufdd0null\ufdd0"}


def escape_leading_bom(line: Column, is_first_line: Column) -> Column:
    """Duplicate a leading byte order mark (BOM) on a file's first line, since readers strip the first one."""
    needs_escape = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    return F.when(needs_escape, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(line)


def write_lines(lines: DataFrame, location: str) -> None:
    """Write the ``line`` column to a new directory, one text file per task."""
    is_first_line = F.monotonically_increasing_id() % _ROW_IDS_PER_TASK == 0
    lines.select(escape_leading_bom(F.col("line"), is_first_line)).write.text(location)


def read_lines(spark: SparkSession, locations: str | list[str]) -> DataFrame:
    """Read text files into a ``line`` column, preserving empty lines."""
    return spark.read.schema("line STRING").text(locations)


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read an input file as ``line_no`` (1-based) and ``line``, numbering lines consecutively across splits."""
    lines = read_lines(spark, location).select(
        "line",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row_id"),
    )
    numbered_df = with_totals_before(
        lines, [], ["file_path", "file_block_start", "row_id"], earlier=F.lit(1)
    )
    return numbered_df.select((F.col("earlier") + 1).alias("line_no"), "line")


def write_delimited(df: DataFrame, location: str) -> None:
    """Write CSV files with a header to a new directory, quoting values only when needed."""
    df.write.options(**CSV_WRITE_OPTIONS).csv(location)


def read_delimited(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files with a header, failing on any row that does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS, mode="FAILFAST")
        .csv(location)
    )
