"""Read and write CSV order exports, which have one 15-column record per line.

Files are read as text and each line is validated before it is split. Spark's CSV parser is
avoided because it accepts stray quotes, producing misaligned fields, and drops NUL characters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    when,
)

from orderlens.schemas import LANDING_SCHEMA, ORDER_COLUMNS
from orderlens.sources.folders import Folder, create_file_stream_reader

HEADER = ",".join(ORDER_COLUMNS)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(ORDER_COLUMNS) - 1}}}\z"
)
_EXPORT_PART_PATTERN = r"/export=([^/]*)\.parts/[^/]*\z"
_MANIFEST = "_names"
_ESCAPE_CHAR = "\N{WORD JOINER}"
_NEEDS_ESCAPE_PATTERN = rf"\A[{BYTE_ORDER_MARK}{_ESCAPE_CHAR}]"


def read_lines(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Recursively read the exports in a directory as ``file_name`` and ``line_text`` rows.

    An export is a single file or an ``export=NAME.parts`` directory of part files. Names starting
    with a dot or an underscore are ignored, so producers can use them for in-progress uploads.
    """
    return _with_file_names(
        spark.read.text(str(exports_dir), recursiveFileLookup=True), exports_dir
    )


def stream_lines(
    spark: SparkSession, exports_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as :func:`read_lines`, processing each file once as it arrives."""
    return _with_file_names(
        create_file_stream_reader(spark, files_per_batch).text(str(exports_dir)),
        exports_dir,
    )


def write_lines(lines_df: DataFrame, exports_dir: str) -> None:
    """Write archived ``file_name``, ``line_no`` and ``line_text`` rows as files in a new directory.

    Each export becomes one file, or several part files if it is too large for one task. Not every
    name is a valid file name, so exports are named by hash and a manifest stores the original names.
    """
    export_hash = sha2("file_name", 256).alias("export")
    line = col("line_text")
    manifest_df = lines_df.select(export_hash, "file_name").distinct()
    manifest_df.write.json(f"{exports_dir}/{_MANIFEST}")
    # The reader strips a BOM from the start of a file, and any line may end up first in a part
    # file. Prefix lines that start with a BOM with an escape character, which is removed on read.
    escaped_line = when(
        line.rlike(_NEEDS_ESCAPE_PATTERN), concat(lit(_ESCAPE_CHAR), line)
    ).otherwise(line)
    (
        lines_df.select(
            concat(export_hash, lit(".parts")).alias("export"), "line_no", escaped_line
        )
        .hint("rebalance", "export")
        .sortWithinPartitions("export", "line_no")
        .drop("line_no")
        .write.partitionBy("export")
        .mode("append")
        .text(str(exports_dir))
    )


def is_skipped() -> Column:
    """Return whether the line is empty or a header, which repeats when files are concatenated."""
    return col("line_text").isin("", HEADER, BYTE_ORDER_MARK + HEADER)


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column (``good``, ``bad`` or ``skipped``) and parse the valid lines.

    ``line_text`` is replaced by the 15 string columns. Fields are unquoted and empty fields become
    null. Whitespace, case and leading zeros are preserved. Malformed lines share this schema so
    that one write can store all lines: their first two columns hold the file name and raw text,
    which :func:`bad_lines` extracts.
    """
    line = col("line_text")
    verdict = col("verdict")
    fields = col("_fields")
    verdict_expr = (
        when(is_skipped(), "skipped")
        .when(line.rlike(_RECORD_PATTERN), "good")
        .otherwise("bad")
    )
    fields_expr = when(verdict == "good", _split_csv_record(line)).otherwise(
        array("file_name", line)
    )
    null_marker = when(verdict == "good", "")
    column_exprs = {
        name: nullif(get(fields, i), null_marker)
        for i, name in enumerate(LANDING_SCHEMA.names)
    }
    classified_df = lines_df.withColumn("verdict", verdict_expr).withColumn(
        "_fields", fields_expr
    )
    return classified_df.withColumns(column_exprs).drop("line_text", "_fields")


def bad_lines(malformed_df: DataFrame) -> DataFrame:
    """Extract ``file_name`` and the raw ``bad_line`` from rows :func:`classify_lines` marked ``bad``."""
    return malformed_df.select(*ORDER_COLUMNS[:2]).toDF("file_name", "bad_line")


def _split_csv_record(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted_fields = transform(raw_fields, unquote)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def _with_file_names(text_df: DataFrame, exports_dir: str) -> DataFrame:
    uri = col("_metadata.file_path")
    line = col("line_text")
    multipart_name = when(
        uri.rlike(_EXPORT_PART_PATTERN), regexp_extract(uri, _EXPORT_PART_PATTERN, 1)
    )
    file_name = _decode_path(coalesce(multipart_name, substring_index(uri, "/", -1)))
    lines_df = text_df.select(
        file_name.alias("file_name"), col("value").alias("line_text")
    )
    manifest_dir = Folder(text_df.sparkSession, exports_dir).child(_MANIFEST)
    if not manifest_dir.exists():
        return lines_df

    reader = text_df.sparkSession.read.schema("export string, file_name string")
    manifest_df = reader.json(f"{manifest_dir.path}/part-*")
    is_escaped = col("file_name").isNotNull() & line.startswith(_ESCAPE_CHAR)
    return (
        lines_df.withColumnRenamed("file_name", "export")
        .join(manifest_df, "export", "left")
        .withColumn("line_text", when(is_escaped, substr(line, lit(2))).otherwise(line))
        .select(coalesce("file_name", "export").alias("file_name"), "line_text")
    )


def _decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))
