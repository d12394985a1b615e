"""Read the billing system's CSV deliveries, as whole files or line by line with parse errors.

Each file has a header followed by one subscription per line, with the nine raw columns. Fields may
be quoted, empty fields are read as null, and whitespace is not trimmed.
"""

from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from runrate.operators.relational import lookup_join, cumulative_window
from runrate.schemas import RAW_COLUMNS, to_ddl
from runrate.sources import filesystem
from runrate.sources.scratch import materialize
from runrate.sources.tables import MICRO_BATCH_BYTES, file_stream

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers prevent backtracking, so matching time is linear in the line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# The required format for each type. Spark's casts alone accept padding and other notations.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read raw subscriptions from CSV files, failing on a header mismatch or a malformed value.

    Values must match the formats that ``parse_lines`` requires. ``multi_line`` allows line breaks
    in quoted values, but makes the files non-splittable.
    """
    untyped_df = spark.read.csv(
        path,
        schema=to_ddl(dict.fromkeys(RAW_COLUMNS, "string")),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
        multiLine=multi_line,
        unescapedQuoteHandling="RAISE_ERROR",
    )
    typed_columns = (
        name for name, data_type in RAW_COLUMNS.items() if data_type in _TYPE_PATTERNS
    )
    return untyped_df.withColumns(
        {name: _cast_or_raise(name) for name in typed_columns}
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as numbered lines, with the ``subscription_csv_lines`` columns."""
    return number_lines(
        materialize(with_line_ids(_text_lines(spark, spark.read, folder)))
    )


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream the lines of new files in a folder, without line ids or line numbers."""
    return _text_lines(spark, file_stream(spark, batch_bytes), folder)


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id``, consecutive within each block. Lines must come directly from the scan."""
    return lines.withColumn("line_id", monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """Derive ``line_no`` from line ids, which must be materialized or cached to keep them stable.

    Large files are read in blocks by many tasks. Only the per-block counts need to be combined.
    """
    block_key = ["file_name", "block_start"]
    block_stats = lines.groupBy(*block_key).agg(
        F.max("line_id").alias("last_id"), count("*").alias("block_lines")
    )
    last_line_no = F.sum("block_lines").over(
        cumulative_window(["file_name"], "block_start")
    )
    offsets = block_stats.select(
        *block_key, (last_line_no - col("last_id")).alias("shift")
    )
    return lookup_join(lines, materialize(offsets), block_key).selectExpr(
        "line_id", "file_name", "line_id + shift AS line_no", "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV data lines, skipping headers and empty lines.

    The result has ``line_id``, ``file_name``, ``line_no`` and the nine raw columns. A malformed
    line also has its ``line_text`` and a ``reason``: ``structure`` for invalid quoting or a wrong
    field count, otherwise the name of the first column whose value is invalid for its type.
    """
    data_lines = lines.filter((col("line_no") != 1) & ~col("line_text").isin("", "\r"))
    split_df = data_lines.withColumn(
        "body", _strip_carriage_return(col("line_text"))
    ).withColumn("fields", _fields(col("body")))
    untyped_df = split_df.withColumns(
        {
            name: _unquote(get("fields", position))
            for position, name in enumerate(RAW_COLUMNS)
        }
    )
    typed_columns = {
        name: f"{name}_value"
        for name, data_type in RAW_COLUMNS.items()
        if data_type in _TYPE_PATTERNS
    }
    typed_df = untyped_df.withColumns(
        {
            typed_name: _cast_or_null(col(name), RAW_COLUMNS[name])
            for name, typed_name in typed_columns.items()
        }
    )

    reason = when(~array_size("fields").eqNullSafe(len(RAW_COLUMNS)), "structure")
    for name, typed_name in typed_columns.items():
        reason = reason.when(isnotnull(name) & isnull(typed_name), name)
    parsed_record = struct(
        *(col(typed_columns.get(name, name)).alias(name) for name in RAW_COLUMNS),
        when(isnotnull("reason"), col("line_text")).alias("line_text"),
        "reason",
    )
    # The generator blocks predicate pushdown. Without it, Spark would inline the parsing
    # expressions above into every filter on a parsed column.
    return typed_df.withColumn("reason", reason).select(
        "line_id", "file_name", "line_no", inline(array(parsed_record))
    )


def select_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows."""
    return parsed.filter("reason IS NULL").drop("line_text", "reason")


def select_malformed(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their original text and the failure reason."""
    return parsed.filter("reason IS NOT NULL").drop(*RAW_COLUMNS)


def _text_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read text lines with their block offset and their file path relative to ``folder``."""
    root = unquote(urlsplit(filesystem.qualified_uri(spark, folder)).path).rstrip("/")
    path = expr(
        "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B'))"
    )
    lines = reader.schema("line_text string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(
        substr(path, lit(len(root) + 2)).alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        "line_text",
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        _full_match(terminated_line, f"(?:{_FIELD_PATTERN},)++"),
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),")),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def _cast_or_null(text: Column, data_type: str) -> Column:
    return when(_full_match(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def _cast_or_raise(name: str) -> Column:
    data_type = RAW_COLUMNS[name]
    message = format_string(
        f"%s: {name} '%s' is no {data_type}", "_metadata.file_path", name
    )
    cast_error = when(isnotnull(name), raise_error(message))
    return coalesce(_cast_or_null(col(name), data_type), cast_error)
