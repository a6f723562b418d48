"""Read the CSV export: UTF-8 files with a header line followed by one record per line.

Spark's CSV reader repairs what it cannot parse, skips empty lines and supports only one null token,
so it can neither reject a malformed line nor report why. The files are therefore read as lines
first, which also stops an unclosed quote from consuming the following lines. Each line's structure
is validated, and the line is then parsed with `from_csv` using the declared schema.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_csv,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse.functions.dates import (
    MINUTE_FORMAT,
    format_timestamp,
    try_parse_timestamp,
)
from tallyhouse.operators.clean import try_convert, header_key
from tallyhouse.operators.repeat import repeat_rows
from tallyhouse.sources.schemas import LANDING_SCHEMA, LANDING_NUMERIC_TYPES

# Values treated as null when they match an entire field, quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "<NA>",
)

# Rejection reasons, in order of precedence. All except NO_DATE mark the line as malformed.
BAD_HEADER = "BAD_HEADER"
BAD_SHAPE = "BAD_SHAPE"
BAD_DATE = "BAD_DATE"
BAD_NUMBER = "BAD_NUMBER"
NO_DATE = "NO_DATE"

TEXT_OPTIONS = {"lineSep": "\n"}

_CSV_OPTIONS = {
    "escape": '"',
    # The parser would treat NUL as an escape character, so use one that cannot occur in a line.
    "charToEscapeQuoteEscaping": "\n",
    # Fit a typical line into one buffer; the default of 128 characters is too small.
    "inputBufferSize": "1024",
}

# Matches one RFC 4180 field. The atomic group avoids backtracking on long text.
_CSV_FIELD_PATTERN = r'(?>(?:"[^"]*")++|[^",]*)'


class MalformedExportError(ValueError):
    """Raised when the export has an invalid header or, in strict mode, a malformed line."""


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read all non-header lines of the export files and parse them with `parse_lines`."""
    return parse_files(with_source_file(spark.read.options(**TEXT_OPTIONS).text(path)))


def read_export_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the export's well-formed lines as typed records, including undated ones."""
    return records(read_export(spark, path))


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Return each line as `csv_text`, without a trailing CR, with its file and split offset."""
    line = col("value")
    stripped = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return text_df.select(
        col("_metadata.file_path").alias("source_file"),
        stripped.alias("csv_text"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def parse_files(lines: DataFrame, *, reject_files: bool = False) -> DataFrame:
    """Parse the lines of complete files, resolving columns by name from each file's header.

    Only the first line of a file is treated as a header. Column order may differ between files, so
    each distinct header is parsed separately. An invalid header raises an error unless
    `reject_files` is set, in which case all of the file's lines, including the first, get the
    reason `BAD_HEADER`.
    """
    headers = _extract_headers(lines)
    lines = lines.drop("split_start")
    groups_df = headers.groupBy("csv_text").agg(
        collect_list("source_file"), F.max("repeats")
    )
    groups = groups_df.collect()
    parsed_dfs = []
    for header_text, files, max_repeats in groups:
        header = _parse_header(header_text or "")
        group_lines = (
            lines if len(groups) == 1 else lines.where(col("source_file").isin(files))
        )
        if reject_files and _find_missing_or_duplicate_columns(header):
            parsed_dfs.append(
                parse_lines(group_lines).withColumn("reason", lit(BAD_HEADER))
            )
            continue
        if not header:
            raise MalformedExportError(f"the first line of {files[0]} is not a header")
        data_lines = group_lines.where(col("csv_text") != header_text)
        if max_repeats:
            repeated = headers.where(
                (col("csv_text") == header_text) & (col("repeats") > 0)
            )
            header_copies = repeat_rows(
                repeated, ["source_file"], col("repeats"), "copy"
            )
            data_lines = data_lines.union(header_copies.select(*data_lines.columns))
        parsed_dfs.append(parse_lines(data_lines, header))
    return reduce(DataFrame.union, parsed_dfs) if parsed_dfs else parse_lines(lines)


def _parse_header(first_line: str) -> list[str]:
    """Return the normalized column names, or an empty list if the line is not one CSV record."""
    try:
        return list(map(header_key, next(csv.reader([first_line]))))
    except csv.Error:
        return []


def _find_missing_or_duplicate_columns(header: Sequence[str]) -> list[str]:
    """Return the landing columns that do not appear exactly once in the header."""
    return [name for name in LANDING_SCHEMA.names if header.count(name) != 1]


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line (null if it cannot be a header) and its `repeats` count.

    Input splits carry no line numbers, so this needs a separate pass, which does no parsing.
    """
    line = col("csv_text")
    return (
        lines.withColumn("position", monotonically_increasing_id())
        .groupBy(
            "source_file", when(lower(line).contains("invoicedate"), line).alias("text")
        )
        .agg(
            F.min(when(col("split_start") == 0, col("position"))).alias("position"),
            (count("*") - 1).alias("repeats"),
        )
        .groupBy("source_file")
        .agg(
            min_by("text", "position").alias("csv_text"),
            min_by("repeats", "position").alias("repeats"),
        )
    )


def parse_lines(
    lines: DataFrame, header: Sequence[str] = tuple(LANDING_SCHEMA.names)
) -> DataFrame:
    """Parse `csv_text` into typed landing columns and add a rejection `reason`.

    The reason is null for a well-formed line with a date. Header columns that are not in the
    landing schema are ignored.
    """
    if invalid_columns := _find_missing_or_duplicate_columns(header):
        raise MalformedExportError(
            f"the header must name each of these once: {', '.join(invalid_columns)}"
        )

    fields_struct = _split_fields(col("csv_text"), len(header))
    # Wrap in a generator so each line is split only once, however many filters use its fields.
    fields_df = lines.withColumn("_fields", explode(array(fields_struct)))
    strings_df = fields_df.withColumns(
        {
            name: _nullify_null_token(f"_fields.field_{header.index(name)}")
            for name in LANDING_SCHEMA.names
        }
    )

    casts = {
        name: try_convert(col(name), "string", dtype)
        for name, dtype in LANDING_NUMERIC_TYPES.items()
    }
    casts["invoicedate"] = try_parse_timestamp(col("invoicedate"), MINUTE_FORMAT)
    typed_struct = struct(*(value.alias(name) for name, value in casts.items()))
    typed_df = strings_df.withColumn("_typed", explode(array(typed_struct)))

    def any_cast_failed(*names: str) -> Column:
        return expr(
            " OR ".join(f"{n} IS NOT NULL AND _typed.{n} IS NULL" for n in names)
        )

    reason = (
        when(isnull("_fields"), BAD_SHAPE)
        .when(any_cast_failed("invoicedate"), BAD_DATE)
        .when(any_cast_failed(*LANDING_NUMERIC_TYPES), BAD_NUMBER)
        .when(isnull("invoicedate"), NO_DATE)
    )
    columns = [
        f"_typed.{name}" if name in casts else name for name in LANDING_SCHEMA.names
    ]
    return typed_df.select(*lines.columns, *columns, reason.alias("reason"))


def _split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into a struct; null unless it is a single-line record of `num_fields` fields."""
    is_valid_record = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{num_fields - 1}}}+\z"
    )
    is_single_line = ~line.contains("\r") & ~line.contains("\n")
    schema = ", ".join(f"field_{position} string" for position in range(num_fields))
    options = {**_CSV_OPTIONS, "maxColumns": str(num_fields + 1)}
    return when(is_valid_record & is_single_line, from_csv(line, schema, options))


def _nullify_null_token(field: str) -> Column:
    """Replace null tokens with null. A length check skips the comparison for most fields."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    is_long = f"octet_length({field}) > {max(map(len, NULL_TOKENS))}"
    return expr(f"if({is_long} OR {field} NOT IN ({tokens}), {field}, NULL)")


def is_malformed() -> Column:
    """Return a condition that is true for lines rejected for any reason other than `NO_DATE`."""
    return coalesce(col("reason"), lit(NO_DATE)) != NO_DATE


def records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records of well-formed lines, including undated ones."""
    return parsed_df.where(~is_malformed()).select(*LANDING_SCHEMA.names)


def to_landing_rows(typed_records: DataFrame) -> DataFrame:
    """Convert typed records to the landing schema, formatting `invoicedate` as a string."""
    formatted_date = format_timestamp(col("invoicedate"))
    return typed_records.select(*LANDING_SCHEMA.names).withColumn(
        "invoicedate", formatted_date
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their rejection reasons."""
    return parsed_df.where(isnotnull("reason")).drop(*LANDING_SCHEMA.names)
