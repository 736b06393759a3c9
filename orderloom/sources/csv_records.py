"""Strict parsing of externally produced CSV files with headers.

Spark's CSV reader silently repairs malformed records, applies one header to all files, and cannot split files with
multiline fields. This module parses small files whole, in one pass, and splits large files at any line boundary. A line
with an odd number of quotes opens or closes a quoted field, so counting such lines per block determines whether each
block starts inside a quoted field. Both code paths produce the same rows.

All readers return one row per record, including the header: ``file``, ``line_no``, the table's columns as strings,
``fault`` (the error code, if any) and ``detail`` (the raw record or the header error).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.money import coalesce_zero
from orderloom.model import Table
from orderloom.sources.scratch import materialize_lookup_table, materialize

BAD_HEADER = "bad_header"
MALFORMED = "malformed"

SMALL_FILE_BYTES = 32 * 2**20

# A quoted field that is still open after this many lines is treated as unterminated.
MAX_RECORD_LINES = 100_000

# RFC 4180 patterns for a field and for a record after an optional BOM. Possessive quantifiers avoid stack overflows.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = r'(?:\A\xEF\xBB\xBF)?+(?!\z)((?:[^"\n]++|"[^"]*+(?:"|\z))*+)\n?'

# Matches a file with no BOM and no quoted field that spans lines, so each line is one record.
_ONE_RECORD_PER_LINE = r'\A(?=[\w"])(?:[^"]++|"[^"\n]*+")*+\z'


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null for invalid quoting or invalid UTF-8."""
    terminated = F.concat(record, F.lit(","))
    return (
        F.when(~F.is_valid_utf8(record), None)
        .when(~record.contains('"'), F.split(record, ","))
        .when(
            terminated.rlike(rf"\A(?:(?:{_FIELD}),)++\z"),
            F.regexp_extract_all(terminated, F.lit(f"({_FIELD}),")),
        )
    )


def unquote_sql(field: str) -> str:
    """Return SQL that unquotes and unescapes a field. One SQL string is much faster to build than Column calls."""
    return f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def header_names(header: str) -> Column:
    """Extract the column names from an array column of raw header fields."""
    return F.expr(f"transform({header}, field -> {unquote_sql('field')})")


def column_positions(table: Table) -> Column:
    """Return each column's negative index in ``names``, or null if missing. Duplicates use the last occurrence."""
    positions = (
        f"nullifzero(-int(array_position(reverse(names), '{name}'))) AS {name}"
        for name in table.columns
    )
    return F.expr(f"struct({', '.join(positions)})")


def _split_records(records: DataFrame, *kept: Column | str) -> DataFrame:
    """Split each record's ``text`` into ``fields`` and its line ``ending``. Keep the text only if parsing fails."""
    text = F.col("text")
    ends_with_cr = text.endswith("\r")
    stripped_df = records.select(
        *kept,
        F.when(ends_with_cr, "\r").otherwise("").alias("ending"),
        F.when(ends_with_cr, F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("text"),
    )
    # Exploding a single-element array stops Spark from re-evaluating the split in every downstream filter.
    split_df = stripped_df.withColumn("fields", F.explode(F.array(split_fields(text))))
    return split_df.withColumn("text", F.when(F.col("fields").isNull(), text))


def _record_text() -> Column:
    return F.coalesce("text", F.array_join("fields", ","))


def _records_by_line(content: Column) -> Column:
    """Return an array with one entry per line: the record that starts there, or null for a continuation line.

    The content is matched as Latin-1, which preserves every byte, so invalid UTF-8 affects only its own record.
    """

    def expand_to_lines(record: Column) -> Column:
        newlines = F.when(
            record.contains("\n"), F.regexp_count(record, F.lit("\n"))
        ).otherwise(0)
        text = F.when(newlines < MAX_RECORD_LINES, record).otherwise(
            F.substring_index(record, "\n", 1)
        )
        return F.concat(
            F.array(F.encode(text, "ISO-8859-1").cast("string")),
            F.array_repeat(F.lit(None), newlines),
        )

    records = F.regexp_extract_all(
        F.decode(content.cast("binary"), "ISO-8859-1"), F.lit(_RECORD)
    )
    is_line_delimited = F.is_valid_utf8(content) & content.rlike(_ONE_RECORD_PER_LINE)
    return F.when(is_line_delimited, F.split(content, "\n")).otherwise(
        F.flatten(F.transform(records, expand_to_lines))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, numbered by its first line."""
    preceding = (
        Window.partitionBy("file", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_odd_line = F.coalesce(
        F.max(F.when(F.col("is_odd"), F.col("line_no"))).over(preceding),
        "last_odd_before",
    )
    in_quotes = (
        F.col("odd_before") + coalesce_zero(F.count_if("is_odd").over(preceding))
    ) % 2 == 1
    tagged_lines = lines.withColumn(
        "start",
        F.when(in_quotes, last_odd_line).when(F.col("is_odd"), F.col("line_no")),
    )

    sorted_lines = F.sort_array(
        F.collect_list(
            F.struct("line_no", F.concat(_record_text(), "ending").alias("text"))
        )
    )
    multiline_records = (
        tagged_lines.filter(F.col("line_no") - F.col("start") < MAX_RECORD_LINES)
        .groupBy("file", F.col("start").alias("line_no"), "layout")
        .agg(F.array_join(sorted_lines["text"], "\n").alias("text"))
    )
    merged_df = _split_records(multiline_records, "file", "line_no", "layout")
    return merged_df.union(
        tagged_lines.filter(F.col("start").isNull()).select(merged_df.columns)
    )


@dataclass(frozen=True)
class CsvRecordReader:
    """Reads CSV files as a table, resolving column positions from each file's own header.

    A header must not contain unknown columns. It must include every column, or only the key if ``absent_is_null`` is
    set, and may contain duplicates only with ``last_repeat_wins``. Records end with an unquoted LF or CRLF, and empty
    lines are skipped. Empty cells become null, but ``keep_empty_text`` preserves quoted empty strings.
    """

    table: Table
    absent_is_null: bool = False
    last_repeat_wins: bool = False
    keep_empty_text: bool = False

    def read(self, spark: SparkSession, path: str | list[str]) -> DataFrame:
        """Read the records of all files under the given paths. Small files are reparsed on every evaluation."""
        is_small = F.col("_metadata.file_size") <= SMALL_FILE_BYTES
        records = self._of_whole_files(
            spark.read.text(path, wholetext=True, recursiveFileLookup=True).filter(
                is_small
            )
        )
        lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
            ~is_small
        )
        if not lines.isEmpty():
            records = records.union(self._of_lines(lines).select(records.columns))
        return self._cells(records)

    def _of_lines(self, file_lines: DataFrame) -> DataFrame:
        text = F.col("text")
        odd_quote_observation = Observation()
        indexed_lines = file_lines.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("text"),
        )
        quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
        lines = materialize(
            _split_records(
                indexed_lines,
                "file",
                "block",
                "position",
                (quote_count % 2 == 1).alias("is_odd"),
            ).observe(odd_quote_observation, F.count_if("is_odd").alias("count"))
        )
        lines = lines.join(
            materialize_lookup_table(self._blocks(lines)), ["file", "block"]
        )
        lines = lines.withColumn("line_no", F.col("position") + F.col("shift"))
        if odd_quote_observation.get["count"]:
            merged_df = materialize(
                _merge_multiline_records(lines.filter("has_spanning"))
            )
            lines = merged_df.union(
                lines.filter(~F.col("has_spanning")).select(merged_df.columns)
            )
        return lines

    def _of_whole_files(self, files: DataFrame) -> DataFrame:
        header = split_fields(F.regexp_replace(F.get("records", 0), r"\r\z", ""))
        indexed_records = (
            files.select(
                F.col("_metadata.file_path").alias("file"),
                _records_by_line(F.col("value")).alias("records"),
            )
            .withColumn("header", header)
            .withColumn("names", header_names("header"))
            .withColumn("layout", self._layout())
            .select(
                "file",
                "layout",
                F.posexplode_outer("records").alias("position", "text"),
            )
            .filter(F.col("text").isNotNull())
        )
        return _split_records(
            indexed_records,
            "file",
            "layout",
            (F.col("position") + 1).cast("long").alias("line_no"),
        )

    def _blocks(self, lines: DataFrame) -> DataFrame:
        """Compute each block's header layout, line number offset and quote state from preceding blocks."""
        file_window = Window.partitionBy("file").orderBy("block")
        preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
        prior_odd_line_count = coalesce_zero(F.sum("odd_lines").over(preceding))
        return (
            lines.groupBy("file", "block")
            .agg(
                F.count("*").alias("lines"),
                F.min("position").alias("first"),
                F.count_if("is_odd").alias("odd_lines"),
                F.max(F.when(F.col("is_odd"), F.col("position"))).alias("last_odd"),
                F.min_by(
                    F.when(F.col("block") == 0, F.col("fields")), "position"
                ).alias("header"),
            )
            .withColumns(
                {
                    "shift": coalesce_zero(F.sum("lines").over(preceding))
                    - F.col("first")
                    + 1,
                    "header": F.first("header").over(file_window),
                }
            )
            .withColumn("names", header_names("header"))
            .select(
                "file",
                "block",
                "shift",
                self._layout().alias("layout"),
                prior_odd_line_count.alias("odd_before"),
                F.max(F.col("last_odd") + F.col("shift"))
                .over(preceding)
                .alias("last_odd_before"),
                ((F.col("odd_lines") > 0) | (prior_odd_line_count % 2 == 1)).alias(
                    "has_spanning"
                ),
            )
        )

    def _layout(self) -> Column:
        """Build a struct of the field count, column positions and any validation error from a header's ``names``."""
        names = F.col("names")
        expected = F.split(F.lit(",".join(self.table.columns)), ",")
        violations = {
            "unknown name ": F.array_except(names, expected),
            "no column ": F.array_except(
                F.lit([self.table.key]) if self.absent_is_null else expected, names
            ),
        }
        if not self.last_repeat_wins:
            violations["repeated name "] = F.filter(
                names, lambda name, index: F.array_position(names, name) <= index
            )
        header_error = F.coalesce(
            F.when(names.isNull(), "unreadable"),
            *[
                F.concat(F.lit(prefix), F.get(column_names, 0))
                for prefix, column_names in violations.items()
            ],
        )
        positions = column_positions(self.table)
        return F.struct(
            F.array_size(names).alias("width"),
            positions.alias("place"),
            header_error.alias("complaint"),
        )

    def _cells(self, records: DataFrame) -> DataFrame:
        fields = F.col("fields")
        header_error = F.col("layout.complaint")
        field_count_matches = F.array_size(fields).eqNullSafe(F.col("layout.width"))
        extracted_df = records.filter(
            (F.col("line_no") == 1) | ~fields.eqNullSafe(F.lit([""]))
        ).select(
            "file",
            "line_no",
            *[
                F.expr(f"try_element_at(fields, layout.place.{name}) AS {name}")
                for name in self.table.columns
            ],
            F.when(header_error.isNotNull(), BAD_HEADER)
            .when(~field_count_matches, MALFORMED)
            .alias("fault"),
            F.coalesce(header_error, _record_text()).alias("detail"),
        )
        null_values = "''" if self.keep_empty_text else """'', '""'"""
        exprs = [
            f"if({name} IN ({null_values}), NULL, {unquote_sql(name)}) AS {name}"
            for name in self.table.columns
        ]
        return extracted_df.selectExpr("file", "line_no", *exprs, "fault", "detail")


def raise_record_error(error: Column, detail: Column) -> Column:
    """Return an expression that fails the job, reporting the record's file and line number."""
    return F.raise_error(
        F.format_string("%s:%d: %s: %.200s", "file", "line_no", error, detail)
    )


def require_valid_records(records: DataFrame) -> DataFrame:
    """Filter out header rows. Invalid records fail the job on evaluation instead of being dropped or altered."""
    error = F.col("fault")
    return records.filter(
        F.when(error.isNull(), F.col("line_no") > 1).otherwise(
            raise_record_error(error, F.col("detail"))
        )
    )
