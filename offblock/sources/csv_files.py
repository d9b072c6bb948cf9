"""Consistent, lossless parsing of CSV files of any size and column layout.

A record ends at an unquoted line break (LF, CRLF or CR), and the first line of each file is its
header. Spark's CSV reader cannot guarantee this: it supports either splittable reads or multiline
values, and it recovers from malformed quoting by consuming subsequent lines. Files are therefore
read as text, which is splittable. Only files with multiline values are shuffled, to reassemble
their records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.errors import UnusableDataError
from offblock.functions.csv_text import parse_header, split_fields
from offblock.operators.frames import aggregate, derive, filter_without_pushdown
from offblock.operators.numbering import add_row_numbers
from offblock.sources.scratch import materialize

# A task's row counter increases within each split and never exceeds the split's size in bytes,
# so these columns order the rows of a file scan without a shuffle.
_FILE_POSITION_COLUMNS = {
    "_file": "_metadata.file_path",
    "_place": f"_metadata.file_block_start + (monotonically_increasing_id() & {2**33 - 1})",
}
# The low 40 bits hold the position within the file, which supports files of up to 1 TiB.
_LINE_NO = "shiftleft(_file_no, 40) + _place"

_LINES_WITH_ENDINGS = r"""if(
    instr(value, '\r') BETWEEN 1 AND length(value) - 1,
    split(value || '\n', '(?<=\r)(?!\n)'),
    array(value || '\n')
)"""
_CONTENT = r"trim(TRAILING '\r\n' FROM line)"
_QUOTE_PARITY = """(octet_length(line) - octet_length(replace(line, '"'))) % 2"""


def _assign_file_numbers(files_df: DataFrame, first_file_no: int) -> DataFrame:
    """Assign a ``_file_no`` to each ``_file``, materialized to give joins accurate size stats."""
    return materialize(
        add_row_numbers(files_df, ["_file"], "_file_no", first_file_no), "files"
    )


def with_line_numbers(scan_df: DataFrame, first_file_no: int = 0) -> DataFrame:
    """Add ``line_no`` and ``_file`` to the rows of a file scan."""
    files_df = scan_df.selectExpr("_metadata.file_path AS _file").distinct()
    files_df = _assign_file_numbers(files_df, first_file_no)
    numbered_df = derive(
        derive(scan_df, **_FILE_POSITION_COLUMNS).join(files_df, "_file"),
        line_no=_LINE_NO,
    )
    return numbered_df.drop("_place", "_file_no")


class CsvFiles:
    """A CSV reader that extracts headers and checks for unbalanced quotes in a single scan.

    Raises ``UnusableDataError`` with the file path if a file ends inside a quoted value.
    """

    def __init__(self, spark: SparkSession, paths: list[str], first_file_no: int = 0):
        text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        lines_df = text_df.selectExpr(
            "_metadata", f"explode({_LINES_WITH_ENDINGS}) AS line"
        )
        self._lines = derive(lines_df, _toggles=_QUOTE_PARITY, **_FILE_POSITION_COLUMNS)

        is_header_candidate = f"_metadata.file_block_start = 0 AND {_CONTENT} != ''"
        header_expr = f"min_by({_CONTENT}, _place) FILTER (WHERE {is_header_candidate})"
        files_df = aggregate(
            self._lines, ["_file"], _header=header_expr, _broken_lines="sum(_toggles)"
        )
        files_df = derive(files_df, names=parse_header("_header"))
        self._files = _assign_file_numbers(files_df, first_file_no)
        malformed_file, self._has_breaks = self._files.selectExpr(
            "min(_file) FILTER (WHERE _broken_lines % 2 = 1)", "max(_broken_lines > 0)"
        ).first()
        if malformed_file:
            raise UnusableDataError(
                f"{malformed_file} has a quote that is never closed."
            )

    def layouts(self) -> DataFrame:
        """Return each distinct list of header ``names`` with an example ``file``."""
        return aggregate(
            self._files.filter("_header IS NOT NULL"), ["names"], file="min(_file)"
        )

    def records(self, **per_file_exprs: str) -> DataFrame:
        """Return each record's ``line_no``, raw ``fields`` and header ``names``.

        ``per_file_exprs`` adds columns derived from the header names. Empty lines and repeated
        headers are skipped. Malformed quoting or a value beyond the last header column raises an
        error with the file path when the result is evaluated.
        """
        lines_df = self._lines.select("_file", "_place", "line")
        files_df = derive(self._files, **per_file_exprs)
        records_df = lines_df.join(files_df.filter("_broken_lines = 0"), "_file")
        if self._has_breaks:
            records_df = records_df.unionByName(
                self._rejoined().join(files_df, "_file")
            )

        records_df = derive(
            derive(records_df, line=_CONTENT), fields=split_fields("line")
        )
        extra_values = (
            "array_join(slice(fields, size(names) + 1, array_size(fields)), '')"
        )
        is_valid = f"array_size(fields) <= size(names) OR {extra_values} = ''"
        error_message = (
            "'Bad quoting or too many fields in ' || _file || ': ' || left(line, 200)"
        )
        is_data_row = (
            f"if({is_valid}, line NOT IN ('', _header), raise_error({error_message}))"
        )
        records_df = derive(
            filter_without_pushdown(records_df, is_data_row), line_no=_LINE_NO
        )
        return records_df.select("line_no", "fields", "names", *per_file_exprs)

    def _rejoined(self) -> DataFrame:
        """Reassemble the records of files that contain multiline values.

        Lines with an odd number of quotes alternately open and close a quoted value. Their running
        count, computed within and across blocks of lines, identifies the record of each line.
        """
        multiline_files_df = self._files.filter("_broken_lines > 0")
        lines_df = self._lines.drop("_metadata").join(
            multiline_files_df, "_file", "left_semi"
        )
        lines_df = materialize(
            derive(lines_df, _block="shiftright(_place, 16)"), "csv-lines"
        )
        blocks_df = aggregate(lines_df, ["_file", "_block"], _own="sum(_toggles)")
        blocks_df = derive(
            blocks_df,
            _past="sum(_own) OVER (PARTITION BY _file ORDER BY _block) - _own",
        )
        running_count = (
            "_past + sum(_toggles) OVER (PARTITION BY _file, _block ORDER BY _place)"
        )
        lines_df = derive(
            lines_df.join(blocks_df, ["_file", "_block"]), _so_far=running_count
        )
        record_id = (
            "if(_toggles = 1 OR _so_far % 2 = 1, -((_so_far + 1) div 2), _place)"
        )
        return aggregate(
            derive(lines_df, _record=record_id),
            ["_file", "_record"],
            _place="min(_place)",
            line="array_join(sort_array(collect_list(struct(_place, line))).line, '')",
        ).drop("_record")
