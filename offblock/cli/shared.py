"""Output helpers shared by the CLI commands."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MAX_DISPLAY_ROWS = 50


def show_or_save(
    df: DataFrame, output_path: str | None = None, save_format: str = "parquet"
) -> None:
    if output_path:
        df.write.format(save_format).option("header", True).save(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def all_passed(*reports: DataFrame) -> bool:
    failures = [
        row for report in reports for row in report.filter("NOT passed").collect()
    ]
    for failure in failures:
        print(f"Failed: {failure.asDict()}")
    return not failures
