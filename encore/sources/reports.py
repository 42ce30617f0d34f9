"""Text reports: one UTF-8 line per result row, in row order.

A report is a folder of part files whose names sort in row order; readers
concatenate them by name.  Writing replaces any earlier report at the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_text_report(rows: DataFrame, line: Column, path: str, *, single_file: bool = False) -> None:
    """Write ``line`` for every row of ``rows`` (already in report order) to ``path``.

    ``single_file`` folds a small, bounded result (a top-n chart) into one part
    file; large reports keep one part file per ordered range.
    """
    out = rows.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("lineSep", "\n").text(path)
