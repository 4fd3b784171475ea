"""Line deduplication by overlapping windows of three lines."""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame

from waybill.llm.repeated_runs import remove_repeated_runs

WINDOW = 3


def line_windows(text: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The lines of a text and each window of three lines that are not blank.

    White space at the ends of a line does not count.  Blank lines between
    the lines of a window belong to it.
    """
    lines = text.splitlines(keepends=True)
    filled = [(i, line.strip()) for i, line in enumerate(lines) if not line.isspace()]
    return lines, [
        (filled[k][0], filled[k + WINDOW - 1][0] + 1,
         xxhash.xxh3_64_intdigest("\n".join(line for _, line in filled[k:k + WINDOW]).encode("utf-8", "surrogatepass")))
        for k in range(len(filled) - WINDOW + 1)]


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Remove lines that lie in a window of three lines which occurred before.

    Windows are compared over all documents; the first occurrence stays (see
    :func:`~waybill.llm.repeated_runs.remove_repeated_runs`) and later ones
    go, overlapping ones together.  A text with fewer than three lines stays as it is, and so
    does a null one; a later copy of a whole text becomes empty.

    ``documents`` needs ``text``.  Returns all rows and columns, and
    ``removed_lines``; a column of that name is replaced.
    """
    return remove_repeated_runs(documents, line_windows, "removed_lines")
