"""As-of joins: for each row the version of its key that was current at the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_current(rows: DataFrame, versions: DataFrame, on: dict[str, str] | Sequence[str], at: str | Column,
                 since: str, how: str = "left") -> DataFrame:
    """Attach to each of ``rows`` the version with the greatest ``since`` on or before ``at``.

    ``on`` names the key columns, as a mapping where they are called differently in
    ``versions``. A key may have one version per ``since``. Each version is given the start of
    the next one first, so a row meets exactly one version in an ordinary equality join on
    the key and no pairs of rows and older versions are made.
    """
    on = on if isinstance(on, dict) else {key: key for key in on}
    at = F.col(at) if isinstance(at, str) else at
    until = F.lead(since).over(Window.partitionBy(*on.values()).orderBy(since))
    ended = versions.withColumn("__until", until)
    for i, key in enumerate(on.values()):
        ended = ended.withColumnRenamed(key, f"__key{i}")
    current = (at >= F.col(since)) & (F.col("__until").isNull() | (at < F.col("__until")))
    for i, key in enumerate(on):
        current = current & (F.col(key) == F.col(f"__key{i}"))
    return rows.join(ended, current, how).drop("__until", *[f"__key{i}" for i in range(len(on))])
