"""Previews and exact-size uniform samples.

``sample_rows`` gives every row an independent random number and keeps the
``n`` smallest. Spark plans that as a top-n (``TakeOrderedAndProject``): each
task keeps only its own ``n`` best rows and one final task merges at most
``n`` x tasks rows, so memory stays bounded by the cap whatever the table
size. Redaction is applied after the cut, to ``n`` rows only.

``sample_stored_rows`` draws the same kind of sample from a table stored in
Parquet files without reading it all. Rows are drawn by position, from the row counts in
the file footers, and only the files that hold drawn rows are opened.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubframe.operators.redact import redact_table

DEFAULT_ROW_CAP = 100
DEFAULT_PREVIEW_SIZE = 3
DEFAULT_SAMPLE_SIZE = 10


def clamp_size(limit: int | None, cap: int = DEFAULT_ROW_CAP, default: int = DEFAULT_SAMPLE_SIZE) -> int:
    """The requested size (``default`` when absent), clamped to the row cap."""
    size = default if limit is None else int(limit)
    return max(0, min(size, int(cap)))


def preview_rows(df: DataFrame, n: int = DEFAULT_PREVIEW_SIZE, redact: object = False) -> DataFrame:
    """Any ``n`` rows (fewer when the table is smaller), redacted when asked."""
    return redact_table(df.limit(int(n)), redact)


def sample_rows(
    df: DataFrame,
    limit: int | None = None,
    *,
    cap: int = DEFAULT_ROW_CAP,
    redact: object = False,
    seed: int | None = None,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """A uniform sample without replacement of exactly min(limit, cap, rows) rows.

    With no ``seed`` every run draws afresh. With a ``seed`` and a ``key`` the
    draw is repeatable: rows are ranked by an MD5 hash of the seed and the key,
    which any engine can recompute; ties cannot occur for distinct keys.
    """
    n = clamp_size(limit, cap)
    if seed is not None and key:
        parts = [F.lit(str(seed))] + [F.coalesce(F.col(f"`{k}`").cast("string"), F.lit("")) for k in key]
        order = [F.md5(F.concat_ws("\x1f", *parts))] + [F.col(f"`{k}`") for k in key]
    else:
        order = [F.rand(seed)]
    picked = df.orderBy(*order).limit(n)
    return redact_table(picked, redact)


def draw_positions(files: list[tuple[str, int, float]], n: int, draw: random.Random) -> dict[str, list[int]]:
    """Positions in each file of a uniform sample of ``n`` rows, from ``file, rows, first``.

    Every row has an exponential random number, and the ``n`` smallest are drawn. ``first`` is the smallest
    number in a file; the next ones follow from how many rows are left (Renyi's representation of order statistics).
    """
    numbers = []
    for name, rows, at in files:
        for place in range(min(n, rows)):
            if place:
                at -= math.log(1.0 - draw.random()) / (rows - place)
            numbers.append((at, name))
    counts: dict[str, int] = {}
    for _, name in sorted(numbers)[:n]:
        counts[name] = counts.get(name, 0) + 1
    return {name: sorted(draw.sample(range(rows), counts[name])) for name, rows, _ in files if name in counts}


def sample_stored_rows(
    df: DataFrame, limit: int | None = None, *, cap: int = DEFAULT_ROW_CAP, redact: object = False, seed: int | None = None
) -> DataFrame:
    """A uniform sample of exactly min(limit, cap, rows) rows of a table read from files.

    At most as many files are read as rows are drawn: the n files with the smallest first numbers hold the n rows with
    the smallest numbers. Only those files' names reach the driver.
    """
    n = clamp_size(limit, cap)
    source = F.col("_metadata.file_path")
    sizes = df.groupBy(source.alias("file")).agg(F.count("*").alias("rows"))
    first = -F.log(1.0 - F.rand(seed)) / F.col("rows")
    files = [tuple(r) for r in sizes.withColumn("first", first).orderBy("first").limit(n).collect()]
    drawn = draw_positions(files, n, random.Random(seed))
    if not drawn:
        return redact_table(df.limit(0), redact)
    place = F.col("_metadata.row_index")
    rows = reduce(or_, ((source == name) & place.isin(places) for name, places in drawn.items()))
    return redact_table(df.where(source.isin(list(drawn)) & rows), redact)


def seeded_order(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """All rows with ``draw_rank``, their place (from 1) in a random order that can be repeated.

    Rows are ordered by the MD5 of ``seed:key``, then by key, so the first n ranks
    are a random sample of n rows, and any engine finds the same ones. The hash
    deals rows evenly into 65,536 groups that are ranked side by side.
    """
    draw = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    group = F.substring(draw, 1, 4)
    sizes = df.select(group.alias("__group")).groupBy("__group").agg(F.count("*").alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__group")) - F.col("__rows")
    starts = sizes.select("__group", before.alias("__before"))
    within = F.row_number().over(Window.partitionBy("__group").orderBy("__draw", key))
    placed = df.withColumns({"__draw": draw, "__group": group}).withColumn("__place", within).join(starts, "__group")
    return placed.select((F.col("__before") + F.col("__place")).alias("draw_rank"), *(F.col(f"`{c}`") for c in df.columns))
