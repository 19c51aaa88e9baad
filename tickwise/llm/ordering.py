"""Sort a table of any size into exact places: a histogram sort.

Borders between parts come from exact counts. One pass counts what lies between
evenly spaced candidate keys, and further passes look only between the two
candidates around a border that is not exact enough yet. Every row then moves
once, to the part it belongs to, and its place in the whole order is known from
its part's border and its place within the part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.storage import free_names


@dataclass(frozen=True)
class Border:
    """A place between two keys, and the size and number of the rows before it."""

    key: int
    size: int
    rows: int


START = Border(0, 0, 0)


def _histogram(sizes: DataFrame, bits: int) -> pd.DataFrame:
    """Size and number of the rows of every stretch of 2**bits keys that has any, in order."""
    found = sizes.groupBy(F.shiftright("key", bits).alias("cell")).agg(F.sum("size").alias("size"),
                                                                      F.count("*").alias("rows"))
    return found.toPandas().astype("int64").sort_values("cell", ignore_index=True)


def borders(sizes: DataFrame, targets: np.ndarray, tolerance: np.ndarray, steps: tuple[int, ...]) -> list[Border]:
    """For each of ``targets``, the border before which rows of about that size lie in all.

    ``sizes`` has ``key``, from 0 on, and ``size``, at least one row. A border is
    off by at most its ``tolerance``, or else as near as whole keys allow.
    ``steps`` are the key bits below a candidate, pass by pass, down to 0. The
    driver gets counts only, at most 2**(bits between two steps) for each border
    that is still open.
    """
    found: list[Border | None] = [None] * len(targets)
    # Open borders by the stretch of keys they lie in, and what lies before that stretch.
    inside, start, above = {0: list(range(len(targets)))}, {0: START}, 63
    for bits in steps:
        rows = sizes if above == 63 else sizes.where(F.shiftright("key", above).isin(list(inside)))
        cells = _histogram(rows, bits)
        still: dict[int, list[int]] = {}
        before: dict[int, Border] = {}
        for stretch, part in cells.groupby(cells["cell"].to_numpy() >> (above - bits)):
            cell = part["cell"].to_numpy()
            size = np.concatenate([[0], part["size"].cumsum()]) + start[stretch].size
            count = np.concatenate([[0], part["rows"].cumsum()]) + start[stretch].rows
            for k in inside[stretch]:
                at = min(int(np.searchsorted(size[1:], targets[k])), len(cell) - 1)
                low = Border(int(cell[at]) << bits, int(size[at]), int(count[at]))
                high = Border((int(cell[at]) + 1) << bits, int(size[at + 1]), int(count[at + 1]))
                near = min(low, high, key=lambda b: abs(b.size - targets[k]))
                if abs(near.size - targets[k]) <= tolerance[k] or high.rows - low.rows == 1 or not bits:
                    found[k] = near
                else:
                    still.setdefault(int(cell[at]), []).append(k)
                    before[int(cell[at])] = low
        if not still:
            break
        inside, start, above = still, before, bits
    return found


def placed(df: DataFrame, key: str, ties: str, parts: list[Border], place: str, part: str) -> DataFrame:
    """Move every row to its part, and add ``part`` and ``place``, from 0, in the order of ``key`` and ``ties``.

    ``parts`` holds the border at which each part starts, in order; the first is ``START``.
    """
    keys = np.array([b.key for b in parts[1:]], np.int64)

    @F.pandas_udf("int")
    def part_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(keys, values.to_numpy(), side="right").astype(np.int32))

    before, = free_names(df, "before")
    rows = df.sparkSession.createDataFrame([(k, b.rows) for k, b in enumerate(parts)], f"{part} int, {before} long")
    local = F.row_number().over(Window.partitionBy(part).orderBy(key, ties))
    return (df.withColumn(part, F.coalesce(part_of(key), F.lit(0))).repartitionById(len(parts), F.col(part))
            .withColumn(place, local - 1).join(F.broadcast(rows), part)
            .withColumn(place, F.col(before) + F.col(place)).drop(before))
