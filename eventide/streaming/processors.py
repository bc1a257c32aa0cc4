"""Keyed stateful processors for Structured Streaming.

Spark gives a processor one key's rows of a micro-batch, unordered and
possibly in several chunks.  Each processor here gathers them, sorts them on
the ordering columns and then updates its state, so the output does not
depend on how the input is cut into micro-batches as long as the batches
follow the order.  The work per key and batch is vectorised with pandas.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


def _gather(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [f for f in rows if len(f)]
    if not frames:
        return pd.DataFrame()
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


class RunningCountProcessor(StatefulProcessor):
    """Running count and sum per key: one output per input row.

    Output columns: ``carry`` (passed through), the key under the name
    ``key``, ``count`` and ``total``.

    With ``every`` set, only rows whose count is a multiple of ``every`` are
    emitted (milestones); the sum is never reset.  State: ``(count, total)``.
    With ``keep_history`` every value is also appended to a list state, the
    full value history of the key.
    """

    STATE = StructType([StructField("count", LongType()), StructField("total", DoubleType())])

    def __init__(self, key: str, order: list[str], value: str | None, carry: list[str],
                 every: int | None = None, keep_history: bool = False):
        self.key, self.order, self.value = key, order, value
        self.carry, self.every, self.keep_history = carry, every, keep_history

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("running", self.STATE)
        if self.keep_history:
            self.history = handle.getListState(
                "history", StructType([StructField("v", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, self.order)
        if pdf.empty:
            return
        count, total = self.state.get() if self.state.exists() else (0, 0.0)
        vals = (pdf[self.value].astype("float64").to_numpy() if self.value
                else np.ones(len(pdf)))
        counts = count + np.arange(1, len(pdf) + 1, dtype=np.int64)
        totals = total + np.cumsum(vals)
        self.state.update((int(counts[-1]), float(totals[-1])))
        if self.keep_history:
            self.history.appendList([(float(v),) for v in vals])
        out = pdf[self.carry].copy()
        out[self.key] = key[0]
        out["count"] = counts
        out["total"] = totals
        if self.every:
            out = out[out["count"] % self.every == 0]
        if len(out):
            yield out

    def close(self) -> None:
        pass
