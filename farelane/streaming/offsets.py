"""Let every message of a log through once, however often and late it is landed again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets of a topic's partition that share one state, so that a busy partition is spread over tasks.
BLOCK_BITS = 16


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which ``offsets`` are new to the ranges [start, end), and the merged ranges that hold them too.

    Ranges are in order and apart. Of equal offsets only the first is new.
    """
    values, at = np.unique(offsets, return_index=True)
    before = np.searchsorted(starts, values, "right") - 1
    known = (before >= 0) & (values < np.append(ends, 0)[before])
    new = np.zeros(len(offsets), bool)
    new[at[~known]] = True
    starts, ends = np.concatenate([starts, values[~known]]), np.concatenate([ends, values[~known] + 1])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1]
    return new, starts[np.append(True, apart)[: len(starts)]], ends[np.append(apart, True)[: len(ends)]]


def first_arrivals(messages: DataFrame) -> DataFrame:
    """The messages of a stream without any that has the topic, partition and offset of an earlier one.

    What came already is kept as ranges of offsets. Offsets mostly come without gaps,
    so a block of 65,536 messages takes one range of state once it is complete,
    instead of a key for each message. A message without an offset counts as one
    offset of its own.
    """
    schema = messages.schema
    offset = F.coalesce(F.col("offset"), F.lit(-1))
    placed = messages.withColumn("_offset", offset).withColumn("_block", F.shiftright(offset, BLOCK_BITS))

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = [np.array(r, np.int64) for r in (state.get if state.exists else ([], []))]
        for pdf in batches:
            new, *seen = add_offsets(*seen, pdf["_offset"].to_numpy())
            if new.any():
                yield pdf.loc[new, schema.names]
        state.update(tuple(r.tolist() for r in seen))

    return placed.groupBy("topic", "partition", "_block").applyInPandasWithState(
        step, schema, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout
    )
