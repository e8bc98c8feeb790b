"""Links between similar items: trees within a group, and large groups dealt out
to several tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def trees(n: int, near: Callable[[int], np.ndarray]) -> np.ndarray:
    """For each of n items, the first item of its tree; ``near(i)`` flags the items linked to i."""
    root, unseen = np.arange(n), np.ones(n, bool)
    for start in range(n):
        if not unseen[start]:
            continue
        unseen[start], waiting = False, [start]
        while waiting and unseen.any():
            new = np.flatnonzero(near(waiting.pop()) & unseen)
            unseen[new], root[new] = False, start
            waiting.extend(new.tolist())
    return root


def tree_links(nodes: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    joined = np.flatnonzero(root != np.arange(len(root)))
    return nodes[joined], nodes[root[joined]]


def meeting(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deals the nodes of each group out to tasks so that every two of them meet."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = members.withColumn("blocks", blocks).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))) \
        .filter((F.col("other") != F.col("own")) | (F.col("blocks") == 1))
    return dealt.withColumn("task", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))) \
        .drop("blocks", "own", "other", group)
