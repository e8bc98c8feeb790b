"""A user-defined streaming source that replays a Parquet table in arrival
order, read in parallel partitions on the executors.

The table must carry a unique, increasing 64-bit arrival number (``order``
option).  An offset is the next arrival number to serve; a micro-batch
covers ``[start, end)`` and is split into contiguous ranges, each read by one
task from the files that overlap it, with a pushed-down range filter on their
row groups.  The ranges hold about as many rows each, however far apart the
arrival numbers lie: at least ``numPartitions`` ranges, and more once they would
hold over ``maxPartitionRows`` rows.  Offsets live in the query checkpoint, so a
restart resumes exactly where the last committed batch ended.

Register once per session with ``register(spark)``; then
``spark.readStream.format("table_feed").option("path", ..)
.option("order", "seq").schema(..).load()``.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

_FOOTERS_AT_ONCE = 32


class _Range(InputPartition):
    def __init__(self, lo: int, hi: int, files: list[str]):
        self.lo, self.hi, self.files = lo, hi, files


def _row_groups(path: str, order: str) -> list[tuple[int, int, int]]:
    """Smallest arrival number, the one after the largest, and the rows of each row
    group of a Parquet file, from its footer only (no data is read on the driver)."""
    import pyarrow.parquet as pq

    meta = pq.ParquetFile(path).metadata
    col = meta.schema.to_arrow_schema().get_field_index(order)
    groups = []
    for i in range(meta.num_row_groups):
        rg = meta.row_group(i)
        if rg.num_rows == 0:
            continue
        stats = rg.column(col).statistics
        if stats is None or not stats.has_min_max:
            raise ValueError(f"{path}: column {order} has no min/max statistics")
        groups.append((int(stats.min), int(stats.max) + 1, rg.num_rows))
    return groups


def _files(path: str, order: str, cache: dict) -> dict[str, list[tuple[int, int, int]]]:
    """The row groups of all files under ``path``.

    Files are immutable once landed, so each file's footer is read once and
    cached; a trigger only reads the footers of new files, many at a time.
    """
    import pyarrow.dataset as ds

    files = ds.dataset(path, format="parquet").files
    new = [file for file in files if file not in cache]
    with ThreadPoolExecutor(_FOOTERS_AT_ONCE) as pool:
        cache.update(zip(new, pool.map(lambda file: _row_groups(file, order), new)))
    return {file: cache[file] for file in files}


def _cuts(groups: list[tuple[int, int, int]], start: int, end: int, parts: int, most: int) -> list[int]:
    """Bounds of ranges within ``[start, end)`` that hold about as many rows each.

    The rows of a group count as spread evenly between its bounds.
    """
    changes: dict[int, float] = {}  # rows per arrival number, from each bound on
    for lo, hi, rows in groups:
        if max(lo, start) < min(hi, end):
            changes[max(lo, start)] = changes.get(max(lo, start), 0) + rows / (hi - lo)
            changes[min(hi, end)] = changes.get(min(hi, end), 0) - rows / (hi - lo)
    edges = sorted(changes)
    stretches, density = [], 0.0
    for a, b in zip(edges, edges[1:]):
        density += changes[a]
        stretches.append((a, b, density * (b - a)))
    total = sum(rows for _, _, rows in stretches)
    step = max(1, min(math.ceil(round(total, 3) / parts), most))
    cuts, before = [start], 0.0
    for a, b, rows in stretches:
        while step * len(cuts) < before + rows - 1e-3:
            cuts.append(a + round((step * len(cuts) - before) / rows * (b - a)))
        before += rows
    return [*cuts, end]


class _FeedReader(DataSourceStreamReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.order = options.get("order", "seq")
        self.parts = int(options.get("numPartitions", "4"))
        self.most = int(options.get("maxPartitionRows", "1000000"))
        self._footers: dict = {}

    def _groups(self) -> list[tuple[int, int, int]]:
        return [g for groups in _files(self.path, self.order, self._footers).values() for g in groups]

    def initialOffset(self) -> dict:
        return {"next": min((lo for lo, _, _ in self._groups()), default=0)}

    def latestOffset(self) -> dict:
        return {"next": max((hi for _, hi, _ in self._groups()), default=0)}

    def partitions(self, start: dict, end: dict):
        lo, hi = int(start["next"]), int(end["next"])
        if hi <= lo:
            return []
        files = sorted((min(a for a, _, _ in groups), max(b for _, b, _ in groups), file)
                       for file, groups in _files(self.path, self.order, self._footers).items() if groups)
        cuts = _cuts(self._groups(), lo, hi, self.parts, self.most)
        return [_Range(a, b, [file for first, after, file in files if first < b and after > a]) for a, b in zip(cuts, cuts[1:]) if a < b]

    def read(self, partition: _Range):
        import pyarrow.dataset as ds

        data = ds.dataset(partition.files, format="parquet")
        cond = (ds.field(self.order) >= partition.lo) & (ds.field(self.order) < partition.hi)
        names = [f.name for f in self.schema.fields]
        for batch in data.to_batches(columns=names, filter=cond):
            if batch.num_rows:
                yield batch

    def commit(self, end: dict) -> None:
        return None


class TableFeedSource(DataSource):
    """Streaming replay of a Parquet table ordered by an arrival number."""

    @classmethod
    def name(cls) -> str:
        return "table_feed"

    def schema(self):
        return self.options["schema"]

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FeedReader(schema, self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(TableFeedSource)


def read_feed(spark: SparkSession, path: str, schema: str, order: str, partitions: int = 4,
              max_partition_rows: int = 1_000_000):
    """A stream of the rows of the Parquet table at ``path`` in ``order``."""
    register(spark)
    return (spark.readStream.format("table_feed").schema(schema)
                 .option("path", path).option("order", order)
                 .option("numPartitions", str(partitions)).option("maxPartitionRows", str(max_partition_rows)).load())
