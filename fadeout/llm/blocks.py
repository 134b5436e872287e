"""Shuffle large numbers of small numpy records into buckets as packed blocks instead of rows."""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from fadeout.llm.batches import run_offsets

BLOCK_SCHEMA = "bucket long, records binary, onward binary"
FAN_OUT = 16_384


@dataclass(frozen=True)
class Buckets:
    """Hash-partitions records of type ``dtype`` into ``count`` buckets.

    A map task writing to millions of buckets would emit one record per block, so each task writes
    to at most ``fan_out`` buckets. If there are more, the shuffle takes two stages: each
    intermediate bucket is redistributed to a range of final buckets.
    """

    dtype: np.dtype
    count: int
    fan_out: int = FAN_OUT

    def pack(self, records: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` blocks, bucketed by their 64-bit hashes."""
        buckets = (hashes >> 16) % self.count
        if self._span == 1:
            return self._blocks(records, buckets)
        return self._blocks(records, *np.divmod(buckets, self._span))

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Group packed blocks by their final bucket."""

        def rebucket(group: pa.Table) -> pa.Table:
            sub_buckets = np.frombuffer(
                b"".join(group["onward"].to_pylist()), self._place_type
            )
            buckets = (
                sub_buckets.astype(np.int64) + group["bucket"][0].as_py() * self._span
            )
            return pa.table(self._blocks(self.unpack(group), buckets))

        if self._span > 1:
            # Salt intermediate buckets by source partition so each group stays bucket-sized.
            salted_df = blocks.withColumn("lane", spark_partition_id() % self._span)
            blocks = salted_df.groupBy("bucket", "lane").applyInArrow(
                rebucket, BLOCK_SCHEMA
            )
        return blocks.groupBy("bucket")

    def unpack(self, blocks: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Deserialize packed blocks into an array of records."""
        byte_planes = [
            np.frombuffer(block, np.uint8).reshape(self.dtype.itemsize, -1)
            for block in blocks["records"].to_pylist()
        ]
        return np.frombuffer(np.hstack(byte_planes).T.tobytes(), self.dtype)

    def portions(
        self, blocks: Iterable[pa.RecordBatch], chunk_size: int
    ) -> Iterator[np.ndarray]:
        """Unpack a stream of blocks into chunks of about ``chunk_size`` records."""
        pending = []
        for batch in blocks:
            pending.append(self.unpack(batch))
            if sum(map(len, pending)) >= chunk_size:
                yield np.concatenate(pending)
                pending = []
        if pending:
            yield np.concatenate(pending)

    @property
    def _span(self) -> int:
        return math.ceil(self.count / self.fan_out)

    @property
    def _place_type(self) -> np.dtype:
        return np.min_scalar_type(self._span)

    def _blocks(
        self,
        records: np.ndarray,
        buckets: np.ndarray,
        sub_buckets: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Serialize records into one block per bucket, byte-transposed for better compression."""
        buckets = buckets.astype(np.min_scalar_type(self.count))
        order = np.argsort(buckets, kind="stable")
        byte_planes = (
            records.view(np.uint8)
            .reshape(-1, self.dtype.itemsize)
            .take(order, axis=0)
            .T
        )
        sorted_sub_buckets = np.array(
            [] if sub_buckets is None else sub_buckets[order], self._place_type
        )
        offsets = run_offsets(buckets[order])
        slices = list(itertools.starmap(slice, itertools.pairwise(offsets)))
        return pa.record_batch(
            {
                "bucket": buckets[order[offsets[:-1]]].astype(np.int64),
                "records": pa.array(
                    [byte_planes[:, s].tobytes() for s in slices], pa.binary()
                ),
                "onward": pa.array(
                    [sorted_sub_buckets[s].tobytes() for s in slices], pa.binary()
                ),
            }
        )
