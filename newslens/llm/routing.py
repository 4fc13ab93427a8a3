"""All-to-all routing of packed records between any number of blocks.

With a direct shuffle, each block would emit one packet per destination block, and in a large corpus
each packet would hold a single record. Instead, addresses are split into digits and each shuffle
resolves one digit, as in a butterfly network. A task then emits at most `FAN_OUT` packets, and each
intermediate node handles about one block of data. Two shuffles can address 67 million blocks. The
number of shuffles does not affect which records are delivered.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from newslens.llm import arrays
from newslens.llm.rows import ColumnBatch, map_groups

# Packets of only about 70 records are still cheaper than an extra shuffle.
FAN_OUT = 8_192
PACKET_SCHEMA = "address int, keys binary, numbers binary"

# Takes record keys and packet offsets, and returns the order in which to forward the records.
ArrangeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class RecordBundle(NamedTuple):
    """Records unpacked from a set of packets, with `offsets` marking the packet boundaries.

    A record has a 64-bit key and one value in each row of `values`. In transit, its label holds
    the unresolved digits of its destination address. On delivery, the label is the sender address.
    """

    keys: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Network:
    """A butterfly network whose addresses have `hops` digits in base `radix`.

    Each record consists of a key and `width` values.
    """

    radix: int
    hops: int
    width: int

    @classmethod
    def between(cls, count: int, width: int) -> "Network":
        """Create the network with the fewest hops that connects all addresses below `count`."""
        hops = 1
        while FAN_OUT**hops < count:
            hops += 1
        radix = math.floor(count ** (1 / hops))
        while radix**hops < count:
            radix += 1
        return cls(radix, hops, width)

    def send(
        self, sender: int, addresses: np.ndarray, keys: np.ndarray, *values: np.ndarray
    ) -> ColumnBatch:
        """Build the packets for the first hop, preserving record order within each packet."""
        return self._hop(0, sender, addresses.astype(np.int64), keys, values)

    def deliver(
        self, packets: DataFrame, arrange: ArrangeFn | None = None
    ) -> DataFrame:
        """Forward the output of `send` until each packet's `address` is its final destination."""
        for hop in range(1, self.hops):
            packets = map_groups(
                packets, "address", self._relay(hop, arrange), PACKET_SCHEMA
            )
        return packets

    def _relay(
        self, hop: int, arrange: ArrangeFn | None
    ) -> Callable[[pa.Table], ColumnBatch]:
        def forward(packets: pa.Table) -> ColumnBatch:
            keys, labels, values, offsets = unpack_packets(packets, self.width)
            order = arrange(keys, offsets) if arrange else slice(None)
            current_address = packets["address"][0].as_py()
            return self._hop(
                hop,
                current_address,
                labels[order],
                keys[order],
                tuple(values[:, order]),
            )

        return forward

    def _hop(
        self,
        hop: int,
        current_address: int,
        labels: np.ndarray,
        keys: np.ndarray,
        values: tuple,
    ) -> ColumnBatch:
        """Swap one digit between each record's label and address, then pack by the new address."""
        place_value = self.radix**hop
        deltas = (
            labels // place_value % self.radix
            - current_address // place_value % self.radix
        ) * place_value
        order, addresses, offsets = group_by_destination(current_address + deltas)
        payload = np.column_stack(
            [column[order] for column in (labels - deltas, *values)]
        )
        # Adjacent values are often equal or close, so their XOR deltas compress well.
        xor_deltas = payload.copy()
        xor_deltas[1:] ^= payload[:-1]
        xor_deltas[offsets[:-1]] = payload[offsets[:-1]]
        byte_planes = xor_deltas.view(np.uint8)
        compressor = zstandard.ZstdCompressor(level=1)
        compressed = [
            compressor.compress(byte_planes[start:end].T.tobytes())
            for start, end in zip(offsets, offsets[1:])
        ]
        return {
            "address": addresses,
            "keys": arrays.to_binary(keys[order], offsets),
            "numbers": pa.array(compressed, pa.binary()),
        }


def unpack_packets(packets: pa.Table, width: int) -> RecordBundle:
    """Decode `packets`, which may be empty, into records with `width` values each."""
    keys, offsets = arrays.from_binary(packets["keys"], np.uint64)
    payload = np.empty((len(keys), 1 + width), np.int64)
    byte_planes = payload.view(np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    for compressed, start, end in zip(
        packets["numbers"].to_pylist(), offsets, offsets[1:]
    ):
        byte_planes[start:end] = (
            np.frombuffer(decompressor.decompress(compressed), np.uint8)
            .reshape(-1, end - start)
            .T
        )
        np.bitwise_xor.accumulate(payload[start:end], out=payload[start:end])
    return RecordBundle(
        keys, payload[:, 0], np.ascontiguousarray(payload[:, 1:].T), offsets
    )


def group_by_destination(
    addresses: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order of `addresses`, the distinct addresses, and group offsets."""
    downcast = addresses.astype(np.min_scalar_type(int(addresses.max(initial=0))))
    order = np.argsort(downcast, kind="stable")
    group_starts = np.flatnonzero(arrays.is_first(downcast[order]))
    return (
        order,
        downcast[order[group_starts]].astype(np.int32),
        np.append(group_starts, len(order)),
    )
