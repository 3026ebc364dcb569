"""Exchange numeric arrays between tasks as compressed messages (parcels).

Shuffling one row per token would take several times the space of the corpus text. Instead, each
task partitions its arrays by destination shard and sends one row per shard. With very many shards
those rows would be nearly empty, so `Router` batches them through intermediate hubs.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SCHEMA = "address bigint, sender bigint, parcel binary"

# Maximum shard count at which a direct all-to-all exchange is worth the per-message overhead.
MAX_DIRECT_SHARDS = 1024

# Routing columns: an element's destination on the way to a hub, and its original sender afterwards.
_TO, _FROM = "_to", "_from"

Arrays = dict[str, np.ndarray]


def serialize_arrays(arrays: Arrays) -> bytes:
    """Serialize arrays by downcasting non-negative integers, byte-shuffling and compressing."""
    encoded = {}
    for name, values in arrays.items():
        downcast = values
        if values.dtype.kind == "i" and values.min(initial=0) >= 0:
            downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
        byte_planes = (
            np.ascontiguousarray(downcast)
            .view(np.uint8)
            .reshape(-1, downcast.itemsize)
            .T
        )
        encoded[name] = (
            values.dtype.str,
            downcast.dtype.str,
            [plane.copy() for plane in byte_planes],
        )
    return zstandard.compress(pickle.dumps(encoded, protocol=5), 1)


def deserialize_arrays(payload: bytes) -> Arrays:
    """Decode the output of `serialize_arrays`, restoring the original dtypes."""
    arrays = {}
    for name, (dtype, stored_dtype, byte_planes) in pickle.loads(
        zstandard.decompress(payload)
    ).items():
        arrays[name] = (
            np.stack(byte_planes, axis=1)
            .view(stored_dtype)
            .ravel()
            .astype(dtype, copy=False)
        )
    return arrays


def pack_state(address: int, **arrays: np.ndarray) -> pa.Table:
    """Serialize a shard's state as one self-addressed message. The arrays may differ in length."""
    return _rows([address], address, [arrays])


def scatter(sender: int, addresses: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Partition the columns into one message per address, preserving element order."""
    unique_addresses, bounds, columns = _group_by_address(addresses, columns)
    return _rows(unique_addresses, sender, _iter_slices(columns, bounds))


@dataclass(frozen=True)
class Inbox:
    """The messages received at one address, with their arrays concatenated in sender order."""

    address: int
    senders: np.ndarray
    bounds: np.ndarray
    columns: Arrays

    @classmethod
    def open(cls, rows: pa.Table | pa.RecordBatch) -> "Inbox":
        address = rows["address"][0].as_py()
        senders = rows["sender"].to_numpy()
        payloads = [
            deserialize_arrays(rows["parcel"][i].as_py()) for i in np.argsort(senders)
        ]
        sizes = [len(next(iter(payload.values()))) for payload in payloads]
        names = list(payloads[0])
        columns = {
            name: np.concatenate([payload.pop(name) for payload in payloads])
            for name in names
        }
        if _FROM in columns:
            return cls(address, *_group_by_address(columns.pop(_FROM), columns))
        return cls(address, np.sort(senders), np.cumsum([0, *sizes]), columns)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def origins(self) -> np.ndarray:
        """Return the sender of each element."""
        return np.repeat(self.senders, np.diff(self.bounds))

    def as_asked(self, addresses: np.ndarray) -> Arrays:
        """Return the replies to a `scatter` to `addresses` in the original request order."""
        inverse_order = np.empty(len(addresses), np.int64)
        inverse_order[_argsort_addresses(addresses)] = np.arange(len(addresses))
        return {name: values[inverse_order] for name, values in self.columns.items()}


@dataclass(frozen=True)
class Router:
    """Routes messages between `shards` shards, either directly or through hubs if `relayed`.

    A direct exchange takes shards^2 messages. In relayed mode, senders and destinations are each
    hashed into sqrt(shards) buckets, with one hub per pair of buckets. Each hub then holds about as
    much data as a shard, and each shard or hub sends and receives about sqrt(shards) messages, at
    the cost of a second shuffle. Both modes deliver the same `Inbox`.
    """

    shards: int
    relayed: bool

    def send(
        self, sender: int, addresses: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        """Build messages routing each element to its address. They must then go through `forward`."""
        if not self.relayed:
            return scatter(sender, addresses, **columns)
        n_buckets = isqrt(self.shards)
        buckets = (
            pd.util.hash_array(np.append(addresses, np.int64(sender))) % n_buckets
        ).astype(np.int64)
        return scatter(
            sender,
            buckets[-1] * n_buckets + buckets[:-1],
            **columns,
            **{_TO: addresses}
        )

    def reply(self, inbox: Inbox, **columns: np.ndarray) -> pa.Table:
        """Use `send` semantics to return one value per received element to its sender."""
        if self.relayed:
            return self.send(inbox.address, inbox.origins(), **columns)
        return _rows(inbox.senders, inbox.address, _iter_slices(columns, inbox.bounds))

    def forward(self, messages: DataFrame) -> DataFrame:
        """Forward messages from their hubs to their final addresses. A no-op in direct mode."""
        return (
            apply_by_address(messages, _forward_messages) if self.relayed else messages
        )


def map_state(state: DataFrame, func: Callable[[Inbox], pa.Table]) -> DataFrame:
    """Apply `func` to each state row without a shuffle and return the resulting messages."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from func(Inbox.open(batch.slice(i, 1))).to_batches()

    return state.mapInArrow(process_batches, SCHEMA)


def apply_by_address(
    messages: DataFrame, func: Callable[[Inbox], pa.Table], schema: str = SCHEMA
) -> DataFrame:
    """Group messages by address and apply `func` to each group's `Inbox`."""
    return messages.groupBy("address").applyInArrow(
        lambda rows: func(Inbox.open(rows)), schema
    )


def cogroup_with_state(
    state: DataFrame,
    messages: DataFrame,
    func: Callable[[Inbox, Inbox], pa.Table],
    schema: str = SCHEMA,
) -> DataFrame:
    """Cogroup state and messages by address and apply `func` to each pair of inboxes."""
    cogrouped = state.groupBy("address").cogroup(messages.groupBy("address"))
    return cogrouped.applyInArrow(
        lambda state_rows, message_rows: func(
            Inbox.open(state_rows), Inbox.open(message_rows)
        ),
        schema,
    )


def _forward_messages(hub: Inbox) -> pa.Table:
    columns = hub.columns | {_FROM: hub.origins()}
    return scatter(hub.address, columns.pop(_TO), **columns)


def _group_by_address(
    addresses: np.ndarray, columns: Arrays
) -> tuple[np.ndarray, np.ndarray, Arrays]:
    """Return the unique addresses, their group boundaries, and the columns sorted by address."""
    order = _argsort_addresses(addresses)
    unique_addresses, starts = np.unique(addresses[order], return_index=True)
    sorted_columns = {name: values[order] for name, values in columns.items()}
    return unique_addresses, np.append(starts, len(order)), sorted_columns


def _argsort_addresses(addresses: np.ndarray) -> np.ndarray:
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max())), kind="stable"
    )


def _iter_slices(columns: Arrays, bounds: Iterable[int]) -> Iterator[Arrays]:
    for start, stop in pairwise(bounds):
        yield {name: values[start:stop] for name, values in columns.items()}


def _rows(
    addresses: Iterable[int], sender: int, payloads: Iterable[Arrays]
) -> pa.Table:
    addresses = np.asarray(addresses, np.int64)
    serialized = pa.array(
        [serialize_arrays(arrays) for arrays in payloads], pa.binary()
    )
    senders = np.full_like(addresses, sender)
    return pa.table({"address": addresses, "sender": senders, "parcel": serialized})
