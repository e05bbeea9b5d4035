"""Reduce shuffle overhead by batching small records into one row per sender and receiver."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from cupel.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    is_run_start,
)

ROUTING_SCHEMA = "receiver INT, sender INT"


def pack_messages(
    schema: pa.Schema, sender: int, receivers: np.ndarray, *columns
) -> pa.Table:
    """Batch records into one row per receiver, with numeric columns as arrays and strings as bytes.

    Strings are compressed with Zstandard, as Spark's default shuffle codec compresses text poorly.
    """
    order = np.argsort(receivers, kind="stable")
    bounds = np.append(np.flatnonzero(is_run_start(receivers[order])), len(order))
    receivers = receivers[order[bounds[:-1]]].astype(np.int32)

    def pack_column(values):
        if isinstance(values, np.ndarray):
            return pa.ListArray.from_arrays(bounds.astype(np.int32), values[order])
        data, offsets = from_binary_array(values.take(order))
        compress = zstandard.ZstdCompressor(level=1).compress
        return [
            compress(data[start:end])
            for start, end in pairwise(offsets[bounds].tolist())
        ]

    senders = np.full_like(receivers, sender)
    return pa.table([receivers, senders, *map(pack_column, columns)], schema=schema)


def get_receiver(messages: pa.Table) -> int:
    """Return the receiver id shared by these messages."""
    return messages["receiver"][0].as_py()


def unpack_arrays(messages: pa.Table, *column_names: str) -> list[np.ndarray]:
    """Return the sender of each record, followed by the given numeric columns, flattened."""
    counts = pc.list_value_length(messages[column_names[0]]).to_numpy()
    values = (pc.list_flatten(messages[name]).to_numpy() for name in column_names)
    return [np.repeat(messages["sender"].to_numpy(), counts), *values]


def unpack_strings(
    messages: pa.Table, column_name: str, lengths: np.ndarray
) -> pa.Array:
    """Decompress a string column and split it into one value per record using ``lengths``."""
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, messages[column_name].to_pylist())
    )
    return to_binary_array(np.frombuffer(data, np.uint8), lengths_to_offsets(lengths))
