"""Integer-encoded word trigrams, with helpers to shard them and serialize them into packets for a shuffle.

One row per n-gram would be many times larger than the text. Instead, each task sorts the n-grams of a block
of documents and emits one row per shard (a packet) that holds the shard's n-grams as compressed columns.

Keys are arrays with one row per word and one column per n-gram: the trigram (u, v, w) is the column v, u, w,
and the bigram (v, w) is the column v, w. When sorted by key, n-grams with the same context are contiguous.
Scalar keys, such as ids, are 1-D arrays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from stayhouse.llm.batches import run_offsets

BLOCK_TOKENS = 2**20

PACKET_SCHEMA = "shard int, width int, keys binary, values binary"


def trigrams_to_bigrams(trigrams: np.ndarray) -> np.ndarray:
    """Return the last two words of each trigram."""
    return trigrams[::2]


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the keys lexicographically. The sort is stable."""
    return np.lexsort(np.atleast_2d(keys)[::-1])


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of each key's counts, which default to 1."""
    if counts is None and keys.ndim == 1:
        return np.unique(keys, return_counts=True)
    order = argsort_keys(keys)
    keys = keys[..., order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = np.atleast_2d(keys[..., 1:] != keys[..., :-1]).any(axis=0)
    group_starts = np.flatnonzero(is_first)
    sums = (
        np.diff(group_starts, append=len(order))
        if counts is None
        else np.add.reduceat(counts[order], group_starts)
    )
    return keys[..., group_starts], sums


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard id with the indices at which it occurs, in ascending order."""
    shards = shards.astype(np.min_scalar_type(shards.max(initial=0)))
    order = np.argsort(shards, kind="stable")
    offsets = run_offsets(shards[order])
    for start, stop in zip(offsets, offsets[1:]):
        yield int(shards[order[start]]), order[start:stop]


def pack_integers(integers: np.ndarray) -> bytes:
    """Compress 64-bit integers by splitting them into byte planes and dropping the unused high planes.

    Byte planes repeat only in runs, so RLE is used; searching for other matches would degrade the Huffman coding.
    """
    integers = np.ascontiguousarray(np.atleast_2d(integers), "<i8")
    byte_width = max(
        1, (int(integers.view("<u8").max(initial=0)).bit_length() + 7) // 8
    )
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    parts = [bytes([byte_width])]
    for byte_index in range(byte_width):
        for row in integers:
            parts += compressor.compress(
                row.view(np.uint8)[byte_index::8].tobytes()
            ), compressor.flush(zlib.Z_BLOCK)
    return b"".join([*parts, compressor.flush()])


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack_integers` into a flat array in row-major order."""
    planes = np.frombuffer(zlib.decompress(packed[1:]), np.uint8).reshape(packed[0], -1)
    integers = np.zeros(planes.shape[1], "<i8")
    for byte_index, plane in enumerate(planes):
        integers.view(np.uint8)[byte_index::8] = plane
    return integers


def delta_encode(keys: np.ndarray) -> np.ndarray:
    """Delta-encode sorted keys. Words after a changed word are stored as is, since frequent words have small ids."""
    deltas, same_prefix = keys.copy(), True
    for delta, words in zip(deltas, keys):
        delta[1:] -= words[:-1] * same_prefix
        same_prefix = same_prefix & (words[1:] == words[:-1])
    return deltas


def delta_decode(deltas: np.ndarray) -> np.ndarray:
    keys = deltas.cumsum(axis=1)
    prefix_changed = deltas[0] != 0
    for words, delta in zip(keys[1:], deltas[1:]):
        words -= (words - delta)[
            np.maximum.accumulate(np.arange(len(delta)) * prefix_changed)
        ]
        prefix_changed |= delta != 0
    return keys


def packet(
    shard: int, keys: np.ndarray, values: np.ndarray, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Build one `PACKET_SCHEMA` row from sorted keys (stored delta-encoded), their values and any `extra_columns`."""
    keys = np.atleast_2d(keys)
    columns = {
        "shard": pa.array([shard], pa.int32()),
        "width": pa.array([len(keys)], pa.int32()),
    }
    payload = {"keys": delta_encode(keys), "values": values, **extra_columns}
    return pa.record_batch(
        columns | {name: [pack_integers(column)] for name, column in payload.items()}
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def opened(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield packet rows one at a time, with their `keys` and `values` decoded into arrays."""
    for row in iter_rows(batches):
        keys = delta_decode(unpack_integers(row["keys"]).reshape(row["width"], -1))
        yield row | {
            "keys": keys if row["width"] > 1 else keys[0],
            "values": unpack_integers(row["values"]),
        }
