"""Token hashing for hashed term counts.

Buckets follow MLlib's ``HashingTF``: the signed 32-bit MurmurHash3 (x86 variant,
seed 42) of a token's UTF-8 bytes, taken modulo the bucket count and made
non-negative. Spark SQL's ``hash()`` treats the last 1-3 bytes differently, so
it cannot stand in.

``token_hashes`` is an Arrow UDF: it receives a whole batch of token arrays as
one Arrow list column and hashes every token of the batch with NumPy, with no
per-row Python. It returns the raw 32-bit hash per token; the bucket for any
width ``F`` is then ``pmod(hash, F)`` in SQL, so one hashing pass serves every
feature width of a model grid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED = 42

# MurmurHash3 x86_32 constants (block mixing and finalisation).
C1 = np.uint32(0xCC9E2D51)
C2 = np.uint32(0x1B873593)
N1 = np.uint32(0xE6546B64)
FMIX1 = np.uint32(0x85EBCA6B)
FMIX2 = np.uint32(0xC2B2AE35)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_k(k: np.ndarray) -> np.ndarray:
    return _rotl(k * C1, 15) * C2


def murmur3_strings(strings: pa.Array, seed: int = SEED) -> np.ndarray:
    """Signed MurmurHash3 x86_32 of each string's UTF-8 bytes, as an int32 array.

    Nulls hash like the empty string. Work is vectorized across strings: full
    4-byte blocks are folded in block-index order over the strings that still
    have blocks left, so the cost is linear in the total byte count.
    """
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    strings = strings.fill_null("")
    if pa.types.is_large_string(strings.type):
        offset_type = np.int64
    else:
        strings = strings.cast(pa.string())
        offset_type = np.int32
    n = len(strings)
    if n == 0:
        return np.zeros(0, dtype=np.int32)
    _, offsets_buf, data_buf = strings.buffers()
    offsets = np.frombuffer(offsets_buf, dtype=offset_type)[strings.offset : strings.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, dtype=np.uint8)
    data = np.concatenate([raw[: offsets[-1]], np.zeros(4, dtype=np.uint8)])

    def byte(pos: np.ndarray, shift: int) -> np.ndarray:
        return data[pos].astype(np.uint32) << np.uint32(shift)

    starts = offsets[:-1]
    lengths = offsets[1:] - starts
    nblocks = lengths // 4

    h = np.full(n, seed, dtype=np.uint32)
    order = np.argsort(-nblocks, kind="stable")
    block_counts = nblocks[order]
    block_starts = starts[order]
    hashes = h[order]
    if n and block_counts[0] > 0:
        # active[j] = how many strings (a prefix of `order`) have more than j blocks
        active = np.searchsorted(-block_counts, -np.arange(block_counts[0]), side="left")
        for j, m in enumerate(active):
            p = block_starts[:m] + 4 * j
            k = byte(p, 0) | byte(p + 1, 8) | byte(p + 2, 16) | byte(p + 3, 24)
            x = hashes[:m] ^ _mix_k(k)
            hashes[:m] = _rotl(x, 13) * np.uint32(5) + N1
    h[order] = hashes

    tail_start = starts + 4 * nblocks
    tail_len = lengths - 4 * nblocks
    k1 = np.zeros(n, dtype=np.uint32)
    for t in range(3):
        has = tail_len > t
        k1[has] ^= byte(tail_start[has] + t, 8 * t)
    h ^= _mix_k(k1)
    h ^= lengths.astype(np.uint32)
    h ^= h >> np.uint32(16)
    h *= FMIX1
    h ^= h >> np.uint32(13)
    h *= FMIX2
    h ^= h >> np.uint32(16)
    return h.view(np.int32)


def _hash_token_lists(token_lists: pa.Array) -> pa.Array:
    if isinstance(token_lists, pa.ChunkedArray):
        token_lists = token_lists.combine_chunks()
    offsets = token_lists.offsets
    base = offsets[0].as_py() if len(offsets) else 0
    end = offsets[-1].as_py() if len(offsets) else 0
    flat = token_lists.values.slice(base, end - base)
    hashed = pa.array(murmur3_strings(flat), type=pa.int32())
    rebased = pc.subtract(offsets, base) if base else offsets
    rebased = rebased.cast(pa.int32())
    return pa.ListArray.from_arrays(rebased, hashed, mask=token_lists.is_null())


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _token_hashes_udf(token_lists: pa.Array) -> pa.Array:
    return _hash_token_lists(token_lists)


def token_hashes(tokens_col: str | Column) -> Column:
    """array<string> of tokens -> array<int> of their MurmurHash3 values, in order."""
    return _token_hashes_udf(F.col(tokens_col) if isinstance(tokens_col, str) else tokens_col)


def buckets(hashes_col: str | Column, num_features: int | Column) -> Column:
    """Map token hashes to buckets in [0, num_features), as HashingTF does."""
    h = F.col(hashes_col) if isinstance(hashes_col, str) else hashes_col
    n = num_features if isinstance(num_features, Column) else F.lit(int(num_features))
    return F.transform(h, lambda x: F.pmod(x, n))


def flat_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """fold, label, the row of every token and the token's hash, from a batch with fold, label and hashes."""
    hashes = batch.column("hashes")
    sizes = hashes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    return batch.column("fold").to_numpy(zero_copy_only=False), batch.column("label").to_numpy(zero_copy_only=False).astype(float), row, hashes.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
