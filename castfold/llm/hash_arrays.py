"""Counts of 64-bit keys as sorted arrays in the shared folder, which workers map into memory.

The range of keys is cut into equal parts. Tasks send sorted, compressed counts of what they read
to the part they belong to, and each part is merged in one task and written as one file a column.
Keys are hashes, so parts are of one size, and a frequent key is one entry from each task. All
parts in turn form one sorted array: the place of a key in it serves as its number.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs

PACKED = "part int, entries long, keys binary, counts binary"
#: Keys that a task gathers before it sends their counts on.
GATHERED_KEYS = 1 << 22


def pack(values: np.ndarray) -> bytes:
    """Byte planes of 64-bit values, compressed: small values and small differences take few bytes."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=n * 8, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def partial_counts(keys: Iterable[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Counts of a task's keys as ``PACKED`` rows, one for each part."""
    waiting: list[np.ndarray] = []

    def send() -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        part = part_of(found, parts)
        present = np.unique(part)
        cuts = [(np.searchsorted(part, p), np.searchsorted(part, p, "right")) for p in present]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(present.astype(np.int32)),
                pa.array([int(b - a) for a, b in cuts], pa.int64()),
                pa.array([pack(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
                pa.array([pack(counts[a:b]) for a, b in cuts], pa.binary()),
            ],
            ["part", "entries", "keys", "counts"],
        )

    for some in keys:
        waiting.append(some)
        if sum(map(len, waiting)) >= GATHERED_KEYS:
            yield send()
    if sum(map(len, waiting)):
        yield send()


def merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The counts of one part from its ``PACKED`` rows."""
    columns = zip(rows["keys"].to_pylist(), rows["counts"].to_pylist(), rows["entries"].to_pylist())
    pairs = [(np.cumsum(unpack(k, n), dtype=np.uint64), unpack(c, n)) for k, c, n in columns]
    return add_up(np.concatenate([k for k, _ in pairs]), np.concatenate([c for _, c in pairs]))


def store(folder: str, name: str, values: np.ndarray) -> None:
    """Write one array; a task that runs twice replaces the file by an equal one."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    temporary = f"{path}/{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(temporary) as out:
        np.save(out, values)
    files.move(temporary, f"{path}/{name}.npy")


def mapped(folder: str, name: str) -> np.ndarray:
    """A stored array, mapped into memory. One in a remote store is first copied to this worker's disk."""
    files, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}.npy"
    if isinstance(files, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with tempfile.TemporaryDirectory() as own:
        local = os.path.join(own, "values.npy")
        with files.open_input_stream(path) as source, open(local, "wb") as target:
            while block := source.read(1 << 24):
                target.write(block)
        return np.load(local, mmap_mode="r")  # stays readable after the file's name is gone


class HashArray:
    """Reads the parts of a sorted array by key or by place; ``sizes`` holds the entries of each part."""

    def __init__(self, folder: str, sizes: list[int]) -> None:
        self.folder, self.parts = folder, len(sizes)
        self.begins = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        self.columns: dict[str, np.ndarray] = {}

    def _column(self, name: str, part: int) -> np.ndarray:
        if f"{name}-{part}" not in self.columns:
            self.columns[f"{name}-{part}"] = mapped(self.folder, f"{name}-{part}")
        return self.columns[f"{name}-{part}"]

    def _by_part(self, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        for part in np.flatnonzero(np.diff(bounds)):
            if self.begins[part] < self.begins[part + 1]:
                yield int(part), int(bounds[part]), int(bounds[part + 1])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The places of sorted ``keys``; -1 for those that are not stored."""
        found = np.full(len(keys), -1, np.int64)
        for part, a, b in self._by_part(np.searchsorted(part_of(keys, self.parts), np.arange(self.parts + 1))):
            stored = self._column("keys", part)
            at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
            found[a:b] = np.where(stored[at] == keys[a:b], at + self.begins[part], -1)
        return found

    def take(self, name: str, places: np.ndarray, width: tuple[int, ...] = ()) -> np.ndarray:
        """The values of column ``name`` at places that ``find`` gave, rows of shape ``width``; 0 where a place is -1."""
        values = np.zeros((len(places), *width), np.int64)
        present = np.flatnonzero(places >= 0)
        for part, a, b in self._by_part(np.searchsorted(places[present], self.begins)):
            values[present[a:b]] = self._column(name, part)[places[present[a:b]] - self.begins[part]]
        return values


def store_counts(folder: str, part: int, keys: np.ndarray, counts: np.ndarray) -> None:
    store(folder, f"keys-{part}", keys)
    store(folder, f"counts-{part}", counts.astype(np.min_scalar_type(counts.max())))
