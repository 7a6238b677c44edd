"""Token store file format and I/O. A training job can read a store with this module alone, without a Spark session.

``store.json``      The token id dtype and the number of index partitions. Written last, as the commit marker.
``shards/N.bin``    Raw little-endian token ids of concatenated documents. Shards are ordered by number.
``index/N.bin``     The key count (int64), the perfect hash displacements (int32), and one slot per key.

Keys are hash-partitioned by CRC-32. Each slot holds a key fingerprint, used to detect unknown keys, and the location
of the document.
"""

import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs

from brinelab.llm import perfect_hash

# Offsets are in tokens: ``offset`` is relative to the shard, ``start`` to the whole store.
LOCATION_FIELDS = ("shard", "offset", "n_tokens", "start")
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *[(name, "<i8") for name in LOCATION_FIELDS]]
)

_COUNT = np.dtype("<i8")
_DISPLACEMENT = np.dtype("<i4")


@dataclass(frozen=True)
class TokenStore:
    """A token store rooted at ``folder``, which must be accessible to PyArrow."""

    folder: str
    id_type: str
    index_parts: int

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open a fully written store."""
        filesystem, root = _resolve_filesystem(folder)
        with filesystem.open_input_stream(f"{root}/store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, doc_id: object, copy: int = 1) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes four small reads regardless of store size."""
        key = (f"{copy}" if doc_id is None else f"{copy}:{doc_id}").encode()
        found, (slot,) = self.probe(zlib.crc32(key) % self.index_parts, [key])
        return (
            self.read_ids(slot["shard"], slot["offset"], slot["n_tokens"])
            if found[0]
            else None
        )

    def probe(
        self, partition: int, keys: Iterable[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index partition. Return a mask of the keys found and the slot each key hashes to."""
        hashes = _hash_keys(keys)
        with self._reader(f"index/{partition:06d}.bin") as file:
            n_keys = int(_read(file, 0, _COUNT, 1)[0])
            if not n_keys:
                return np.zeros(len(hashes), bool), np.zeros(len(hashes), SLOT_DTYPE)
            displacements = _read_at_indices(
                file,
                _COUNT.itemsize,
                _DISPLACEMENT,
                perfect_hash.bucket_indices(hashes, n_keys),
            )
            slots_offset = (
                _COUNT.itemsize
                + _DISPLACEMENT.itemsize * perfect_hash.bucket_count(n_keys)
            )
            slots = _read_at_indices(
                file,
                slots_offset,
                SLOT_DTYPE,
                perfect_hash.slot_indices(hashes, displacements, n_keys),
            )
        return slots["fingerprint"] == hashes[:, 0], slots

    def read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        """Read a contiguous range of token ids from a shard."""
        dtype = np.dtype(self.id_type)
        with self._reader(f"shards/{shard:012d}.bin") as file:
            return _read(file, offset * dtype.itemsize, dtype, count)

    def shard_writer(self, shard: int) -> AbstractContextManager[pa.NativeFile]:
        """Open a new shard for writing."""
        return self._writer(f"shards/{shard:012d}.bin")

    def write_index(self, partition: int, entries: pa.Table) -> None:
        """Write one index partition from entries that each hold a unique ``key`` and its document's location."""
        hashes = _hash_keys(entries["key"].to_numpy())
        n_keys = len(entries)
        displacements = perfect_hash.build_displacements(hashes)
        slot_indices = perfect_hash.slot_indices(
            hashes, displacements[perfect_hash.bucket_indices(hashes, n_keys)], n_keys
        )
        slots = np.zeros(n_keys, SLOT_DTYPE)
        slots["fingerprint"][slot_indices] = hashes[:, 0]
        for name in LOCATION_FIELDS:
            slots[name][slot_indices] = entries[name].to_numpy()
        with self._writer(f"index/{partition:06d}.bin") as file:
            for section in (
                np.array(n_keys, _COUNT),
                displacements.astype(_DISPLACEMENT),
                slots,
            ):
                file.write(section.tobytes())

    def finish(self) -> None:
        """Mark the store as complete."""
        with self._writer("store.json") as file:
            file.write(
                json.dumps(
                    {"id_type": self.id_type, "index_parts": self.index_parts}
                ).encode()
            )

    def _reader(self, name: str) -> pa.NativeFile:
        filesystem, root = _resolve_filesystem(self.folder)
        return filesystem.open_input_file(f"{root}/{name}")

    @contextmanager
    def _writer(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success. Task attempts write the same bytes, so any may commit."""
        filesystem, root = _resolve_filesystem(self.folder)
        parent_dir = f"{root}/{name}".rpartition("/")[0]
        filesystem.create_dir(parent_dir)
        temp_path = f"{parent_dir}/.attempt-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            yield file
        filesystem.move(temp_path, f"{root}/{name}")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if not urlsplit(folder).scheme:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), ":/@"))


def _hash_keys(keys: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(
        -1, 2
    )


def _read(
    file: pa.NativeFile, byte_offset: int, dtype: np.dtype, count: int
) -> np.ndarray:
    """Read ``count`` elements starting at ``byte_offset``. Raises if the file is truncated."""
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(byte_offset)), dtype, count
    )


def _read_at_indices(
    file: pa.NativeFile, byte_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read the elements at ``indices`` of an on-disk array with a single range read."""
    low, high = int(indices.min()), int(indices.max())
    return _read(file, byte_offset + low * dtype.itemsize, dtype, high - low + 1)[
        indices - low
    ]
