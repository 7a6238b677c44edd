"""Parse the variable layout of a classic NetCDF file (CDF-1 or CDF-2) to support random-access reads."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maps the magic number to the size of a data offset in bytes.
_OFFSET_BYTES = {b"CDF\x01": 4, b"CDF\x02": 8}
# Maps type codes to NumPy dtypes: byte, char, short, int, float, double.
_TYPES = {1: "i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
_DIMENSION_LIST = 10
_VARIABLE_LIST = 11
_ATTRIBUTE_LIST = 12
_RECORDS_UNKNOWN = 0xFFFFFFFF
_READ_AHEAD = 2**16


class UnreadableGridError(ValueError):
    """Raised when a file is not valid classic NetCDF or is truncated."""


class Variable(NamedTuple):
    """A NetCDF variable, stored from byte ``start`` in contiguous blocks of ``run`` elements with a ``step``-byte stride."""

    dims: tuple[str, ...]
    shape: tuple[int, ...]
    attributes: dict[str, str | np.ndarray]
    is_coordinate: bool
    dtype: np.dtype
    start: int
    run: int
    step: int

    @property
    def size(self) -> int:
        """The number of elements."""
        return math.prod(self.shape)

    def offset(self, index: int) -> int:
        """Return the byte offset of the element at ``index`` in storage order."""
        return (
            self.start
            + index // self.run * self.step
            + index % self.run * self.dtype.itemsize
        )


def read_variables(file: pa.NativeFile) -> dict[str, Variable]:
    """Return the file's variables keyed by name, reading only the header."""
    try:
        variables = _parse_variables(_HeaderReader(file))
    except (LookupError, ValueError) as error:
        raise UnreadableGridError("not a sound classic NetCDF header") from error
    if any(
        v.size and v.offset(v.size - 1) + v.dtype.itemsize > file.size()
        for v in variables.values()
    ):
        raise UnreadableGridError("the file ends before its data does")
    return variables


def read_values(
    file: pa.NativeFile, variable: Variable, start: int, stop: int
) -> np.ndarray:
    """Read elements ``[start, stop)`` of a numeric variable as doubles, without masking or unpacking."""
    chunks = []
    while start < stop:
        count = min(stop - start, variable.run - start % variable.run)
        chunks.append(
            file.read_at(count * variable.dtype.itemsize, variable.offset(start))
        )
        start += count
    return np.frombuffer(b"".join(chunks), variable.dtype).astype(float)


class _HeaderReader:
    """Sequential reader for the header's big-endian, four-byte-aligned fields."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.data, self.position = file, b"", 0

    def take(self, size: int) -> bytes:
        start, self.position = self.position, self.position + _padded_size(size)
        if self.position > len(self.data):
            if self.position > self.file.size():
                raise ValueError("the header is cut short")
            self.data = self.file.read_at(
                min(2 * self.position + _READ_AHEAD, self.file.size()), 0
            )
        return self.data[start : start + size]

    def number(self, size: int = 4) -> int:
        return int.from_bytes(self.take(size))

    def name(self) -> str:
        return self.take(self.number()).decode()

    def element_type(self) -> np.dtype:
        return np.dtype(_TYPES[self.number()])

    def entries(self, expected_tag: int) -> range:
        tag, count = self.number(), self.number()
        if tag != expected_tag and (tag or count):
            raise ValueError("unexpected list in the header")
        return range(count)

    def attributes(self) -> dict[str, str | np.ndarray]:
        attrs = {}
        for _ in self.entries(_ATTRIBUTE_LIST):
            name, dtype = self.name(), self.element_type()
            raw = self.take(self.number() * dtype.itemsize)
            is_text = dtype.kind == "S"
            attrs[name] = (
                raw.rstrip(b"\0").decode(errors="replace")
                if is_text
                else np.frombuffer(raw, dtype)
            )
        return attrs


def _parse_variables(header: _HeaderReader) -> dict[str, Variable]:
    offset_bytes = _OFFSET_BYTES[header.take(4)]
    num_records = header.number()
    dimensions = [
        (header.name(), header.number()) for _ in header.entries(_DIMENSION_LIST)
    ]
    header.attributes()

    variables = {}
    for _ in header.entries(_VARIABLE_LIST):
        name = header.name()
        axes = [dimensions[header.number()] for _ in range(header.number())]
        dims, shape = zip(*axes) if axes else ((), ())
        attributes = header.attributes()
        dtype = header.element_type()
        _declared_size = header.number()
        start = header.number(offset_bytes)
        variables[name] = Variable(
            dims,
            shape,
            attributes,
            name in dict(dimensions),
            dtype,
            start,
            math.prod(shape),
            0,
        )

    # The record (unlimited) dimension is declared with length 0. A record holds one slice of every record variable,
    # each padded to a four-byte boundary unless there is only one record variable.
    record_vars = {
        name: v._replace(run=math.prod(v.shape[1:]))
        for name, v in variables.items()
        if v.shape[:1] == (0,)
    }
    slice_sizes = [v.run * v.dtype.itemsize for v in record_vars.values()]
    record_size = sum(
        slice_sizes if len(slice_sizes) == 1 else map(_padded_size, slice_sizes)
    )
    if num_records == _RECORDS_UNKNOWN and record_size:
        num_records = (
            max(0, header.file.size() - min(v.start for v in record_vars.values()))
            // record_size
        )
    return variables | {
        name: v._replace(shape=(num_records, *v.shape[1:]), step=record_size)
        for name, v in record_vars.items()
    }


def _padded_size(size: int) -> int:
    return size + -size % 4
