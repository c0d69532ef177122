"""Texts and their words as NumPy arrays, and the two ways to run NumPy over a table of texts."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.llm.rows import unique_column_name

SLICE_BYTES = 2**20
SLICE_ROWS = 1024

NOT_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))

_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several adjacent ranges starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For every position, the number of the range that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value starts a new run of equal ones."""
    result = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=result[1:])
    return result


def cut(raw: bytes, offsets: np.ndarray) -> pa.Array:
    """The slices of ``raw`` between consecutive offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(raw),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """``values`` as one list per range of ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64 (Steele, Lea and Flood, OOPSLA 2014), in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


class Texts:
    """Byte strings laid end to end: number ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, raw: bytes, offsets: np.ndarray):
        self.raw, self.offsets = raw, offsets
        self.data = np.frombuffer(raw, np.uint8)

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """From an Arrow array of strings or bytes that has no nulls."""
        if not len(array):
            return cls(b"", np.zeros(1, np.int64))
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        bounds = self.offsets.tolist()
        return (self.raw[start:end] for start, end in zip(bounds, bounds[1:]))

    def lower(self) -> "Texts":
        """With A to Z in lower case."""
        return Texts(self.raw.lower(), self.offsets)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """The characters of valid UTF-8 texts, and the byte at which each one starts."""
        points = np.frombuffer(self.raw.decode().encode("utf-32-le"), np.uint32)
        return points, np.flatnonzero(self.data & 0xC0 != 0x80)


class Words:
    """The maximal runs of the bytes that the table ``word_bytes`` marks with 1.

    Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: Texts, word_bytes: bytes = NOT_BLANK):
        inside = np.frombuffer(texts.raw.translate(word_bytes), bool)
        apart = np.ones(len(inside) + 1, bool)
        apart[1:-1] = ~(inside[1:] & inside[:-1])
        apart[texts.offsets] = True
        self.raw = texts.raw
        self.starts = np.flatnonzero(inside & apart[:-1])
        self.ends = np.flatnonzero(inside & apart[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def spell(self, which: np.ndarray) -> pa.Array:
        """The bytes of the words with these numbers."""
        edges = np.zeros(2 * len(self) + 1, np.int64)
        edges[1::2], edges[2::2] = self.starts, self.ends
        return cut(self.raw, edges).take(2 * which + 1)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The different words, and the place of every word among them."""
        encoded = self.spell(np.arange(len(self))).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Two independent 64-bit hashes of every word.

        They scramble 16 bytes one to one: the word and its length, or a digest of a longer word.
        """
        lengths = self.ends - self.starts
        eight_at = np.ndarray(
            len(self.raw) + 9, "<u8", self.raw + bytes(16), strides=(1,)
        )
        low = eight_at[self.starts] & _PREFIX_MASKS.take(lengths, mode="clip")
        high = eight_at[self.starts + 8] & _PREFIX_MASKS.take(lengths - 8, mode="clip")
        high |= lengths.view(np.uint64) << 56
        long = np.flatnonzero(lengths > 15)
        digests = b"".join(
            map(xxhash.xxh3_128_digest, self.spell(long).to_numpy(False))
        )
        low[long], high[long] = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        first = _splitmix64_finalize(low ^ _splitmix64_finalize(high))
        return first, _splitmix64_finalize(high + first)


class BoundedCache:
    """Remembers what ``compute`` gave for byte strings, within a bounded amount of memory.

    When it is full it forgets the later half: frequent strings tend to be met early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 16 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = self._values = None

    def __call__(self, distinct: pa.Array) -> pa.Array:
        if self._keys is None:
            self._keys, self._values = distinct, self._compute(distinct)
            return self._values
        while (
            len(self._keys)
            and self._keys.nbytes + self._values.nbytes > self._max_bytes
        ):
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        wanted_at = pc.index_in(self._keys, distinct).fill_null(-1).to_numpy()
        place = np.full(len(distinct), -1)
        place[wanted_at[wanted_at >= 0]] = np.flatnonzero(wanted_at >= 0)
        new = distinct.filter(place < 0)
        place[place < 0] = len(self._keys) + np.arange(len(new))
        self._keys = pa.concat_arrays([self._keys, new])
        self._values = pa.concat_arrays([self._values, self._compute(new)])
        return self._values.take(place)


def _split_batch(text: pa.Array, *others: pa.Array) -> Iterator[tuple]:
    """Cut a batch into parts of `SLICE_BYTES` and `SLICE_ROWS` at most, or of one longer text."""
    offsets, start = lengths_to_offsets(pc.binary_length(text).to_numpy()), 0
    while start < len(text):
        fitting = np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1
        end = min(max(fitting, start + 1), start + SLICE_ROWS)
        yield Texts.of(text[start:end]), *(array[start:end] for array in others)
        start = end


def _process_batches(
    batches: Iterator[list[pa.Array]], work: Callable[..., dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in batches:
        for arguments in _split_batch(*columns):
            arrays = work(*arguments)
            yield pa.record_batch({name: arrays[name] for name in schema.names}).cast(
                schema
            )
    # The worker outlives its task, and would hold on to these pages while it is idle.
    pa.default_memory_pool().release_unused()


def annotate(
    df: DataFrame,
    work: Callable[..., dict],
    inputs: Sequence[Column | str],
    columns: str,
) -> DataFrame:
    """Add the DDL ``columns``, for which ``work`` gives one value per row of a slice.

    ``work`` gets the first of ``inputs`` as `Texts` and the others as Arrow arrays.
    """
    added = StructType.fromDDL(columns)
    schema = to_arrow_schema(added)

    @arrow_udf(added)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in _process_batches(
            (batch.flatten() for batch in batches), work, schema
        ):
            yield rows.to_struct_array()

    packed = unique_column_name(df, "_result")
    # The mark keeps a later filter from being pushed down with a second copy of the call.
    result = df.withColumn(packed, run.asNondeterministic()(struct(*inputs)))
    return result.withColumns({name: col(packed)[name] for name in added.names}).drop(
        packed
    )


def flat_map(
    df: DataFrame,
    work: Callable[..., dict],
    inputs: Sequence[Column | str],
    columns: str,
) -> DataFrame:
    """Like `annotate`, but ``work`` gives any number of rows, which have only ``columns``."""
    result = StructType.fromDDL(columns)
    schema = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _process_batches((batch.columns for batch in batches), work, schema)

    return df.select(*inputs).mapInArrow(run, result)
