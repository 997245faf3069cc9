"""Texts inside tasks: Arrow batches cut to a bounded size, and their words found without a Python loop."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, translate

CHUNK_BYTES = 4 * 2**20

# Once A-Z are lower-cased, a word is a run of ASCII letters, digits and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_IS_WORD_BYTE = bytes(code not in _SEPARATORS for code in range(256))

# Java looks listed characters up in a table but tries ranges one by one, which takes twenty times as long.
_POSSESSIVE_WORD_PATTERN = (
    "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATORS) + "]++"
)


def text_or_empty(text: Column | str = "text") -> Column:
    """A column as a string, in which null is the empty text."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character as it is."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str) -> Column:
    """The array of a text's words; `split_words` finds the same ones inside a task."""
    return regexp_extract_all(
        lower_ascii(text_or_empty(text)), lit(_POSSESSIVE_WORD_PATTERN), 0
    )


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of `texts` of at most `max_bytes` each. A longer text has a slice to itself."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start, taken = 0, 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(ends, taken + max_bytes, side="right"))
        )
        yield slice(start, stop)
        start, taken = stop, ends[stop - 1]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the offsets that bound each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`: the binary values between consecutive byte offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bounds(lengths: np.ndarray) -> np.ndarray:
    """The offsets, from 0 to the total, that bound consecutive runs of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that have these starts and lengths, end to end."""
    offsets = bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, end to end, as `ids` into the distinct words in `vocabulary`.

    `text_bounds` bound the words of each text. `starts` and `ends` are byte offsets into the joined texts.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.text_bounds)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The lower-cased words of texts without nulls, by `WORD_PATTERN`."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes()
    inside = np.frombuffer(b"\0" + raw.translate(_IS_WORD_BYTE) + b"\0", np.bool_)
    before, after = inside[:-1], inside[1:]
    breaks = before != after
    breaks[offsets] = True
    starts = np.flatnonzero(breaks & after)
    ends = np.flatnonzero(breaks & before)
    words = unflatten_bytes(
        raw.translate(None, _SEPARATORS).lower(), bounds(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(),
        words.dictionary,
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )
