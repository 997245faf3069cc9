"""Encode full texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
import string
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripmill.llm.texts import bounds, iter_chunk_slices, unflatten_bytes, flatten_bytes
from tripmill.llm.word_memory import WordCache

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 112 * 2**20
BYTES_PER_STEP = 2 * 2**20
WORDS_PER_CALL = 256

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_IS_VISIBLE = bytes(
    code > 0x20 and code not in _WIDE_SPACE_LEADS for code in range(256)
)
_IS_LETTER = bytes(chr(code) in string.ascii_letters for code in range(256))
_IS_STOP = bytes(chr(code) in ".,;:!?\n" for code in range(256))

_NOTHING = pa.array([], pa.large_binary())
_PROBE = "It's  a test,\n\n really.\nOne: 12 345; e.g. café   end!? \t Yes...no, "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, shipped to executors with each task, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, file: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file. Relative paths resolve against `folder`, which defaults to `TOKENIZER_DIR`."""
        return cls(
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), file).read_text(
                "utf-8"
            ),
            end_id,
        )


class Encoder:
    """Per-task text encoder that caches token ids so each distinct word is tokenized only once.

    Texts are split where a word-splitting tokenizer would split them anyway: before a word's leading space, and
    between a letter and one of `.,;:!?` or a newline. If this changes the ids of a probe text, the encoder falls
    back to whole texts. Special token strings are treated as plain text, so documents cannot inject control ids.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # With no special tokens to add, a post-processor would only shift offsets.
        self._tokenizer.post_processor = None
        self._end_id = vocabulary.end_id
        self._memory = WordCache(REMEMBERED_BYTES)
        self._by_word = True
        if (
            self._encode(pa.array([_PROBE]))[0].tolist()
            != self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        ):
            self._memory = WordCache(REMEMBERED_BYTES)
            self._by_word = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts, appending the end id to each. Returns the concatenated ids and text offsets."""
        id_chunks, lengths = [], []
        for chunk_slice in iter_chunk_slices(texts, BYTES_PER_STEP):
            ids, offsets = self._encode(texts[chunk_slice])
            id_chunks.append(np.insert(ids, offsets[1:], self._end_id))
            lengths.append(np.diff(offsets) + 1)
        # Arrow's memory pool would otherwise retain the memory used by intermediate arrays.
        pa.default_memory_pool().release_unused()
        return np.concatenate(id_chunks), bounds(np.concatenate(lengths))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _word_boundary_mask(data)
            if self._by_word
            else np.zeros(len(data) + 1, np.bool_)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._memory.values_of(words.dictionary, self._tokenize).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as one binary value. Character offsets map a run's tokens back to words."""
        runs = (_join_into_runs(words) if self._by_word else words).cast(
            pa.large_string()
        )
        ids = array("I")
        starts = array("q")
        token_counts = array("q")
        for run in runs.to_numpy(zero_copy_only=False):
            encoding = self._tokenizer.encode(run, add_special_tokens=False)
            ids.fromlist(encoding.ids)
            starts.fromlist([start for start, _ in encoding.offsets])
            token_counts.append(len(encoding))
        token_starts = np.repeat(_character_offsets(runs)[:-1], token_counts) + starts
        word_offsets = np.searchsorted(token_starts, _character_offsets(words))
        return unflatten_bytes(np.array(ids, ID_TYPE), word_offsets * ID_TYPE.itemsize)


def _join_into_runs(words: pa.Array) -> pa.Array:
    """Concatenate words where their boundary is preserved. One tokenizer call per run is far cheaper than per word."""
    data, offsets = flatten_bytes(words)
    is_joined = _word_boundary_mask(data)[offsets]
    # A boundary before a space depends on the next byte, which must belong to the same word.
    is_joined[:-1] &= np.diff(offsets) > 1
    is_joined[::WORDS_PER_CALL] = False
    return unflatten_bytes(data, offsets[~is_joined])


def _character_offsets(texts: pa.Array) -> np.ndarray:
    return bounds(pc.utf8_length(texts.cast(pa.large_string())).to_numpy())


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    raw = data.tobytes()
    is_visible, is_letter, is_delimiter = (
        np.frombuffer(raw.translate(t), np.bool_)
        for t in (_IS_VISIBLE, _IS_LETTER, _IS_STOP)
    )
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_delimiter[1:]
    return is_boundary


def id_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `ids` at `offsets` into a binary column of little-endian unsigned 32-bit integers."""
    return unflatten_bytes(
        np.ascontiguousarray(ids, ID_TYPE), offsets * ID_TYPE.itemsize
    ).cast(pa.binary())
