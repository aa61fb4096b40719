"""Split a batch of texts into dictionary-encoded words, so that each distinct word is processed only once."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.arrays import get_binary_buffers, lengths_to_offsets, to_list_array

_LETTER, _BLANK, _MARK = 1, 2, 3
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER
_BYTE_KINDS[list(string.whitespace.encode())] = _BLANK
_BYTE_KINDS[list(b".,;:!?")] = _MARK


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text `i` consists of the vocabulary entries at `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def distinct(self) -> list[str]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def substitute(self, replacements: pa.Array) -> pa.Array:
        """Concatenate the binary replacements for each text's words. Expects one replacement per vocabulary entry."""
        return pc.binary_join(
            to_list_array(replacements.take(self.codes), self.offsets), pa.scalar(b"")
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def split_words_with_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts into words that keep their leading whitespace, so that concatenating them restores the text.

    Splits before ASCII whitespace that follows a character known not to be whitespace; non-ASCII whitespace starts
    with byte C2 or E1 to E3 in UTF-8. To reduce the vocabulary size, also splits between an ASCII letter and a
    following punctuation mark, and between a single newline and a following ASCII letter.
    """
    data, text_offsets = get_binary_buffers(texts)
    kinds = _BYTE_KINDS[data]
    positions = np.flatnonzero(kinds >= _BLANK)
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    after_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    positions = positions[
        np.where(kinds[positions] == _BLANK, after_word, _BYTE_KINDS[prev1] == _LETTER)
    ]
    line_starts = positions[data[positions] == ord("\n")] + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[line_starts] = kinds.take(line_starts, mode="clip") == _LETTER
    is_boundary[positions] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = encoded.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )
