"""Token id serialization and batch encoding that tokenizes each distinct word only once.

A text's `ids` are stored as a single binary value of little-endian unsigned 32-bit integers, the format that
training code memory-maps.
"""

import json
import os
import re
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adtally.llm.words import split_words_with_whitespace

ID_TYPE = np.dtype("<u4")

# Word cache size limit per Python worker: enough for about 800,000 words.
_MAX_CACHE_BYTES = 40 * 2**20
# Latin and Cyrillic letters whose category is stable across Unicode versions and that never compose with neighbours.
_PLAIN_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x130), *range(0x410, 0x450)]),
    )
)
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")
_PROBE_TEXT = (
    f"It's a camelCase test.\nOf 12345  words,\n\nand.more\t{_PLAIN_LETTERS}?! "
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class PreTokenizer:
    """Runs the `tokenizers` steps that precede BPE merges: added token matching, normalisation and pre-tokenization.

    Rejects tokenizers for which splitting a whole text and splitting it word by word give different results.
    """

    def __init__(self, source: str):
        """`source` is the contents of a `tokenizer.json` file."""
        config = json.loads(source)
        tokenizer = Tokenizer.from_str(source)
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        if (
            self._pre_tokenizer is None
            or config["model"]["type"] != "BPE"
            or config["model"]["dropout"]
        ):
            raise ValueError(
                "the tokenizer must be a BPE without dropout that splits at white space"
            )
        # Plain words are never split, so a per-letter translation table avoids a library call for each word.
        self._plain = {
            ord(letter): "".join(self._pieces(letter)) for letter in _PLAIN_LETTERS
        }
        self._plain[ord(" ")] = "".join(self._pieces(" a")).removesuffix("a")

        probe = _PROBE_TEXT + " ".join(self.added)
        per_word_pieces = [
            piece for word in _split_to_word_list(probe) for piece in self.split(word)
        ]
        unsupported_options = ("lstrip", "rstrip", "single_word", "normalized")
        if per_word_pieces != self.split(probe) or any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_options
        ):
            raise ValueError(
                "the tokenizer must split between words, and have only plain added tokens"
            )

    def split(self, text: str) -> list[str | int]:
        """Split text into pieces to run BPE merges on (strings) and added token ids (integers), in order."""
        if _PLAIN_WORD.fullmatch(text):
            return [text.translate(self._plain)]
        pieces = []
        for part in self._added_pattern.split(text):
            pieces += [self.added[part]] if part in self.added else self._pieces(part)
        return pieces

    def _pieces(self, text: str) -> list[str]:
        normalised = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalised)]


class CachedWordEncoder:
    """Encodes each distinct word once and caches the result across batches, up to a memory limit.

    The cache is stored in arrays and looked up by binary search on word hashes. Python objects would use three times
    the memory, and the worker would retain it long after the job ends.
    """

    def __init__(self, pre_tokenizer: PreTokenizer, merge: Callable[[str], list[int]]):
        """`merge` returns the token ids for one pre-tokenized piece."""
        self._splitter, self._merge = pre_tokenizer, merge
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token `ids` for each text."""
        if (
            sum(
                array.nbytes
                for array in (self._words, self._ids, self._hashes, self._rows)
            )
            > _MAX_CACHE_BYTES
        ):
            self._forget()
        words = split_words_with_whitespace(texts)
        distinct_words = words.distinct()
        hashes = np.fromiter(map(hash, distinct_words), np.int64, len(distinct_words))
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        cache_rows = np.empty(len(distinct_words), np.int32)
        cache_rows[order] = self._rows.take(positions, mode="clip")
        is_miss = pc.not_equal(self._words.take(cache_rows), words.vocabulary).to_numpy(
            zero_copy_only=False
        )[order]

        new_codes = order[is_miss]
        positions = positions[is_miss]
        cache_rows[new_codes] = len(self._words) + np.arange(len(new_codes))
        new_ids = pa.array(
            [self._encode_word(distinct_words[code]) for code in new_codes.tolist()],
            pa.binary(),
        )
        self._hashes = np.insert(self._hashes, positions, hashes[new_codes])
        self._rows = np.insert(self._rows, positions, cache_rows[new_codes])
        self._words = pa.concat_arrays([self._words, words.vocabulary.take(new_codes)])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return words.substitute(self._ids.take(cache_rows))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([""], pa.large_string()), pa.array([b""])
        self._hashes, self._rows = np.array([hash("")], np.int64), np.zeros(1, np.int32)

    def _encode_word(self, word: str) -> bytes:
        ids = []
        for piece in self._splitter.split(word):
            ids += self._merge(piece) if isinstance(piece, str) else [piece]
        return struct.pack(f"<{len(ids)}I", *ids)


def _split_to_word_list(text: str) -> list[str]:
    words = split_words_with_whitespace(pa.array([text]))
    return words.vocabulary.take(words.codes).to_pylist()
