"""Encode and decode documents with a BPE vocabulary, using a token automaton.

The vocabulary is loaded from a `tokenizer.json`, and results match the `tokenizers` library with special token
insertion, truncation and padding disabled. That library's normaliser and pre-tokeniser split the words, so character
classes agree across Unicode versions; merges are applied entirely by `TokenAutomaton`.

There is no shuffle, and each input row produces one output row, including duplicates and rows without an id. Null
text is treated as empty and produces no ids, and null ids decode to an empty string. Other columns are ignored.
"""

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from adtally.llm.arrays import get_binary_buffers, to_list_array
from adtally.llm.bpe_automaton import Merge, TokenAutomaton
from adtally.llm.tasks import map_slices, map_texts
from adtally.llm.tokens import ID_TYPE, PreTokenizer, CachedWordEncoder

_UNSUPPORTED_OPTIONS = (
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Byte-level vocabularies map these bytes to the same code points, and the rest to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BpeCodec:
    """A compiled BPE vocabulary. Its size depends only on the vocabulary: tens of megabytes for 50,000 tokens."""

    def __init__(self, source: str):
        """Compile the codec from `source`, the contents of a `tokenizer.json`."""
        config = json.loads(source)
        self.splitter = PreTokenizer(source)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if any(model.get(option) for option in _UNSUPPORTED_OPTIONS) or decoder not in (
            None,
            "ByteLevel",
        ):
            raise ValueError(
                f"only a ByteLevel decoder is supported, and none of {', '.join(_UNSUPPORTED_OPTIONS)}"
            )
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self.splitter.added).items()
        }
        labels = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            Merge(vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.automaton = TokenAutomaton(len(labels), merges)

        self._inner = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        self._final = {
            token[0]: token_id
            for token, token_id in vocabulary.items()
            if token[1:] == suffix
        }
        self._joint = b"" if decoder else b" "
        self._labels = pa.array(
            (
                _labels_to_bytes(labels)
                if decoder
                else [label.encode() for label in labels]
            ),
            pa.binary(),
        )

    def merge(self, word: str) -> list[int]:
        """Encode a pre-tokenised word as token ids, dropping out-of-vocabulary characters."""
        symbols = [*map(self._inner.get, word[:-1]), self._final.get(word[-1])]
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        return self.automaton.encode(symbols)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed ids to text. Without a decoder, tokens are joined by spaces and keep end-of-word suffixes."""
        data, offsets = get_binary_buffers(packed_ids)
        if np.any(offsets % ID_TYPE.itemsize):
            raise ValueError("ids must be whole 32-bit integers")
        labels = to_list_array(
            self._labels.take(data.view(ID_TYPE)), offsets // ID_TYPE.itemsize
        )
        joined = pc.binary_join(labels, pa.scalar(self._joint))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@lru_cache(maxsize=2)
def load_codec(path: str) -> BpeCodec:
    """Load and compile a `tokenizer.json`. The file only needs to exist on the driver."""
    return BpeCodec(Path(path).read_text(encoding="utf-8"))


def encode_documents(
    docs: DataFrame, codec: BpeCodec, with_decoded: bool = False
) -> DataFrame:
    """Encode documents as `doc_id`, `n_tokens` and packed `ids`. `with_decoded` adds the round-trip `decoded` text."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        (codec, CachedWordEncoder(codec.splitter, codec.merge))
    )

    def encode_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        worker_codec, cached_encoder = broadcast_encoder.value
        ids = cached_encoder.encode(texts)
        token_counts = pc.divide(
            pc.binary_length(ids).cast(pa.int64()), ID_TYPE.itemsize
        )
        decoded = {"decoded": worker_codec.decode(ids)} if with_decoded else {}
        return pa.record_batch(
            {"doc_id": doc_ids, "n_tokens": token_counts, "ids": ids} | decoded
        )

    return map_texts(
        docs,
        encode_batch,
        "doc_id long, n_tokens long, ids binary" + ", decoded string" * with_decoded,
    )


def decode_documents(encoded_docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode each row's packed `ids`, returning `doc_id` and `text`. An out-of-range token id raises an error."""
    broadcast_codec = encoded_docs.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(doc_ids: pa.Array, ids: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": doc_ids, "text": broadcast_codec.value.decode(ids)}
        )

    input_df = encoded_docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    return map_slices(input_df, decode_batch, "doc_id long, text string")


def _labels_to_bytes(labels: list[str]) -> list[bytes]:
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }
    return [
        (
            bytes(map(char_to_byte.get, label))
            if char_to_byte.keys() >= set(label)
            else label.encode()
        )
        for label in labels
    ]
