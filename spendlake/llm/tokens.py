"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spendlake.llm.arrays import build_binary_array, get_binary_buffers
from spendlake.llm.words import iter_chunks

Batches = Iterator[pa.RecordBatch]

# Token ids are serialized as binary strings of little-endian uint32 values.
ID_BYTES = 4

_REMEMBERED_PIECES = 300_000
_REMEMBERED_BYTES = 64
_PIECES_PER_CALL = 1_000
_CHUNK_BYTES = 1 << 20

# The character that represents a space in byte-level vocabularies.
_SPACE_TOKEN = "Ġ"

_OTHER, _BLANK, _LINE_FEED, _MARK, _ALPHANUMERIC = range(5)
_BYTE_CLASSES = bytes(
    (
        (_ALPHANUMERIC if chr(b).isalnum() else _MARK)
        if 32 < b < 127
        else {32: _BLANK, 10: _LINE_FEED}.get(b, _OTHER)
    )
    for b in range(256)
)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes where the byte-level BPE pre-tokenizer always starts a new piece."""
    classes = np.pad(
        np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8), (2, 1)
    )
    prev2, prev, current, following = (classes[k : k + len(data)] for k in range(4))
    return (
        (current == _BLANK) & ((prev >= _MARK) | (following >= _MARK))
        | (current == _LINE_FEED) & (prev >= _MARK)
        | (current == _MARK) & (prev == _ALPHANUMERIC)
        | (current >= _MARK) & (prev == _LINE_FEED) & (prev2 >= _MARK)
    )


class Encoder:
    """Tokenizer wrapper that caches repeated words without changing the resulting token ids.

    Byte-level BPE never merges across pre-tokenizer boundaries, so a text can be split at any of
    them. Texts are not split if they contain a special token or the tokenizer is of another type.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._opens_word = np.array(
            [(token or "").startswith(_SPACE_TOKEN) for token in tokens]
        )
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._may_cut = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(" " in token or token.isalpha() for token in self._special)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary string of token ids. Null texts produce no tokens."""
        texts = texts.fill_null("")
        data, offsets = get_binary_buffers(texts)
        split_mask = _find_safe_split_points(data) & self._may_cut
        for token in self._special:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                split_mask[offsets[row] : offsets[row + 1]] = False
        split_mask[offsets[offsets > 0] - 1] = False
        split_mask[offsets[offsets < len(data) - 1] + 1] = False
        split_mask = np.append(split_mask, True)
        split_mask[offsets] = True
        bounds = np.flatnonzero(split_mask)

        pieces = build_binary_array(data, bounds).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        by_text = pa.ListArray.from_arrays(
            np.searchsorted(bounds, offsets).astype(np.int32), ids
        )
        return pc.binary_join(by_text, b"")

    def _encode_pieces(self, unique_pieces: pa.Array) -> pa.Array:
        pieces = unique_pieces.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, pieces))
        words, others = {}, {}
        for k in (k for k, packed in enumerate(ids) if packed is None):
            text = pieces[k].decode(errors="replace")
            (
                words
                if self._may_cut and text[0] == " " and text[1:].isalpha()
                else others
            )[k] = text

        for uncached, encode in (
            (words, self._encode_together),
            (others, self._encode_apart),
        ):
            for batch in batched(uncached, _PIECES_PER_CALL):
                for k, packed in zip(
                    batch, encode([uncached[k] for k in batch]), strict=True
                ):
                    ids[k] = packed
                    if (
                        len(self._known) < _REMEMBERED_PIECES
                        and len(packed) <= _REMEMBERED_BYTES
                    ):
                        self._known[pieces[k]] = packed
        return pa.array(ids, pa.binary())

    def _encode_apart(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encoded]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode the words as one string, then split the ids at space-prefixed tokens.

        Each word must start with a space and contain no other spaces.
        """
        (ids,) = self._encode_apart(["".join(words)])
        starts = (
            np.flatnonzero(self._opens_word[np.frombuffer(ids, np.uint32)]) * ID_BYTES
        )
        return [ids[start:end] for start, end in pairwise([*starts.tolist(), len(ids)])]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer with truncation and padding disabled, and the EOS id appended to each example."""

    tokenizer: Tokenizer
    end_id: int

    @classmethod
    def from_file(
        cls, name: str = "byte_bpe_50k.json", end_id: int = 1, folder: str | None = None
    ) -> "Vocabulary":
        """Load from `folder` (default: `TOKENIZER_DIR`). Only the driver needs the file."""
        tokenizer = Tokenizer.from_file(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer, end_id)

    def tokenizing(self, spark: SparkSession) -> Callable[[Batches], Batches]:
        """Return a batch transform from `prompt` and `text` to `token_ids` and `prompt_tokens`.

        `token_ids` holds the prompt ids, the text ids and then `end_id`. `example_id` is preserved.
        """
        # Broadcast so each worker loads the tokenizer once. A per-task copy would leak its cache.
        broadcast_tokenizer = spark.sparkContext.broadcast(self.tokenizer)
        eos = self.end_id.to_bytes(ID_BYTES, "little")

        def tokenize(batches: Batches) -> Batches:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            encoder = Encoder(broadcast_tokenizer.value)
            for chunk in iter_chunks(batches, _CHUNK_BYTES):
                prompt_ids = encoder.encode(chunk["prompt"])
                text_ids = encoder.encode(chunk["text"])
                yield pa.record_batch(
                    {
                        "example_id": chunk["example_id"],
                        "token_ids": pc.binary_join_element_wise(
                            prompt_ids, text_ids, eos, b""
                        ),
                        "prompt_tokens": pc.divide(
                            pc.binary_length(prompt_ids), ID_BYTES
                        ),
                    }
                )

        return tokenize
