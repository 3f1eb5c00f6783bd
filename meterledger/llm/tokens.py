"""Tokenize documents on the executors and split the token ids into pieces."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from meterledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)
from meterledger.llm.words import is_space, slice_batches

# A task clears its token id cache once it exceeds this many words (about 100 MB).
REMEMBERED_WORDS = 600_000
# Tokenizer results are large objects; a few hundred of them fit in the CPU cache.
WORDS_PER_CALL = 256
PROBE = "Words, it's said,  end\n\n at  spaces.Or stops...12 3 été \u00a0 à\tla fin "


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition and the end-of-document token id. Serialized to the executors with each task.

    With ``specials_as_text``, a special token that appears literally in a document is encoded as ordinary
    text, so it cannot be mistaken for a document boundary or dropped during decoding.
    """

    definition: str
    size: int
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def load(
        cls,
        file: str,
        end_id: int,
        folder: str | None = None,
        specials_as_text: bool = False,
    ) -> "Vocabulary":
        """Load ``file`` from ``folder``, which defaults to the TOKENIZER_DIR environment variable.

        Raises ValueError if the tokenizer's ids for a word depend on the surrounding words.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file).read_text(
            encoding="utf-8"
        )
        encoder = CachingEncoder(definition)
        expected_ids = encoder.tokenizer.encode(PROBE, add_special_tokens=False).ids
        if encoder.encode(pa.array([PROBE]))[0].tolist() != expected_ids:
            raise ValueError(f"{file} does not tokenize word by word")
        return cls(
            definition,
            max(encoder.tokenizer.get_vocab_size(), end_id + 1),
            end_id,
            specials_as_text,
        )


class CachingEncoder:
    """Encodes full texts, caching token ids per word so that each distinct word is tokenized only once."""

    def __init__(self, definition: str, specials_as_text: bool = False):
        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = specials_as_text
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. Null is treated as an empty string."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        encoded_words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._numbers_of(
            encoded_words.dictionary.to_numpy(zero_copy_only=False)
        )
        ids, byte_offsets = flatten_bytes(
            self._ids.take(cache_indices).take(encoded_words.indices)
        )
        return (
            ids.view(np.uint32),
            byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _numbers_of(self, words: np.ndarray) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses first."""
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget()
        cache_indices = np.fromiter(
            map(self._numbers.get, words, repeat(-1)), np.int64, len(words)
        )
        new_words = words[cache_indices < 0].tolist()
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(new_words))
        self._numbers.update(zip(new_words, count(len(self._ids))))

        ids, offsets = [], [0]
        for start in range(0, len(new_words), WORDS_PER_CALL):
            decoded = [
                word.decode(errors="replace")
                for word in new_words[start : start + WORDS_PER_CALL]
            ]
            for encoding in self.tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        self._ids = pa.concat_arrays(
            [self._ids, to_binary_array(np.array(ids, np.uint32), np.array(offsets))]
        )
        return cache_indices

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids = pa.array([], pa.large_binary())


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span: before whitespace, and between a letter and a comma or period.

    Whitespace only counts after a character known not to be whitespace: visible ASCII, or a two-byte
    UTF-8 character whose lead byte differs from that of the no-break space.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_space(data[1:]) | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def pieces(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document, append the end id, and split into pieces of ``capacity`` ids; only the last may be shorter.

    The output columns are ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, the last packed as
    little-endian unsigned 32-bit integers.
    """
    encoder = CachingEncoder(vocabulary.definition, vocabulary.specials_as_text)
    for batch in slice_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], vocabulary.end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = parent_indices(lengths_to_offsets(piece_counts))
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(
                    ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                ).cast(pa.binary()),
            }
        )
