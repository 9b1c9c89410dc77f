"""Per-text token counts that match those of the underlying tokenizer library.

Texts are encoded inside Arrow UDFs and only the counts are returned. An encoder needs about a
hundred times the memory of its input, so long texts are first split at boundaries no token can
span, and the chunks are encoded in batches of equal byte size. Most words repeat across batches,
so each task caches per-word token counts and encodes only the cache misses.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricewright.llm.batches import slice_by_size, map_texts
from pricewright.llm.sentence_pieces import build_fragment_encoder

# Splitting is disabled for a tokenizer if it changes the total token count of this text.
_PROBE_TEXT = "Out of the box,  it's 12 345.\n\nOne line\n  and 字。文、 more. "
_NO_BOUNDARY = re.compile("(?!)")

# A task clears its word cache once it exceeds this many characters (tens of megabytes).
_REMEMBERED_CHARS = 2**22


class _TokenizersEncoder:
    """Encoder for a `.json` vocabulary from the `tokenizers` library."""

    # Split before a space that follows non-whitespace, and between a letter and a clause delimiter.
    boundary = re.compile(r"(?<=\S)(?= )|(?<=[^\W\d_])(?=[\n,.，。、])")

    def __init__(self, vocabulary: bytes):
        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def prepared(self, text: str) -> str:
        return text

    def lengths(self, fragments: list[str]) -> list[int]:
        return list(
            map(
                len,
                self._tokenizer.encode_batch_fast(fragments, add_special_tokens=False),
            )
        )


class _SentencePieceEncoder:
    """Encoder for a SentencePiece `.model` vocabulary.

    Texts are normalised before splitting, so that fragments do not each get a leading space.
    """

    boundary = re.compile("(?<=[^▁])(?=▁)")

    def __init__(self, vocabulary: bytes):
        self._processor = SentencePieceProcessor(model_proto=vocabulary)
        self._fragments = build_fragment_encoder(vocabulary)

    def prepared(self, text: str) -> str:
        return self._processor.normalize(text)

    def lengths(self, fragments: list[str]) -> list[int]:
        return list(map(len, self._fragments.encode(fragments, num_threads=1)))


_ENCODERS = {".json": _TokenizersEncoder, ".model": _SentencePieceEncoder}


class _TokenCounter:
    """Per-task token counter with a word cache. A word is the text between two boundaries."""

    def __init__(
        self,
        encoder: _TokenizersEncoder | _SentencePieceEncoder,
        part_chars: int,
        batch_bytes: int,
    ):
        self._encoder = encoder
        self._part_chars = part_chars
        self._batch_bytes = batch_bytes
        probe = encoder.prepared(_PROBE_TEXT)
        unsplit_count, *split_counts = encoder.lengths(
            [probe, *encoder.boundary.split(probe)]
        )
        self._boundary = (
            encoder.boundary if unsplit_count == sum(split_counts) else _NO_BOUNDARY
        )
        self._known: dict[str, int] = {}
        self._known_chars = 0

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        row_indices, chunks = [], []
        for row_index, text in enumerate(texts.to_pylist()):
            chunks += self._parts(self._encoder.prepared(text))
            row_indices += [row_index] * (len(chunks) - len(row_indices))
        totals = np.zeros(len(texts), np.int64)
        for batch in slice_by_size(
            [len(chunk.encode()) for chunk in chunks], self._batch_bytes
        ):
            np.add.at(totals, row_indices[batch], self._lengths(chunks[batch]))
        return pa.array(totals)

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := self._boundary.search(text, start + self._part_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _lengths(self, chunks: list[str]) -> list[int]:
        if self._known_chars > _REMEMBERED_CHARS:
            self._known, self._known_chars = {}, 0
        words_per_chunk = [self._boundary.split(chunk) for chunk in chunks]
        uncached_words = list(set().union(*words_per_chunk).difference(self._known))
        self._known.update(zip(uncached_words, self._encoder.lengths(uncached_words)))
        self._known_chars += sum(map(len, uncached_words))
        return [sum(map(self._known.get, words)) for words in words_per_chunk]


def count_tokens(
    spark: SparkSession,
    text: Column | str,
    vocabulary_path: str,
    part_chars: int = 2**13,
    batch_bytes: int = 2**16,
) -> Column:
    """Return the token count of each text, excluding BOS, EOS and padding tokens.

    Null and empty texts count as zero. Special tokens within a text get the library's default
    handling. A text is split at the first safe boundary after every `part_chars` characters; a
    span with no boundary is encoded as a single chunk. Only the driver reads the vocabulary file.
    """
    path = Path(vocabulary_path)
    if path.suffix not in _ENCODERS:
        raise ValueError(
            f"a vocabulary must end in {' or '.join(_ENCODERS)}: {path.name}"
        )
    encoder_type = _ENCODERS[path.suffix]
    vocabulary = spark.sparkContext.broadcast(path.read_bytes())

    def make_counter():
        return _TokenCounter(
            encoder_type(vocabulary.value), part_chars, batch_bytes
        ).count

    return map_texts(text, make_counter, "BIGINT")
