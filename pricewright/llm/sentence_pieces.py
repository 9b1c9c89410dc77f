"""SentencePiece encoding and decoding, with large documents encoded across multiple tasks.

A large document is split into chunks at fixed offsets. A boundary's state is the piece covering
the next character, which may depend on text arbitrarily far away. Each chunk therefore yields a
transition matrix: for each pair of states at its two boundaries, the score of the pieces between
them, or minus infinity if the model would not produce that segmentation. A max-plus scan over the
matrices resolves all boundary states, and each chunk then encodes the text between its boundaries.

A sequence of pieces is a text's byte-pair encoding if and only if each overlapping span of it is
the encoding of its own text (Berglund and van der Merwe, 2023). Exactly one path therefore has a
finite score, and the ids match the library's output for the whole document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from pricewright.llm.batches import (
    slice_by_size,
    map_texts,
    to_list_array,
    sanitize_utf8,
)
from pricewright.llm.documents import document_key
from pricewright.llm.max_plus import MOVES_TYPE, MOVES_ARROW_TYPE, Move, find_best_path
from pricewright.sources.workspace import checkpointed

# A serialised normaliser spec with no character map, dummy prefix or whitespace removal. Appending
# it to a model overrides the model's spec, since later Protocol Buffers fields take precedence.
_NO_NORMALISER = bytes.fromhex("1a06 1200 1800 2000")

# A chunk's text overlaps its neighbours on both sides. `left` and `right` are the boundary offsets
# within that text, and are null at the start and end of the document respectively.
_CHUNK_TYPE = "STRUCT<text: STRING, left: INT, right: INT>"
_CHUNK_ARROW_TYPE = pa.struct(
    [("text", pa.string()), ("left", pa.int32()), ("right", pa.int32())]
)

# A state encodes the covering piece as `characters before the boundary * _STATE_BASE + length`.
_STATE_BASE = 2**12
_DOCUMENT_END = 0


def build_fragment_encoder(model: bytes) -> SentencePieceProcessor:
    """Build an encoder for text fragments that are already normalised."""
    return SentencePieceProcessor(model_proto=model + _NO_NORMALISER)


class SentencePieceTokenizer:
    """Tokenizer backed by a broadcast SentencePiece model. Only the driver reads the model file.

    If the model has no byte fallback, a run of unknown characters split by a chunk boundary
    produces one unknown id on each side.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._model = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode(
        self, docs: DataFrame, chunk_chars: int = 2**15, fan_in: int = 256
    ) -> DataFrame:
        """Return `doc_id`, `piece_ids` and `round_trip` for every row, without BOS or EOS ids.

        `round_trip` is true if the ids decode to the text. Null and empty texts have no pieces.
        Duplicate rows are preserved. A document that fits in one chunk has no boundaries to
        resolve and is encoded without a shuffle.
        """
        keyed_docs = docs.select(
            "doc_id", document_key(docs), sanitize_utf8("text").alias("text")
        )
        is_large = octet_length("text") > chunk_chars
        encoded_small = keyed_docs.filter(~is_large).select(
            "doc_id", self._encoded("text").alias("encoded")
        )
        encoded_large = self._scanned(
            self._chunks(keyed_docs.filter(is_large), chunk_chars), fan_in
        )
        round_trip = xxhash64(self.decode("piece_ids")) == col("doc_key.text_hash")
        return encoded_small.select("doc_id", "encoded.*").union(
            encoded_large.select("doc_key.doc_id", "piece_ids", round_trip)
        )

    def decode(self, piece_ids: Column | str) -> Column:
        """Decode ids to text, skipping null and control ids. A null list gives an empty string.

        This is the inverse of `encode`, except for the model's normalisation and U+2581, which
        decodes to a space.
        """
        model = self._model

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _Decoder(SentencePieceProcessor(model_proto=model.value))
            for id_lists in batches:
                for batch_slice in slice_by_size(_lengths(id_lists)):
                    yield decoder.utf8(id_lists[batch_slice])

        return make_valid_utf8(
            arrow_udf(decode_batches, "BINARY")(piece_ids).cast("string")
        )

    def _encoded(self, text: str) -> Column:
        """Encode and check the round trip in a single UDF, to avoid a second Python worker."""
        model = self._model

        def make_encoder():
            processor = SentencePieceProcessor(model_proto=model.value)
            decoder = _Decoder(processor)

            def encode_batch(texts: pa.Array) -> pa.Array:
                ids = _to_id_list_array(
                    map(processor.encode_as_numpy, texts.to_pylist())
                )
                round_trip = pc.equal(decoder.utf8(ids), texts.cast(pa.binary()))
                return pa.StructArray.from_arrays(
                    [ids, round_trip], ["piece_ids", "round_trip"]
                )

            return encode_batch

        return map_texts(text, make_encoder, "piece_ids ARRAY<INT>, round_trip BOOLEAN")

    def _chunks(self, large_docs: DataFrame, chunk_chars: int) -> DataFrame:
        """Return one row per chunk, shuffled across partitions. `copies` counts duplicate rows."""
        model = self._model

        def split_documents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lattice = _Lattice(model.value)
            for texts in batches:
                for text in texts:
                    yield pa.array(
                        [lattice.cut(text.as_py(), chunk_chars)],
                        pa.list_(_CHUNK_ARROW_TYPE),
                    )

        chunks = posexplode(arrow_udf(split_documents, f"ARRAY<{_CHUNK_TYPE}>")("text"))
        return checkpointed(
            large_docs.select(
                col("doc_key").alias("chain"), chunks.alias("position", "chunk")
            )
            .groupBy("chain", "position", "chunk")
            .agg(count("*").alias("copies"))
        )

    def _scanned(self, chunks: DataFrame, fan_in: int) -> DataFrame:
        model = self._model

        def compute_transitions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lattice = _Lattice(model.value)
            for rows in batches:
                yield pa.array(
                    [lattice.transfer(**row.as_py()) for row in rows], MOVES_ARROW_TYPE
                )

        def encode_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lattice = _Lattice(model.value)
            for rows in batches:
                for row in rows:
                    yield _to_id_list_array([lattice.trace(**row.as_py())])

        moves = arrow_udf(compute_transitions, MOVES_TYPE)("chunk").alias("moves")
        boundary_states = find_best_path(
            chunks.select("chain", "position", moves), fan_in
        )
        piece_ids = arrow_udf(encode_chunks, "ARRAY<INT>")(
            struct("chunk.*", "source", "target")
        )
        ordered_ids = sort_array(collect_list(struct("position", "ids")))["ids"]
        return (
            chunks.join(boundary_states, ["chain", "position"])
            .select("chain", "copies", "position", piece_ids.alias("ids"))
            .groupBy("chain", "copies")
            .agg(flatten(ordered_ids).alias("piece_ids"))
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select(col("chain").alias("doc_key"), "piece_ids")
        )


class _Decoder:
    """Executor-side decoder for lists of piece ids."""

    def __init__(self, processor: SentencePieceProcessor):
        self._spellings = pa.array(
            [_piece_to_bytes(processor, piece_id) for piece_id in range(len(processor))]
        )
        self._prefix = "^ " if processor.normalize("a").startswith("▁") else "^"

    def utf8(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, stripping the dummy prefix space added during encoding."""
        piece_bytes = self._spellings.take(id_lists.flatten()).fill_null(b"")
        texts = pc.binary_join(to_list_array(piece_bytes, _lengths(id_lists)), b"")
        return pc.replace_substring_regex(texts, self._prefix, "", max_replacements=1)


class _Lattice:
    """Executor-side helper that splits text into chunks, then scores and encodes each chunk."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._encode = build_fragment_encoder(model).encode_as_numpy
        self._pieces = set(processor.id_to_piece(list(range(len(processor)))))
        self._longest = max(map(len, self._pieces))

    def cut(
        self, text: str, chunk_chars: int
    ) -> list[tuple[str, int | None, int | None]]:
        """Normalise and chunk the text, using a chunk size no smaller than the longest piece."""
        text = self._processor.normalize(text)
        chunk_size = max(chunk_chars, self._longest)
        overlap = self._longest
        chunks = []
        for boundary in range(0, max(len(text), 1), chunk_size):
            start = max(boundary - overlap, 0)
            stop = boundary + chunk_size
            left = boundary - start if boundary else None
            right = stop - start if stop < len(text) else None
            chunks.append((text[start : stop + overlap], left, right))
        return chunks

    def transfer(self, text: str, left: int | None, right: int | None) -> list[Move]:
        """Return the finite entries of a chunk's transition matrix, up to an additive constant."""
        starts = (
            {0} if left is None else {start for start, _ in self._covering(text, left)}
        )
        stops = (
            {len(text)}
            if right is None
            else {stop for _, stop in self._covering(text, right)}
        )
        # Between two offsets that no piece crosses, all entries have the same pieces and score.
        interior = range(
            (left or 0) + self._longest, (right or len(text)) - self._longest
        )
        head_stop = self._uncrossed(text, interior)
        tail_start = self._uncrossed(text, interior[::-1])
        cached_summary = cache(self._summary)
        moves = []
        for start, stop in product(sorted(starts), sorted(stops)):
            if head_stop is None or tail_start is None:
                first_id, last_id, score = cached_summary(text[start:stop])
            else:
                first_id, _, head_score = cached_summary(text[start:head_stop])
                _, last_id, tail_score = cached_summary(text[tail_start:stop])
                score = head_score + tail_score
            source = _encode_boundary_state(left, start, self._length(first_id))
            target = _encode_boundary_state(
                right, stop - self._length(last_id), self._length(last_id)
            )
            if source is not None and target is not None:
                overlap_score = (
                    0.0 if right is None else self._processor.get_score(last_id)
                )
                moves.append((score - overlap_score, [source, target]))
        return moves

    def trace(
        self, text: str, left: int | None, right: int | None, source: int, target: int
    ) -> np.ndarray:
        """Encode from the left boundary's piece up to, but excluding, the right boundary's piece."""
        start = 0 if left is None else left - source // _STATE_BASE
        stop = len(text) if right is None else right - target // _STATE_BASE
        return self._encode(text[start:stop])

    def _covering(self, text: str, offset: int) -> Iterator[tuple[int, int]]:
        """Yield the spans of all pieces that could cover `text[offset]`, leftmost first."""
        for start in range(max(offset - self._longest + 1, 0), offset + 1):
            for stop in range(offset + 1, min(start + self._longest, len(text)) + 1):
                if stop - start == 1 or text[start:stop] in self._pieces:
                    yield start, stop

    def _uncrossed(self, text: str, offsets: range) -> int | None:
        """Search the leading offsets for one that no piece crosses.

        This is only an optimisation, so returning None does not affect correctness.
        """
        candidates = offsets[: 8 * self._longest]
        return next(
            (
                offset
                for offset in candidates
                if next(self._covering(text, offset))[0] == offset
            ),
            None,
        )

    def _summary(self, fragment: str) -> tuple[int, int, float]:
        """Return the first id, last id and total score of a fragment's pieces."""
        ids = self._encode(fragment).tolist() or [self._processor.unk_id()]
        return ids[0], ids[-1], sum(self._processor.get_score(ids))

    def _length(self, piece_id: int) -> int:
        is_fallback = self._processor.is_byte(piece_id) or self._processor.is_unknown(
            piece_id
        )
        return 1 if is_fallback else len(self._processor.id_to_piece(piece_id))


def _encode_boundary_state(boundary: int | None, start: int, length: int) -> int | None:
    """Return the boundary state for a piece, or None if the piece does not cover the boundary."""
    if boundary is None:
        return _DOCUMENT_END
    return (
        (boundary - start) * _STATE_BASE + length
        if start <= boundary < start + length
        else None
    )


def _to_id_list_array(encodings: Iterable[np.ndarray]) -> pa.ListArray:
    encodings = list(encodings)
    return to_list_array(
        np.concatenate(encodings).astype(np.int32), list(map(len, encodings))
    )


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return piece.replace("▁", " ").encode()
