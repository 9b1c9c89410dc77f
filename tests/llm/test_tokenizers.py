"""Test token counts and SentencePiece IDs against the reference libraries run on unsplit texts."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, lpad
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricewright.llm import queries, token_counts
from pricewright.llm.batches import slice_by_size, limit_arrow_batches
from pricewright.llm.sentence_pieces import SentencePieceTokenizer
from pricewright.llm.token_counts import count_tokens
from pricewright.operators.frames import create_local_dataframe
from pricewright.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)


def generate_random_string(seed, length):
    parts = [
        " ",
        "  ",
        "\n",
        "'s",
        "the",
        "ing",
        "é",
        "字",
        "。",
        ".",
        "7",
        "\xa0",
        "<|endoftext|>",
    ]
    return "".join(random.Random(seed).choices(parts, k=length))


# In runs of a repeated character, token boundaries depend on where the run starts.
STRESS_TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 600),
    generate_text(2, 300).replace(" ", ""),
    "a" * 1001,
    "x" + " " * 333 + "y" + "-" * 250,
    "𝔘𝔫𝔦" * 50,
    *(generate_random_string(seed, 200) for seed in range(8)),
]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=queries.vocabulary_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def pieces(spark):
    return SentencePieceTokenizer(spark, queries.vocabulary_path(queries.PIECE_MODEL))


def make_reference_token_counter(filename):
    path = queries.vocabulary_path(filename)
    if filename.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_when_texts_are_split_at_every_boundary(spark, name):
    count_col = count_tokens(
        spark, "text", queries.vocabulary_path(name), part_chars=1, batch_bytes=99
    )
    rows = (
        make_documents_df(spark, STRESS_TEXTS)
        .select("text", count_col.alias("n"))
        .collect()
    )
    assert [row.n for row in rows] == list(
        map(make_reference_token_counter(name), STRESS_TEXTS)
    )


def test_counts_match_reference_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_CHARS", 200)
    vocabulary = Path(queries.vocabulary_path(queries.TOKEN_VOCABULARY)).read_bytes()
    counter = token_counts._TokenCounter(
        token_counts._TokenizersEncoder(vocabulary), 50, 100
    )
    texts = [text or "" for text in STRESS_TEXTS] * 2
    expected = list(map(make_reference_token_counter(queries.TOKEN_VOCABULARY), texts))
    assert counter.count(pa.array(texts)).to_pylist() == expected
    assert sum(map(len, counter._known)) < 1000


def test_token_count_query(spark, typical_dir):
    docs_by_id = collect_by_id(read_table(spark, typical_dir, "documents"))
    actual = collect_by_id(queries.document_token_counts(spark, typical_dir))
    reference_counter = make_reference_token_counter(queries.TOKEN_VOCABULARY)
    assert actual.keys() == docs_by_id.keys()
    for doc_id, row in actual.items():
        text = docs_by_id[doc_id].text
        n_tokens = reference_counter(text)
        assert tuple(row) == (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)


def test_replaces_invalid_utf8_and_rejects_unsupported_vocabulary_format(spark):
    path = queries.vocabulary_path(queries.TOKEN_VOCABULARY)
    count_col = count_tokens(spark, lit(b"a\xff b").cast("string"), path)
    expected = make_reference_token_counter(queries.TOKEN_VOCABULARY)("a\ufffd b")
    assert spark.range(1).select(count_col).first()[0] == expected
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(spark, "text", "ranks.txt")


def test_batches_are_bounded_by_bytes():
    sizes = [5, 5, 90, 1, 1, 0, 30, 9, 9]
    batches = slice_by_size(sizes, 20)
    assert [size for batch in batches for size in sizes[batch]] == sizes
    assert all(sum(sizes[batch][1:]) < 20 for batch in batches)


def test_arrow_udf_batch_size_is_limited_for_long_texts(spark):
    def batch_size(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    session = spark.newSession()
    limit_arrow_batches(session, 50_000)
    limit_arrow_batches(session)
    texts_df = session.range(100, numPartitions=1).select(
        lpad("id", 10_000, "x").alias("text")
    )
    assert texts_df.agg(F.max(arrow_udf(batch_size, "BIGINT")("text"))).first()[0] <= 6


@pytest.mark.parametrize("chunk_chars, fan_in", [(17, 8), (101, 256)])
def test_chunked_encoding_matches_full_text_encoding(
    spark, pieces, processor, chunk_chars, fan_in
):
    encoded_df = pieces.encode(
        make_documents_df(spark, STRESS_TEXTS), chunk_chars, fan_in
    )
    actual = collect_by_id(encoded_df.withColumn("decoded", pieces.decode("piece_ids")))
    for doc_id, text in enumerate(STRESS_TEXTS):
        assert actual[doc_id].piece_ids == processor.encode(text or "")
        assert actual[doc_id].decoded == (text or "") and actual[doc_id].round_trip


def test_preserves_rows_with_duplicate_and_null_ids(spark, processor):
    long_text = generate_text(3, 15_000)
    other_text = generate_text(4, 9000)
    ids = [1, 1, 1, None, 2, 2]
    texts = [long_text, long_text, other_text, long_text, "a\u2581b", "a\u2581b"]
    rows = queries.encode_and_verify(make_documents_df(spark, texts, ids)).collect()
    expected = [
        (i, processor.encode(text), text != "a\u2581b") for i, text in zip(ids, texts)
    ]
    actual = [(row.doc_id, row.piece_ids, row.round_trip) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_decodes_control_ids_and_nulls(spark, pieces, processor):
    ids = processor.encode("Hello  wörld")
    id_sequences = [[1, *ids, 2], [*ids, 0], [None, *ids], [], None]
    ids_df = create_local_dataframe(
        spark, [(value,) for value in id_sequences], "ids ARRAY<INT>"
    )
    actual = [row[0] for row in ids_df.select(pieces.decode("ids")).collect()]
    assert actual == [*processor.decode(id_sequences[:2]), "Hello  wörld", "", ""]


def test_empty_tables(spark, pieces, no_documents):
    count_col = count_tokens(
        spark, "text", queries.vocabulary_path(queries.TOKEN_VOCABULARY)
    )
    assert no_documents.select(count_col).collect() == []
    assert pieces.encode(no_documents).collect() == []
