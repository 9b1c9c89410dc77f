"""Test winnowing-based decontamination against a brute-force n-gram comparison."""

import random
import re

import pytest

from pricewright.llm import queries, queries_sql
from pricewright.llm.decontamination import find_benchmark_hits, drop_contaminated
from pricewright.operators.frames import create_local_dataframe
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id BIGINT, text STRING")


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_hits(text, items):
    ngram_index = {}
    for item_id, item_text in items:
        words = split_words(item_text)
        ngram_size = min(len(words), 10)
        for start in range(len(words) - ngram_size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(words) - ngram_size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + ngram_size])):
                hit_positions.update(range(start, start + ngram_size))
                matched_ids |= item_ids
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def assert_matches_reference(spark, texts, items):
    actual = collect_by_id(
        find_benchmark_hits(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    expected = [reference_hits(text, items) for text in texts]
    assert [actual[doc_id][1:4] for doc_id in range(len(texts))] == expected
    return [len(hit_positions) for _, hit_positions, _ in expected]


def test_hits_match_reference_for_passages_short_items_and_edge_cases(
    spark, either_plan
):
    passage_words = generate_text(1, 40).split()
    near_match_template = "abcdefgh{}stuvwxyz"
    items = [
        (10, " ".join(passage_words)),
        (10, " ".join(passage_words)),
        (9, " ".join(passage_words[5:20])),
    ]
    items += [(2, "two words"), (3, "ONE"), (4, None), (5, "...")]
    items += [(None, "ÉCOLE école"), (6, near_match_template.format(1))]
    texts = [
        " ".join(passage_words[7:17]),
        " ".join(passage_words[7:16]),
        " ".join(passage_words[16:25]),
        "-\n".join(passage_words[25:]).upper(),
        f"{generate_text(2, 120_000, 'xyz')} {' '.join(passage_words[:12])}",
        near_match_template.format(2),
        *EDGE_CASE_TEXTS,
    ]
    assert assert_matches_reference(spark, texts, items)[:6] == [10, 0, 0, 15, 12, 0]


def test_hits_match_reference_for_repetitive_texts_with_tied_hashes(spark):
    rng = random.Random(3)

    def generate_repetitive_text(n_words):
        return " ".join(rng.choices("ab", [3, 1], k=n_words))

    items = [
        (item_id, generate_repetitive_text(rng.randint(7, 16))) for item_id in range(8)
    ]
    texts = [generate_repetitive_text(rng.randint(0, 60)) for _ in range(150)] + [
        "a " * 500
    ]
    assert (
        0
        < assert_matches_reference(spark, texts, [*items, (99, "a " * 12)]).count(0)
        < 100
    )


def test_query_matches_reference_sql(spark, typical_dir):
    actual = queries.benchmark_overlap(spark, typical_dir).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.BENCHMARK_OVERLAP_SQL, typical_dir))
    assert any(actual["contaminated"].to_pylist())


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    leaked_text = generate_text(4, 12)
    docs_df = make_documents_df(
        spark,
        [leaked_text, "clean", leaked_text, None, "clean", leaked_text],
        [1, 1, None, None, 1, 1],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, leaked_text)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert clean_df.collect() == [
        row for row in docs_df.collect() if row.text != leaked_text
    ]


@pytest.mark.parametrize("texts, items", [([], [(1, "a b")]), (["a b"], [])])
def test_empty_tables(spark, texts, items):
    assert_matches_reference(spark, texts, items)
