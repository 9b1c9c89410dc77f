"""Test secret scanning against Python's regular expressions. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pricewright.llm import queries
from pricewright.llm.trigram_index import (
    find_candidates,
    build_postings,
    build_trigram_query,
)
from pricewright.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "X7" * 8
REFERENCE_RULES = [
    (
        "assign",
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def jumble(seed):
    parts = [
        "PassWord",
        "api_key",
        "apiKEY",
        "token",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    parts += ["abc", "hunter22", "AKIA", FAKE_ACCESS_KEY, HEX, HEX[:23], "é"]
    return "".join(random.Random(seed).choices(parts, k=25))


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "bC", "abc", "cabb", "[ab]", "[A-C]", "[^a]", ".", r"\w"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "{0,2}", "{1,3}?", "{2}", "{4}"]),
        ),
    ),
    max_leaves=8,
)


@settings(deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow])
@given(REGEX_STRATEGY, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcABC")).lower()

    def satisfies(term):
        if isinstance(term, str):
            return term in text
        return (all if term.needs_all else any)(map(satisfies, term.terms))

    assert satisfies(build_trigram_query(pattern))


def test_index_lookup_has_no_false_negatives(spark):
    patterns = [
        "abc|cab",
        "(?i)a(bc)+a",
        "ab?ca",
        "[ab]c[ab]{2,}",
        "ca{2}b.*bcb",
        r"\bab(c|ca)b",
    ]
    texts = [
        "".join(random.Random(seed).choices("abc" * 4 + "ABC ", k=18))
        for seed in range(600)
    ]
    postings_df = build_postings(
        make_documents_df(spark, texts).select(col("doc_id").alias("doc_key"), "text")
    )
    candidates = dict(
        find_candidates(
            postings_df, {p: build_trigram_query(p) for p in patterns}
        ).collect()
    )
    for pattern in patterns:
        matching_ids = {
            doc_id for doc_id, text in enumerate(texts) if re.search(pattern, text)
        }
        candidate_ids = {
            doc_id for doc_id, names in candidates.items() if pattern in names
        }
        assert (
            matching_ids
            and matching_ids <= candidate_ids
            and len(candidate_ids) < len(texts)
        )


def test_vocabulary_restricted_index_matches_filtered_full_index(spark):
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, *map(jumble, range(40))])
    texts_df = docs_df.select(col("doc_id").alias("doc_key"), "text")
    vocabulary = ["aki", "i_k", "tok", "<|e", "---", " \t\n", "zzz"]
    expected = (
        build_postings(texts_df).filter(col("trigram").isin(vocabulary)).collect()
    )
    assert {row.trigram for row in expected} == set(vocabulary) - {"zzz"}
    assert sorted(build_postings(texts_df, vocabulary).collect()) == sorted(expected)
