"""Find candidate documents for a regular expression using an inverted trigram index.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lower-cased
in both the index and the queries, so that one index serves patterns of either case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    contains,
    explode,
    expr,
    lit,
    regexp_extract_all,
    when,
)

from pricewright.functions.text import lower_sql
from pricewright.operators.frames import evaluate_once

# Maximum size of the exact match set tracked when concatenating subpatterns.
_MAX_EXACT_STRINGS = 16

# Java and Python interpret these differently: nested and intersected classes, \v, and Unicode case.
_JAVA_DIALECT = re.compile(r"\[(?:[^\]\\]|\\.)*\[|&&|\\v|\(\?\w*u")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool = True
    terms: tuple[str | TrigramQuery, ...] = ()

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a predicate for whether the `doc_trigrams` array satisfies the query."""
        predicates = [
            (
                array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        ]
        return reduce(and_ if self.needs_all else or_, predicates, lit(self.needs_all))


MATCH_ALL = TrigramQuery()


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    if _JAVA_DIALECT.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(regex_syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_postings(
    docs: DataFrame, vocabulary: Iterable[str] | None = None
) -> DataFrame:
    """Build an inverted index from `doc_key` and `text`, with one row per `trigram` and document.

    With a vocabulary, only those trigrams are indexed, each by a byte search that stops at the
    first occurrence. Without one, the index can be stored and reused for any pattern.
    """
    lowercased_df = evaluate_once(docs, {"folded": expr(lower_sql("text"))})
    if vocabulary is None:
        doc_trigrams = array_distinct(
            regexp_extract_all("folded", lit("(?s)(?=(...))"))
        )
        return lowercased_df.select(explode(doc_trigrams).alias("trigram"), "doc_key")
    vocabulary_col = lit(sorted(set(vocabulary))).cast("array<string>")
    return (
        lowercased_df.withColumn("trigram", explode(vocabulary_col))
        .filter(contains("folded", "trigram"))
        .select("trigram", "doc_key")
    )


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each `doc_key` that satisfies any query, with those queries' names in `suspected`."""
    if MATCH_ALL in queries.values():
        raise ValueError(
            "a pattern without mandatory trigrams has to be run on every text"
        )
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    matched_names = [
        when(query.holds(col("present")), name) for name, query in queries.items()
    ]
    return (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("doc_key")
        .agg(collect_set("trigram").alias("present"))
        .withColumn(
            "suspected", array_compact(array(*matched_names).cast("array<string>"))
        )
        .filter("size(suspected) > 0")
        .drop("present")
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact match set of a node sequence if it is small, otherwise a trigram query."""
    required, exact_strings = [], {""}
    for part in map(_analyze_node, _unroll_repeats(nodes)):
        if isinstance(part, TrigramQuery):
            required, exact_strings = [*required, exact_strings, part], {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _unroll_repeats(nodes: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the nodes, preceding each repetition with up to three required copies of its body."""
    for node in nodes:
        match node:
            case regex_syntax.MAX_REPEAT | regex_syntax.MIN_REPEAT, (
                min_repeats,
                _,
                body,
            ):
                yield from _unroll_repeats(list(body) * min(min_repeats, 3))
        yield node


def _analyze_node(node: tuple) -> set[str] | TrigramQuery:
    match node:
        case regex_syntax.LITERAL, code_point if code_point < 128:
            return {chr(code_point).lower()}
        case regex_syntax.RANGE, (low, high) if high < 128:
            return {chr(code_point).lower() for code_point in range(low, high + 1)}
        case regex_syntax.IN, members:
            return _merge_alternatives([_analyze_node(member) for member in members])
        case regex_syntax.BRANCH, (_, branches):
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in branches]
            )
        case regex_syntax.SUBPATTERN, (*_, body):
            return _analyze_sequence(body)
        case regex_syntax.MAX_REPEAT | regex_syntax.MIN_REPEAT, (0, 1, body):
            return _merge_alternatives([{""}, _analyze_sequence(body)])
    return MATCH_ALL


def _merge_alternatives(
    alternatives: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if all(isinstance(part, set) for part in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def _as_query(part: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(part, TrigramQuery):
        return part
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in sorted(part)
    )


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    queries = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in queries else TrigramQuery(False, queries)
