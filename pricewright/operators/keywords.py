"""Text classification using ordered keyword rules."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricewright.functions.literals import sql_string, sql_string_array
from pricewright.functions.text import lower_sql
from pricewright.limits import INLINE_RULES
from pricewright.operators.frames import evaluate_once
from pricewright.operators.lookup import lookup_join
from pricewright.sources.tables import require_columns
from pricewright.sources.workspace import checkpointed

_RULE_COLUMNS = ("rule_order", "category", "keyword")
_MATCH_ARRAY_TYPE = "ARRAY<STRUCT<rule_order: BIGINT, category: STRING>>"
_PREFIX_LENGTH = 6
# These characters occur in nearly every text, so they are useless for prefiltering keywords.
_COMMON_LETTERS = frozenset("etaoinsrlc ")
_MAX_SELECTIVE_LETTERS = 12
_RULES_PER_STEP = 36


class KeywordClassifier:
    """Assigns each row the category of the first rule whose keyword is in its lowercased `text`.

    Keywords are matched as literal substrings, so 'phone' matches 'Headphones'.

    Up to `INLINE_RULES` rules are inlined as CASE expressions, which avoids a shuffle. A larger
    rule table stays distributed and is joined to the distinct texts on keyword prefix.
    """

    def __init__(self, rules: DataFrame, text: str, default: str):
        require_columns(rules, _RULE_COLUMNS, "keyword rules")
        self.rules = rules.selectExpr(
            "bigint(rule_order) AS rule_order", "category", "keyword"
        )
        self.text = text
        self.default = default
        limit = INLINE_RULES.of(rules.sparkSession)
        collected_rules = self.rules.limit(limit + 1).collect()
        self._inline_rules = (
            sorted(collected_rules) if len(collected_rules) <= limit else None
        )

    def classify(self, df: DataFrame, output: str = "category") -> DataFrame:
        """Add the category of each row's text, or the default if no rule matches."""
        return self.decide(df, output).drop("rule_order")

    def decide(self, df: DataFrame, output: str = "category") -> DataFrame:
        """Add the category and the first matching rule's `rule_order` (null if none matches)."""
        if self._inline_rules:
            matched_df = self._with_first_place(df)
            category, rule_order = self._rule_at("_place")
        else:
            matched_df = self._join_matches(df)
            category = "get(matches, 0).category"
            rule_order = "get(matches, 0).rule_order"
        return matched_df.selectExpr(
            *(f"`{name}`" for name in df.columns),
            f"coalesce({category}, {sql_string(self.default)}) AS {output}",
            f"{rule_order} AS rule_order",
        )

    def with_matches(self, df: DataFrame) -> DataFrame:
        """Add `matches`: the `rule_order` and `category` of every matching rule, in rule order."""
        if not self._inline_rules:
            return self._join_matches(df)
        match_exprs = ", ".join(
            f"IF(contains(_lowered, {sql_string(rule.keyword)}), {i}, -1)"
            for i, rule in enumerate(self._inline_rules)
        )
        category, rule_order = self._rule_at("place")
        rule_struct = f"struct({rule_order} AS rule_order, {category} AS category)"
        return self._with_lowered(df).selectExpr(
            "* EXCEPT (_lowered)",
            f"transform(array_remove(array({match_exprs}), -1), place -> {rule_struct}) AS matches",
        )

    def _with_first_place(self, df: DataFrame) -> DataFrame:
        """Add `_place`, the index of the first matching inline rule.

        A bitmask of selective letters missing from the text prefilters keywords that cannot match.
        """
        required_letters = [
            set(rule.keyword) - _COMMON_LETTERS for rule in self._inline_rules
        ]
        letter_counts = Counter(
            letter for letters in required_letters for letter in sorted(letters)
        )
        letter_bits = {
            letter: 1 << i
            for i, (letter, _) in enumerate(
                letter_counts.most_common(_MAX_SELECTIVE_LETTERS)
            )
        }
        mask_terms = [
            f"IF(contains(_lowered, {sql_string(letter)}), 0, {bit})"
            for letter, bit in letter_bits.items()
        ]
        when_clauses = [
            f"WHEN (_lacking & {sum(letter_bits.get(letter, 0) for letter in letters)}) = 0 "
            f"AND contains(_lowered, {sql_string(rule.keyword)}) THEN {i}"
            for i, (rule, letters) in enumerate(
                zip(self._inline_rules, required_letters)
            )
        ]
        missing_mask = {"_lacking": expr(" + ".join(mask_terms) or "0")}
        matched_df = evaluate_once(self._with_lowered(df), missing_mask)
        index_expr = "NULL"
        # Each step compiles to a separate method that is small enough for the JVM to optimize.
        for start in range(0, len(when_clauses), _RULES_PER_STEP):
            step_expr = f"coalesce({index_expr}, CASE {' '.join(when_clauses[start : start + _RULES_PER_STEP])} END)"
            index_expr = f"_place_{start}"
            matched_df = evaluate_once(matched_df, {index_expr: expr(step_expr)})
        return matched_df.withColumnRenamed(index_expr, "_place")

    def _rule_at(self, index_expr: str) -> tuple[str, str]:
        categories = sql_string_array(rule.category for rule in self._inline_rules)
        rule_orders = ", ".join(f"{rule.rule_order}L" for rule in self._inline_rules)
        return (
            f"get({categories}, {index_expr})",
            f"get(array({rule_orders}), {index_expr})",
        )

    def _join_matches(self, df: DataFrame) -> DataFrame:
        # Texts can be long, so use their hash as the join key.
        keyed_df = self._with_lowered(df).selectExpr(
            "*", "unhex(sha2(_lowered, 256)) AS _text_key"
        )
        rules = self.rules.selectExpr("*", f"left(keyword, {_PREFIX_LENGTH}) AS prefix")
        prefix_lengths = rules.agg(expr("collect_set(length(prefix))")).first()[0]
        # A lookahead extracts all overlapping n-grams of a given length in one pass over the text.
        ngram_exprs = ", ".join(
            f"regexp_extract_all(_lowered, '(?s)(?=(.{{{length}}}))', 1)"
            for length in prefix_lengths or [0]
        )
        texts_df = checkpointed(keyed_df.select("_text_key", "_lowered").distinct())
        ngrams_df = texts_df.selectExpr(
            "_text_key", f"explode(array_distinct(concat({ngram_exprs}))) AS prefix"
        )
        matches_df = (
            lookup_join(ngrams_df, rules, ["prefix"])
            .filter("keyword IS NOT NULL")
            .join(texts_df, "_text_key")
            .filter("contains(_lowered, keyword)")
            .groupBy("_text_key")
            .agg(
                expr(
                    "sort_array(collect_list(struct(rule_order, category))) AS matches"
                )
            )
        )
        return lookup_join(
            keyed_df.drop("_lowered"), matches_df, ["_text_key"]
        ).selectExpr(
            *(f"`{name}`" for name in df.columns),
            f"coalesce(matches, CAST(array() AS {_MATCH_ARRAY_TYPE})) AS matches",
        )

    def _with_lowered(self, df: DataFrame) -> DataFrame:
        return evaluate_once(df, {"_lowered": expr(lower_sql(self.text))})
