"""Small corpora shared by the corpus operator tests. All texts are synthetic."""

import random

from pricewright.operators.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "12 345 --- !!!",
    "ÉCOLE école İstanbul ß\u00a0no-break\u3000wide 😀 emoji\x00nul",
    "<|endoftext|> special  <|endoftext|><s></s> strings <0x41>",
    "  spaces   around\r\nand\x0bbetween  ",
    "没有空格的长句子。" * 40,
]

# Nonsense words that stand in for toxic terms.
TOXIC_WORDS = ["grobnik", "zzif", "ümpfwad"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc_key",
    "row",
    "score",
    "spans",
    "fingerprint",
    "kept",
    "count",
    "label",
    "a.b",
]


def generate_text(
    seed, n_words, syllables=("ka", "lo", "mi", "ne", "tu", "ra", "si", "po")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_toxic_text(seed, n_words):
    words = generate_text(seed, n_words).split()
    rng = random.Random(seed)
    for index in rng.sample(range(n_words), 1 + n_words // 50):
        words[index] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def make_documents_df(spark, texts, ids=None):
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, None, "test", text and len(text) or None, *CONFLICTING_COLUMNS)
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    extra_fields = ", ".join(f"`{name}` STRING" for name in CONFLICTING_COLUMNS)
    schema = f"doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, {extra_fields}"
    return create_local_dataframe(spark, rows, schema).coalesce(2)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
