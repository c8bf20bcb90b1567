"""Small synthetic corpora for the tests."""

import random

from lintel.session import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "the and ing tion er wh sh ly ed st".split(),
    "de": "ung keit sch ein ver ü ö ich ge tz".split(),
    "zh": list("的一是不了人我在有他"),
}
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "lane",
    "cell",
    "place",
    "identity",
    "leader",
    "variant",
    "starts",
    "cut",
    "draw",
    "a.b",
)


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(spark, rows, partitions: int = 3):
    """Build a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in with_defaults
    ]
    return create_literal_df(spark, with_lengths, DOCUMENTS_SCHEMA).repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, duplicate texts and rows, and a reused id."""
    rng = random.Random(1)
    shared_text = generate_text(rng, 80)
    long_text = generate_text(rng, 200_000)
    rows = [
        (index, generate_text(rng, rng.randint(1, 90)), "en", f"s{index % 3}")
        for index in range(20, 60)
    ]
    return rows + [
        (1, None, "en", "s0"),
        (2, "", None, "s1"),
        (3, " \t\n", "en", None),
        (4, shared_text, "en", "s0"),
        (4, shared_text, "en", "s0"),
        (5, shared_text, None, None),
        (6, f"{generate_text(rng, 30)} {shared_text}", "en", "s2"),
        (6, generate_text(rng, 120), "en", "s2"),
        (None, shared_text, "en", "s1"),
        (None, generate_text(rng, 40), "en", "s1"),
        (-7, "12 + 34 😀", "en", "s0"),
        (8, long_text, "en", "s1"),
        (
            9,
            f"{long_text[1_040_000:1_060_000]} {generate_text(rng, 50, 'zh')}",
            "zh",
            "s2",
        ),
    ]
