"""Helpers for building test corpora. All texts, including junk text, are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedgauge.llm.tables import SCHEMAS
from tests.support import to_arrow_table, make_df

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec".split(),
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "fr": "é ou ai le eau ç oi è".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a\0b \0 a\0c",
    "ÉCOLE École İ ß 𝔘𝔫𝔦 日本語 🙂🙂 no break wide \u0085 \x1c\x1f",
    "It's  WE'LL don't\n\n  x\ty \n",
    "tie tie tie tie tie tie tie",
    "x" * 5000,
    "<|endoftext|> 12345678901234567890 3.14, -7",
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row found item_ids n_words ids words spaced rest characters windows lines common nearest "
    "verdict kept score scores label content metadata digest sketch signature group copies count "
    "class_id n_links stays rows page host path rule prefix payload original record word start"
).split()


def make_prose(seed, n_words, lang="en"):
    """Generate deterministic sentences of common and invented words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        if rng.random() < 0.35:
            (word,) = rng.choices(
                COMMON_WORDS[lang], [1 / rank for rank in range(1, 21)]
            )
        if not words or words[-1].strip().endswith("."):
            word = word.capitalize()
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0])
    return "".join(words).strip()


def make_junk_text(seed, n_words, lang="en"):
    """Generate all-caps, symbol-heavy, menu-like or repeated-word text, depending on the seed."""
    words = make_prose(seed, n_words, lang).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word + "#*$%&"[index % 5] * 3 for index, word in enumerate(words)),
        " | ".join(word for word in words if len(word) > 4),
        " ".join([words[1]] * n_words),
    ][seed % 4]


def document(doc_id, text, lang="en", source="web"):
    """Build a row of the documents table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents(first_id=10_000):
    """Build rows with edge-case texts, a very long text, a duplicate row and an all-null row."""
    rows = [
        document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS, first_id)
    ]
    duplicate = document(-7, make_prose("repeated", 70), lang=None, source=None)
    return [
        *rows,
        document(2**62, make_prose("long", 120_000)),
        duplicate,
        duplicate,
        (None,) * 5,
    ]


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named corpus table."""
    return make_df(spark, rows, SCHEMAS[name])


def documents(spark, texts):
    """Create a documents DataFrame from texts, with IDs starting at 0."""
    return table(
        spark, "documents", [document(*id_and_text) for id_and_text in enumerate(texts)]
    )


def with_clashing_columns(df):
    """Add columns that collide with the operators' internal names, and one that needs quoting."""
    return df.withColumns(
        {name: lit(f"my {name}") for name in [*CLASHING_NAMES, "a.b c"]}
    )


def collect_all_rows(df):
    """Collect rows as tuples in a deterministic order, ignoring column names."""
    return sorted(map(tuple, df.collect()), key=repr)


def write_corpus(folder, **tables):
    """Write all corpus tables, empty unless rows are given, and return the directory."""
    for name, schema in SCHEMAS.items():
        arrow_table = to_arrow_table(tables.get(name, []), StructType.fromDDL(schema))
        pq.write_table(arrow_table, Path(folder, f"{name}.parquet"))
    return str(folder)


def spaced_words(text):
    """Split on ASCII whitespace, lowercasing only ASCII letters."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def alphanumeric_words(text):
    """Return runs of letters, digits and non-ASCII characters, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
