"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names that collide with the operators' internal columns, and some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "id key KEY2 _key _KEY_ _salt _hot _part _place _outside _repeat _row _content _size _draw "
    "_quota _placement _site _found _gone _mixture _epoch _sequence count size rank weight draw "
    "digest length n_rows repeat row host a.b"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zan ber dil fon gur".split()
_STOPWORDS = "the of and to in a is that with for".split()


def word(rng):
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))


def generate_text(seed, n_words=120):
    """Generate sentences of pseudo-words mixed with about 30% English stopwords."""
    rng = random.Random(seed)
    words = [
        rng.choice(_STOPWORDS) if rng.random() < 0.3 else word(rng)
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = word(rng)
    return " ".join(words)


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame from tuples, filling omitted trailing columns with null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_edge_case_documents():
    """Return rows covering nulls, blank, non-ASCII and very long texts, ties and duplicates."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n", "web"),
        (4, generate_text(4, 60_000), "books"),
        (5, "一二三 \U0001f600 naïve\x00\xa0x", "wiki"),
        *[(6, generate_text(6), "web")] * 3,
        (7, generate_text(6), "books"),
        (7, generate_text(7), "web"),
        (None, generate_text(8), "web"),
        (None, None, None),
        (-(2**63), "one", ""),
        (2**63 - 1, "One", "wiki"),
    ]


def with_conflicting_columns(df):
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns({**extra_columns, "notes": create_map(lit("k"), lit(1))})


def assert_conflicting_columns_preserved(df):
    for row in df.collect():
        assert [
            row[name] for name in CONFLICTING_COLUMN_NAMES
        ] == CONFLICTING_COLUMN_NAMES and row.notes == {"k": 1}


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)
