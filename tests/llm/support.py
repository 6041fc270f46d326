"""Small synthetic corpora with edge cases, and reference implementations of shared text rules."""

import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.sources.literals import create_dataframe

SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = """id version row key size count number node root order offset rank bytes start weight
host set prefix digest token a.b""".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text, lower=False):
    text = (text or "").translate(_ASCII_LOWERCASE_TABLE) if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_random_text(seed, num_words):
    """Generate text from random synthetic words, nearly all distinct."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ré sa ti vo zu ñe Xa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return rows covering nulls in each column, empty and long texts, and duplicate rows and IDs."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n\x0b\x0c\r", "b"),
        (None, make_random_text("no id", 70), "a"),
        (None, None, None),
        (903, make_random_text("twice", 60), "b"),
        (903, make_random_text("twice", 60), "b"),
        (904, make_random_text("one id", 55), "é"),
        (904, make_random_text("two texts", 65), "Z"),
        (905, make_random_text("long", 12_000), "a"),
        (906, "É x \x1c y z 😀\x00 Ωmega\r\n", ""),
    ]


def documents(spark, rows):
    """Create a documents DataFrame from ``rows`` and add all conflicting columns."""
    return with_conflicting_columns(create_dataframe(spark, rows, SCHEMA))


def with_conflicting_columns(df):
    return df.coalesce(2).select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )


def collect_multiset(df, *columns):
    """Collect the selected columns as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_conflicting_columns_unchanged(rows):
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
