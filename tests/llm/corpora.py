"""Small test corpora. All texts are synthetic, and many are deliberate edge cases."""

import random

from tagstream.llm.corpus import TABLE_SCHEMAS
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\v\f\r\n",
    "one",
    "Ünï CÖDÉ ÄÖ 😀 日本語 no break line separator \x85 \x1c",
    "\x00 nul \x00\x00",
    "#*$%&|<> a|b <c>",
    "Same line\r\nSame line\r\nsame line\n\n\nSame line\r",
]


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def table(spark, name, rows):
    return create_df(spark, rows, TABLE_SCHEMAS[name])


def documents(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, "documents", list(enumerate(texts)))


def write_corpus(spark, output_dir, **rows_by_table):
    """Write all corpus tables to ``output_dir``. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        table(spark, name, rows_by_table.get(name, [])).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def collect_by_id(df, *columns):
    """Collect the given columns into a dict of tuples, keyed by the first column of ``df``."""
    return {row[0]: tuple(row[name] for name in columns) for row in df.collect()}
