"""Synthetic text and DataFrames for the corpus tests."""

import re
from random import Random

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row key group rank place carried content kept keep_id size first hash fingerprint number draw payload "
    "tokens word count quality label held_out _part _salt ids odd.name"
).split()


def vocabulary(alphabet: str, size: int = 400) -> list[str]:
    rng = Random(alphabet)
    return [
        "".join(rng.choices(alphabet, k=2 + min(rank // 12, rng.randint(1, 8))))
        for rank in range(size)
    ]


WORDS = vocabulary("aeinorst")


def prose(seed, num_words: int, words=WORDS) -> str:
    """Generate sentences of Zipf-distributed words with occasional line breaks."""
    rng = Random(seed)
    tokens = rng.choices(
        words, [1 / (rank + 3) for rank in range(len(words))], k=num_words
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 3, 1], k=num_words)
    return re.sub(
        r"(^|\.\s)\w",
        lambda match: match[0].upper(),
        "".join(map(str.__add__, tokens, separators)),
    ).strip()


def make_edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    """Return (ID, text) rows with nulls, blanks, unusual characters, very long text and duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, "one"),
        (904, "Two WORDS"),
        (905, "Ünï cødé İ ΣΑΣ 梦境 🤖 é \x00 \x1f   it's 12.5%"),
        (906, prose("long", long_words)),
        (907, "x" * 3000),
        (908, prose("repeated", 40)),
        (908, prose("repeated", 40)),
        (908, prose("same id", 40)),
        (None, prose("no id", 40)),
        (None, prose("repeated", 40)),
    ]


def make_documents(spark, rows, partitions: int = 3):
    """Build a documents DataFrame from (ID, text) rows. Some rows have a null language, source or length."""
    document_rows = [
        (
            doc_id,
            text,
            ["en", None][i % 7 == 0],
            [f"src{i % 3}", None][i % 5 == 0],
            text and len(text) or None,
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, document_rows).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def tokenize_words(text) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def runs_python(result) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow",
            result._jdf.queryExecution().executedPlan().toString(),
        )
    )
