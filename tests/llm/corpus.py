"""Builders for small document tables. All texts are synthetic test data."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row key _key text_key score fingerprint root first spans learned votes kept
    n_words words docs ids partition carried label place bucket held_out lang_pred a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÄÖÜ İstanbul ǅ straße ΣΊΣΥΦΟΣ",
    "no break em\u0085next line 　 wide \x1c ​ end",
    "日本語のテキスト、空白なし。 привет мир",
    "emoji 👩‍👩‍👧 🎉🎉 𝒳 and a nul \x00 byte",
    "it's they're I'LL we've 'd ''s don't\n\n\n  x   y \n",
    "line\r\nline\r\nline\n\n\nline\n \n \n",
    "12345 3.14 ١٢٣ ½ #*$%&|<> <|endoftext|>",
]

SYLLABLES = "an be con de er fa ge hi in ko la men no or pe ra si ter un vo".split()
STOP_WORDS = "the of and to in a is it on by".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate synthetic text from random syllables and stop words, one sentence per line."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        long_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(STOP_WORDS) if rng.random() < 0.35 else long_word
        return word + (".\n" if position % 15 == 14 or position == n_words - 1 else " ")

    return "".join(map(generate_word, range(n_words))).strip()


def junk(seed: int, n_words: int = 120) -> str:
    """Generate low-quality text by appending a run of symbols to every word."""
    rng = random.Random(seed)
    return " ".join(
        word + rng.choice("#$%&*") * 3 for word in prose(seed, n_words).split()
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def documents(
    texts: Iterable, ids: Iterable | None = None, langs: Iterable | None = None
):
    """Build a documents table with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    texts = list(texts)
    columns = [
        list(range(len(texts)) if ids is None else ids),
        texts,
        list(langs or ["en"] * len(texts)),
        [None] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    table = pa.table(columns, schema=DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(texts), pa.string()))
    return table


def make_docs_df(
    spark, texts: Iterable, ids: Iterable | None = None, langs: Iterable | None = None
):
    return spark.createDataFrame(documents(texts, ids, langs)).coalesce(2)


def write_tables(data_dir, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_sorted_by_id(df) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
