"""Small synthetic corpora and shared helpers for the tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th the ing er an on st wh ea ly tion ed".split(),
    "de": "sch ein ung keit ver pf tz ä ü ß ach lich".split(),
    "fr": "eau oi é è ç aux ment elle que ou ier ai".split(),
    "ru": "ст но ов ра ение ый ся при жи ча ко ль".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  padded   and\n\nbroken\r\n",
    "no\N{NO-BREAK SPACE}break and\N{IDEOGRAPHIC SPACE}wide \x1c\x85 spaces",
    "ÉCOLE école İstanbul Straße",
    "😀 𐍈 \0 \ufffd 漢字かな",
    "a literal ▁ marker, </s> and <0x41>",
    "123 456",
]
# Names that collide with operators' output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = """
    row size group key score Score rate copies target shard slot fingerprint component_id identity
    n_tokens token_ids n_words licenses lang_pred language weight page pages pivot distance floor
    block part example number content text_hash lanes a.b
""".split() + ["with `ticks`"]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[str | dict | None]
) -> DataFrame:
    """Build a documents DataFrame from texts or column dicts; doc_id defaults to the row index."""
    records = []
    for doc_id, row in enumerate(rows):
        fields = row if isinstance(row, dict) else {"text": row}
        text = fields.get("text")
        records.append(
            {"doc_id": doc_id, "n_chars": None if text is None else len(text)} | fields
        )
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = {name.lower(): name for name in CONFLICTING_COLUMNS}.values()
    return df.select("*", *(lit("extra").alias(name) for name in names))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
