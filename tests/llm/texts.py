"""Small corpora for the tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus a dotted name that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "fields",
    "key",
    "record",
    "digest",
    "salt",
    "count",
    "node",
    "data",
    "match",
    "a.b",
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), "doc_id long, text string" + (extra_ddl and f", {extra_ddl}")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def preserves_clashing_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS
    )


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ("ba", "ne", "ko", "ri", "tu", "sa", "mi", "lo", "de", "fa", "gu", "pe")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
