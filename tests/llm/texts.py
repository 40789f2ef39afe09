"""Helpers for building small synthetic test corpora."""

import random
import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blockgauge.llm.tables import DOCUMENT_SCHEMA

SYLLABLES = "an be ci do er fa gu hi in jo ka le mo nu on pa re si th ul ve wa ing ed st".split()

# Names that collide with the operators' internal columns or, case-insensitively, with input columns.
CONFLICTING_COLUMNS = """TEXT Doc_Id _id _variant _salt key unit plan lines firsts cut removed size count
    copies copy group block shared kept band fingerprint page part directory notice""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int, per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) + "." for i in range(0, n_words, per_line)
    )


def make_texts_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (id, text, language, source) rows."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return spark.createDataFrame(rows_with_length, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def uses_python_udf(df: DataFrame) -> bool:
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return bool(re.search("Python|Pandas|Arrow", plan.getvalue()))
