"""Builders for small test document tables. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from trackside.schemas import LONG, STRING, build_schema

DOCUMENTS_SCHEMA = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)

# Stop words and syllables used to generate text in each synthetic language.
LANGUAGES = {
    "en": ("the of and to a in is that", "th er an ing ly st ou wh ed on"),
    "de": ("der die und den von zu das mit", "sch ung keit ei ch ü ber tz ach pf"),
    "ru": ("и в не на что он как это", "ст ов ни ра ко ло ть ен ый пр"),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row words word lines line size count position rank shard slot draw n block group identity "
    "original kept score fingerprint component_id text_hash row_hash numbers n_lines n_words "
    "length start offset ids host part run vector found held_out"
).split()


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences in a synthetic language, with about thirty words per line."""
    rng = random.Random(f"{lang}{seed}")
    stop_words, syllables = map(str.split, LANGUAGES[lang])
    text = ""
    for index in range(n_words):
        word = (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        text += word.capitalize() if index % 10 == 0 else word
        text += " " if index % 10 < 9 else ".\n" if index % 30 == 29 else ". "
    return text.strip()


def table(spark: SparkSession, schema: StructType, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples of leading column values. Remaining columns are null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(2)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("own")))
