"""Small test corpora. All texts, sites and labels are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """
    doc row digest holder node words numbers measures host path line n_words score kept rare ids
""".split()

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(
    seed, n_words: int, syllables: str = "ka lo mi ne su ta ri po de fu gan tel"
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    generated_words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + ("." if rng.random() < 0.1 else "") for word in generated_words
    )


def table(
    spark: SparkSession, rows: list[tuple], schema_ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with a few partitions. Missing trailing values in a row become null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", None),
    (9003, " \t\r\n\x0b\x0c\n", None, "a"),
    (
        9004,
        "Éa ÉA éa\u00a0b \u212a İ 😀😀 ｚ\x00y\x1cz 中文 \u2028x\u0085\r\n12,5%",
        "en",
        "a",
    ),
    *[(9005, generate_text("repeated row", 70), "en", "a")] * 3,
    (9006, generate_text("one of two texts", 70), "en", "a"),
    (9006, generate_text("under the same id", 70), "en", "a"),
    (None, generate_text("no id", 70), "en", None),
    (None, None, None, None),
    (-9007, generate_text("very long", 30_000), "en", "a"),
]
