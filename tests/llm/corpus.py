"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

Row = tuple[int | None, str | None]

_SYLLABLES = (
    "ba co di fu ga he ji ko lu ma ne op qua ri st tu vo wh xe ys zé ñü".split()
)

# Names that the operators use for intermediate or output columns.
_CONFLICTING_COLUMNS = """
    base_failed col component_id computed copies count digest doc_order earliest group hash ids item_ids kept key
    length lines matches n_bytes n_shingles n_tokens n_words node offset over_limit payload predicted rehash rest root
    row score sequence_id size spans start text_digest
""".split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def edge_case_rows() -> list[Row]:
    """Return rows with null, empty, multi-script and very long texts; null, duplicate and extreme ids; duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n "),
        (None, generate_text("no id", 40)),
        (None, generate_text("no id either", 30)),
        (None, None),
        (903, generate_text("twice", 50)),
        (903, generate_text("twice", 50)),
        (904, generate_text("one id", 45)),
        (904, generate_text("two texts", 45)),
        (-(2**63), "x"),
        (2**63 - 2, "two words"),
        (
            905,
            "Ünïcödé ΟΔΟΣ, слова! 漢字 かな 😀 e\u0301 it's\xa0 a\u3000 b \x00 <|endoftext|> ×2, 3.14  end ",
        ),
        (906, "\n".join(generate_text(line, 100) for line in range(2500))),
        (907, "a" * 5000),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Row],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_col: ids, text_col: texts})).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: lit("extra") for name in _CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_cols | {"a.b": lit(None).cast("int")})


def unpack_token_ids(binary: bytes) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
