"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ko ki ta to ri ro mi na nu shi".split(),
    "ul": "ul öl är berg sten dal vik holm sk gr".split(),
    "ze": "зе ло ми на ру ско вич дом".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    row document key text_hash kept keep_id bits fingerprint component_id shard label place score lang_pred best block
    item_id overlap n_tokens n_bytes length offset piece start ids sequence_id origin spans host cohort cohorts count
""".split()


def words(rng: random.Random, count: int, language: str = "ka") -> list[str]:
    """Generate random words. Any given short word occurs more often than any given long one."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, language: str = "ka") -> str:
    return " ".join(words(rng, count, language))


def make_edge_case_rows(
    long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return edge cases: null, extreme and duplicate ids; null, blank, long and duplicate texts; duplicate rows."""
    rng = random.Random(11)
    duplicate_text, duplicate_row_text, null_id_text = (
        generate_text(rng, 60) for _ in range(3)
    )
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "12 + 30 = 42"),
        (5, duplicate_text),
        (6, duplicate_text),
        (None, duplicate_text),
        (7, duplicate_row_text),
        (7, duplicate_row_text),
        (7, generate_text(rng, 60)),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
        (8, "Üñí 中文 😀\x00 it's  we'll\u00a0<|endoftext|>\r\n\n x"),
        (-(2**63), generate_text(rng, 30)),
        (2**63 - 2, generate_text(rng, 30)),
        (9, generate_text(rng, long_words)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and optional ``lang``, plus columns that test for name collisions."""
    row_type = pa.struct(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    )
    table = pa.Table.from_struct_array(
        pa.array([(*row, None)[:3] for row in rows], row_type)
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(partitions))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CLASHING_COLUMNS})


def to_multiset(rows: Iterable[Iterable] | DataFrame) -> Counter:
    """Count the occurrences of each row for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(name))


def encode_with_reference_tokenizer(
    text: str | None, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
