"""Helpers for building small synthetic test corpora."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import frame

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "na", "pu", "re", "si", "to", "wa", "yu"),
    "bb": ("brz", "cz", "dż", "gł", "ość", "prz", "rz", "szt", "wić", "zd"),
    "cc": ("αν", "βε", "γο", "δη", "θα", "κι", "λο", "μυ", "ξε", "ψω"),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "doc",
        "variant",
        "row",
        "_key",
        "start",
        "end",
        "score",
        "rank",
        "first",
        "count",
        "ids",
    ),
    *(
        "runs",
        "passages",
        "overlaps",
        "fingerprint",
        "seed",
        "origin",
        "label",
        "id",
        "a.b",
    ),
)


def words(seed: object, count: int, language: str = "aa") -> list[str]:
    """Generate random words; different seeds are very unlikely to share a word sequence."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int, language: str = "aa") -> str:
    """Join the output of :func:`words` into a single line."""
    return " ".join(words(seed, count, language))


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    row_dicts = (
        dict(zip(("doc_id", "text", "lang"), row, strict=False)) for row in rows
    )
    return frame(spark, "doc_id long, text string, lang string", row_dicts).coalesce(
        num_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` to ``df``, each with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path to a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    text: str | None, eos_id: int, name: str = "word_bpe_49k.json"
) -> list[int]:
    """Encode ``text`` directly with the tokenizers library and append ``eos_id``."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def corpus_order(row: tuple) -> tuple:
    """Return a sort key that orders rows by id, nulls last."""
    return row[0] is None, row[0] or 0


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
