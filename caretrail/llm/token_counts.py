"""Token counts of whole texts.

Only lengths leave the workers.  A text is cut where white space follows
another character: no token of a byte-level vocabulary crosses that point and
its neighbours do not change how either side is split, so the counts of the
parts add up to the count of the text.  Documents are taken in batches of about
equal bytes.  Parts recur, so a worker encodes the parts that are new to it once
a batch and remembers their counts.

NULL and empty texts have no tokens.  A text without white space is one part.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.tokenizers_dir import tokenizer_path
from caretrail.sources.tables import read_table

# Bytes of text in one call of the tokenizer.
BATCH_BYTES = 1 << 20
# Parts whose counts a worker remembers before it starts afresh.
REMEMBERED_PARTS = 1_000_000

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def balanced(parts: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Group ``parts`` into lists of at most about ``limit`` bytes; a larger part stands alone."""
    group: list[str] = []
    held = 0
    for part in parts:
        size = len(part.encode())
        if group and held + size > limit:
            yield group
            group, held = [], 0
        group.append(part)
        held += size
    if group:
        yield group


class _Counter:
    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores are all in use
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._counts: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        parts, counts = [_PARTS.findall(t) for t in texts], self._counts
        if len(counts) > REMEMBERED_PARTS:
            counts.clear()
        new = [p for p in dict.fromkeys(chain.from_iterable(parts)) if p not in counts]
        for group in balanced(new):
            encoded = self._tokenizer.encode_batch_fast(group, add_special_tokens=False)
            counts.update(zip(group, map(len, encoded)))
        return [sum(map(counts.__getitem__, p)) for p in parts]


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each text; a column of that name is replaced.

    ``tokenizer`` is the path of a byte-level tokenizer file.  Special strings
    inside a text count as the tokenizer treats them by default.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def lengths(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _Counter(shared.value)
        for batch in texts:
            groups = balanced(t.as_py() or "" for t in batch)
            yield pa.array(chain.from_iterable(map(counter.count, groups)), pa.int64())

    return df.withColumn(n_tokens, lengths(F.col(text).cast("string")))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
