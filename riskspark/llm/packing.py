"""Length buckets with the least padding, and token-budget batches inside them.

The lengths of all documents are counted into one histogram. Dynamic programming over it finds the
bucket boundaries for which padding every sequence to its bucket's length costs the fewest tokens.
Inside a bucket, batches of as many sequences as the token budget holds are formed.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import work

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_count(text: Column, ranks_file: str) -> Column:
    """Number of tokens of a whole text under the vocabulary in ``ranks_file``; 0 for null.

    The file holds one token in base 64 and its rank per line. It is read here and sent to the tasks.
    """
    with open(ranks_file, "rb") as f:
        content = f.read()

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in texts:
            yield pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in batch], dtype="int64")

    return count(text)


def boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    lengths are distinct and ascending. The cost of a bucket from i to j is what its sequences lack
    to length j. The best start of the last bucket never moves left as its end moves right, so each
    layer is solved by halving: O(buckets * n log n).
    """
    n = len(lengths)
    seen = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    tokens = np.concatenate([[0], np.cumsum(lengths * counts)]).astype(float)
    best = np.where(np.arange(n + 1) == 0, 0.0, np.inf)
    starts = []
    for _ in range(min(buckets, n)):
        layer, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        layer[0] = 0.0
        todo = [(1, n, 0, n - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            end = (low + high) // 2
            i = np.arange(first, min(last, end - 1) + 1)
            cost = best[i] + lengths[end - 1] * (seen[end] - seen[i]) - (tokens[end] - tokens[i])
            k = int(np.argmin(cost))
            layer[end], start[end] = cost[k], i[k]
            todo += [(low, end - 1, first, start[end]), (end + 1, high, start[end], last)]
        best = layer
        starts.append(start)
    bounds, end = [], n
    for start in reversed(starts):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(start[end])
    return bounds[::-1]


def pack(sequences: DataFrame, buckets: int = 16, token_budget: int = 65_536, multiple: int = 8, slice_rows: int = 50_000,
         doc_id: str = "doc_id", n_tokens: str = "n_tokens") -> DataFrame:
    """Bucket, batch and slot of every sequence: (doc_id, n_tokens, padded_length, batch, slot).

    Lengths are rounded up to a ``multiple`` before they are counted, so the histogram has at most
    longest / multiple entries. A batch holds token_budget // padded_length sequences, or one that is
    longer than the budget; only the last batch of a bucket may hold fewer. Sequences are numbered
    across slices of about ``slice_rows`` rows, so no task needs a whole bucket. Null counts as length
    0; sequences of length 0 pad to nothing and share one bucket of length 0, in batches of
    ``token_budget`` rows. Repeated rows get slots of their own. An empty table gives no rows.
    """
    rows = sequences.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(n_tokens), F.lit(0)).cast("long").alias("n_tokens"))
    rows = rows.withColumn("rounded", F.ceil(F.col("n_tokens") / multiple) * multiple).withColumn("dealt", F.xxhash64(F.monotonically_increasing_id()))
    rows = work.saved(rows, "lengths")
    histogram = rows.groupBy("rounded").count().orderBy("rounded").toPandas()
    lengths, counts = histogram["rounded"].to_numpy("int64"), histogram["count"].to_numpy("int64")
    bounds = boundaries(lengths, counts, buckets)
    slices = [int(counts[(lengths <= b) & (lengths > a)].sum()) // slice_rows + 1 for a, b in zip([-1, *bounds], bounds)]
    placed = F.struct(F.lit(0).cast("long").alias("padded_length"), F.lit(1).alias("slices"))
    for bound, parts in reversed(list(zip(bounds, slices))):
        placed = F.when(F.col("rounded") <= bound, F.struct(F.lit(bound).cast("long").alias("padded_length"), F.lit(parts).alias("slices"))).otherwise(placed)
    rows = rows.withColumn("placed", placed).withColumn("slice", F.pmod("dealt", F.col("placed.slices"))).select("doc_id", "n_tokens", "dealt", "slice", "placed.padded_length")
    before = rows.groupBy("padded_length", "slice").count().selectExpr(
        "padded_length", "slice", "sum(count) over (partition by padded_length order by slice) - count as before")
    numbered = rows.selectExpr("*", "row_number() over (partition by padded_length, slice order by doc_id, dealt) - 1 as here")
    holds = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.col("padded_length"), F.lit(1))))
    number = F.col("before") + F.col("here")
    return numbered.join(before, ["padded_length", "slice"]).select(
        "doc_id", "n_tokens", "padded_length", F.floor(number / holds).alias("batch"), (number % holds).cast("int").alias("slot"))


def pack_documents(spark: SparkSession, base_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Length-bucketed batches of all ``documents``, counted in tokens of a public byte-level vocabulary."""
    return pack_texts(work.read(spark, base_dir, "documents"), ranks_file)


def pack_texts(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Batches of documents by their token counts; the vocabulary defaults to that of TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(docs.select("doc_id", token_count(F.col("text"), ranks_file).alias("n_tokens")))
