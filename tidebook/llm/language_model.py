"""Score documents with an n-gram model trained on the corpus itself.

The model keeps every training n-gram, so it is about as large as the corpus and does not fit in one task. As in
Brants et al., "Large Language Models in Machine Translation" (2007), it is sharded and queried in batches:

1. Documents are tokenised once, into blocks of bounded size.
2. Each block hash-partitions its distinct n-grams and their local training counts across the shards. These serve as
   both partial counts and lookup requests. Each shard sums the counts and responds with the totals.
3. Each block builds the part of the backoff automaton reachable from its texts and uses it to score them.

Frequent n-grams cause no skew: a block sends each only once, and a common context's arcs are spread over all shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm import packets
from tidebook.llm.backoff_automaton import (
    BEGIN,
    END,
    BackoffAutomaton,
    NGrams,
    Smoothing,
)
from tidebook.llm.frames import to_utf8_bytes
from tidebook.sources.folders import materialize, workspace

# A block or shard with this many tokens uses about 200 MB of task memory.
BLOCK_TOKENS = 750_000

_BLOCK_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<long>, tokens binary, words binary, size long"
_COUNT_REQUEST_SCHEMA = "block long, shard long, grams binary, counts binary"
_COUNT_RESPONSE_SCHEMA = (
    "block long, shard long, counts binary, shard_count long, shard_kinds long"
)
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column | bool = False,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score all rows.

    Text is split on ASCII whitespace, A-Z are lowercased, and an end token is appended. Each output row has
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
    probability under add-one unigrams), `score` (log10 probability under the model) and `perplexity`. To score a
    crawl against a trusted corpus, pass their union and hold out the crawl.

    A null or empty text has only the end token. A null `held_out` is treated as false. Duplicate rows are counted
    and scored separately, even with a null id. Without training data, every token maps to the unknown token and
    scores are 0. N-grams are identified by 64-bit hashes.
    """
    is_training = ~F.coalesce(F.lit(held_out), F.lit(False))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        is_training.alias("training"),
        to_utf8_bytes().alias("text"),
    )
    with workspace() as store:
        blocks = texts.mapInArrow(partial(_tokenise, block_tokens), _BLOCK_SCHEMA)
        # Materialize the blocks to pin their contents and ids, so retried tasks send the same requests.
        blocks = store(blocks.withColumn("block", F.monotonically_increasing_id()))
        train_doc_count = F.size(F.filter("training", lambda flag: flag))
        total_tokens, n_training = (
            n or 0 for n in blocks.agg(F.sum("size"), F.sum(train_doc_count)).first()
        )
        shards = max(
            math.ceil(total_tokens / block_tokens),
            docs.sparkSession.sparkContext.defaultParallelism,
        )

        responses = {}
        for length in range(order, 0, -1):
            requests = blocks.mapInArrow(
                partial(_build_count_requests, length, shards), _COUNT_REQUEST_SCHEMA
            )
            totals = requests.groupBy("shard").applyInArrow(
                _build_count_responses, _COUNT_RESPONSE_SCHEMA
            )
            responses[length] = store(totals.withColumn("length", F.lit(length)))

        shard_stats = (
            responses[1].select("shard", "shard_count", "shard_kinds").distinct()
        )
        n_unigrams, vocab_size = (
            n or 0
            for n in shard_stats.agg(F.sum("shard_count"), F.sum("shard_kinds")).first()
        )
        # Exclude the BEGIN token, which is only used as context.
        model = _Model(
            order,
            smoothing,
            shards,
            n_unigrams - n_training,
            vocab_size - min(n_training, 1),
        )
        cogrouped = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, responses.values()).groupBy("block")
        )
        scores = materialize(
            cogrouped.applyInArrow(
                lambda block, counts: model.score(block, counts), _SCORE_SCHEMA
            )
        )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


class _Block:
    """Concatenated texts, dictionary-encoded as indices into the block's local vocabulary of word hashes."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        self.doc_ids = row["doc_ids"][0].values
        self.training = row["training"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.tokens = packets.unpack_varints(row["tokens"]).astype(np.int32)
        self.words = packets.unpack_hashes(row["words"])

    def levels(self) -> Iterator[tuple[NGrams, np.ndarray, np.ndarray]]:
        """For n = 1, 2, ..., yield distinct n-grams, their hashes and the n-gram id ending at each position (or -1)."""
        root = np.zeros(len(self.words), np.int32)
        ngrams = NGrams(np.arange(len(self.words)), root, root)
        hashes = self.words
        ngram_ids = self.tokens
        while True:
            yield ngrams, hashes, ngram_ids
            ngrams, ngram_ids = self._longer(ngram_ids)
            hashes = packets.extend(hashes[ngrams.context], self.words[ngrams.token])

    def _longer(self, prev_ids: np.ndarray) -> tuple[NGrams, np.ndarray]:
        ends = np.flatnonzero((prev_ids[:-1] >= 0) & (self.tokens[1:] != BEGIN)) + 1
        codes, uniques = pd.factorize(
            prev_ids[ends - 1].astype(np.int64) * len(self.words) + self.tokens[ends]
        )
        ngram_ids = np.full(len(prev_ids), -1, np.int32)
        unique_ends = np.empty(len(uniques), np.int64)
        ngram_ids[ends], unique_ends[codes] = codes, ends
        return (
            NGrams(
                self.tokens[unique_ends],
                prev_ids[unique_ends - 1],
                prev_ids[unique_ends],
            ),
            ngram_ids,
        )


@dataclass(frozen=True)
class _Model:
    """Model parameters and corpus statistics shared by all blocks."""

    order: int
    smoothing: Smoothing
    shards: int
    train_tokens: int
    vocabulary: int

    def score(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        block, levels, counts = _Block(row), [], []
        for length, (ngrams, hashes, _) in enumerate(
            islice(block.levels(), self.order), 1
        ):
            packed_counts = responses.filter(
                pc.equal(responses["length"], length)
            ).sort_by("shard")["counts"]
            level_counts = np.empty(len(hashes), np.int64)
            level_counts[packets.deal(hashes, self.shards)[0]] = packets.unpack_varints(
                packed_counts
            )
            levels.append(ngrams)
            counts.append(level_counts)
        denominator = self.train_tokens + self.vocabulary + 1
        log_probs = BackoffAutomaton(
            levels, counts, denominator, self.smoothing
        ).traverse(block.tokens, self.order)

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                np.where(block.tokens == BEGIN, 0, values),
                block.lengths.cumsum() - block.lengths,
            )

        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.training,
                "n_tokens": block.lengths - 1,
                "n_known": sum_per_doc((counts[0] > 0)[block.tokens]),
                "train_tokens": np.full(len(block.lengths), self.train_tokens),
                "base_score": sum_per_doc(
                    np.log10((counts[0] + 1) / denominator)[block.tokens]
                ),
                "score": sum_per_doc(log_probs),
            }
        )


def _tokenise(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sentinels = np.array([BEGIN, END], np.uint64)
    texts = (
        (
            doc_id.as_py(),
            is_training.as_py(),
            np.concatenate(
                [sentinels[:1], packets.hash_words(text.as_py()), sentinels[1:]]
            ),
        )
        for batch in batches
        for doc_id, is_training, text in zip(*batch.columns, strict=True)
    )
    for block in packets.batched(texts, lambda text: len(text[2]), block_tokens):
        doc_ids, is_training, hashes = zip(*block, strict=True)
        tokens, words = pd.factorize(np.concatenate([sentinels, *hashes]))
        yield pa.record_batch(
            {
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "training": [is_training],
                "lengths": [list(map(len, hashes))],
                "tokens": packets.pack_varints(tokens[len(sentinels) :]),
                "words": packets.pack_hashes(words),
                "size": [len(tokens) - len(sentinels)],
            }
        )


def _build_count_requests(
    length: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        block = _Block(row)
        _, hashes, ngram_ids = next(islice(block.levels(), length - 1, None))
        counts = np.bincount(
            ngram_ids[(ngram_ids >= 0) & block.training.repeat(block.lengths)],
            minlength=len(hashes),
        )
        order, shard_ids, bounds = packets.deal(hashes, shards)
        yield pa.record_batch(
            {
                "block": np.full(len(shard_ids), row["block"][0].as_py()),
                "shard": shard_ids,
                "grams": packets.pack_hashes(hashes[order], bounds),
                "counts": packets.pack_varints(counts[order], bounds),
            }
        )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    codes, uniques = pd.factorize(packets.unpack_hashes(questions["grams"]))
    totals = np.zeros(len(uniques), np.int64)
    np.add.at(totals, codes, packets.unpack_varints(questions["counts"]))
    bounds = np.cumulative_sum(
        packets.hashes_per_cell(questions["grams"]), include_initial=True
    )
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "counts": packets.pack_varints(totals[codes], bounds),
            "shard_count": np.full(len(questions), totals.sum()),
            "shard_kinds": np.full(len(questions), np.count_nonzero(totals)),
        }
    )
