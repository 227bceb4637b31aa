"""Score documents with a hierarchical Pitman-Yor bigram model trained on the same corpus.

Each context word has its own restaurant, and all restaurants share a single parent regardless of
corpus size. ``bigrams`` computes the counts, ``franchise`` samples the seatings, and this module
averages their predicted token probabilities for each block of texts. Words are identified by
64-bit hashes.
"""

from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from wordweir.frames import aggregate_by, with_columns
from wordweir.functions.sql import Sql
from wordweir.llm.arrays import lengths_to_offsets
from wordweir.llm.bigrams import Bigrams, Block, PartitionLayout
from wordweir.llm.blocks import select_id_and_text
from wordweir.llm.franchise import Sampler, SweepContext, sample_seatings
from wordweir.llm.parts import Inbox, Rows, cogroup_messages

_NULL_ID_SENTINEL = -(2**63)
_PARTIAL_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, score double"
)
_SUM_COLUMNS = ("n_tokens", "n_known", "log_counts", "score")


def score_documents(
    docs: DataFrame,
    held_out: Sql = "false",
    sampler: Sampler = Sampler(),
    tokens_per_task: int = 3_000_000,
) -> DataFrame:
    """Train on documents whose ``doc_id`` does not satisfy ``held_out``, then score all documents.

    Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
    Returns one row per document with ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed unigram
    model), ``score`` (log10 probability under the bigram model) and the model's ``perplexity``. All
    out-of-vocabulary words map to a single unknown word.

    Task sizing counts all tokens, including held-out ones. Sampling is seeded per task, so
    ``tokens_per_task`` changes the random draws but not the model.

    A null or empty text consists of just the end token, and long texts are not truncated. Rows with
    the same id are treated as one document and their results are summed. This includes rows with
    null ids, which are used for training only if ``held_out`` is false for null. With no training
    data, any word has the same probability as the end token. Other columns are ignored, and empty
    input returns no rows.
    """
    texts = select_id_and_text(docs).selectExpr(
        f"coalesce(doc_id, {_NULL_ID_SENTINEL}) AS doc_id",
        f"({held_out}) <=> false AS is_training",
        "text",
    )
    bigrams = Bigrams.count(texts, tokens_per_task)
    seatings = sample_seatings(bigrams, sampler)
    score_block = partial(_score_block, bigrams.layout, seatings.sweeps)
    partial_sums = cogroup_messages(
        bigrams.blocks, seatings.to_blocks, score_block, _PARTIAL_SUMS_SCHEMA
    )
    sum_exprs = {name: f"sum({name})" for name in _SUM_COLUMNS}
    totals = with_columns(
        aggregate_by(partial_sums, ["doc_id"], **sum_exprs),
        doc_id=f"nullif(doc_id, {_NULL_ID_SENTINEL})",
    )
    return totals.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{bigrams.n_tokens}L AS train_tokens",
        f"log_counts - n_tokens * log10({bigrams.n_tokens + bigrams.n_words + 1}) AS base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _score_block(
    layout: PartitionLayout, sweeps: list[SweepContext], row: dict, inbox: Inbox
) -> Rows:
    block = Block(row, layout)
    bigram_weights = np.empty(len(block.words))
    for tile, indices in block.by_tile.items():
        (bigram_weights[indices],) = inbox.pop(tile)
    counts, *states = map(np.concatenate, zip(*inbox.values()))

    # The predicted probability is linear in the bigram weight, so its mean across sweeps suffices.
    prob_sums = np.zeros(len(block.words))
    context_counts = counts[block.contexts]
    for sweep, (child_tables, customers, tables) in zip(sweeps, batched(states, 3)):
        parent_weights = customers - sweep.parent.discount * tables
        parent_probs = sweep.parent.predict(
            parent_weights, sweep.n_customers, sweep.n_tables, sweep.base
        )
        prob_sums += sweep.children.predict(
            bigram_weights,
            context_counts,
            child_tables[block.contexts],
            parent_probs[block.words],
        )

    token_stats = (
        np.sign(counts)[block.codes],
        np.log10(counts + 1)[block.codes],
        np.log10(prob_sums / len(sweeps))[block.bigram_of],
    )
    sums = (
        np.add.reduceat(values, lengths_to_offsets(block.lengths)[:-1])
        for values in token_stats
    )
    columns = (column.tolist() for column in (block.ids, block.lengths, *sums))
    return (dict(zip(("doc_id", *_SUM_COLUMNS), record)) for record in zip(*columns))
