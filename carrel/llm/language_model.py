"""Document scoring with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it. Each table contributes one customer to a shared parent restaurant, whose own
tables draw from a uniform base distribution. Gibbs sweeps resample the seating at both levels, and
a token's probability is its mean predictive probability over the sweeps after burn-in.

The model retains every word and bigram, and is never collected or broadcast. Words and bigrams are
hash-partitioned into shards. Each block of documents sends one record per distinct word or bigram,
and each bigram shard sends one per distinct word. This pre-aggregation prevents frequent keys from
causing skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from carrel.llm import parcels
from carrel.llm.corpus import as_bytes, split_into_blocks, texts
from carrel.llm.parcels import (
    Inbox,
    Router,
    apply_by_address,
    cogroup_with_state,
    map_state,
    pack_state,
)
from carrel.llm.seating import draw_table_counts, draw_table_weight
from carrel.sources.scratch import materialize, release, short_lived_shuffles

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_TOTALS_SCHEMA = f"{parcels.SCHEMA}, customers bigint, tables bigint"
_SCORE_SCHEMA = (
    "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, log_counts double,"
    " score double"
)


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters for the context and parent restaurants, plus Gibbs sampler settings.

    Discounts must be strictly between 0 and 1, and strengths must be positive.
    """

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 100.0
    burn_in: int = 4
    samples: int = 4
    seed: int = 0


@dataclass(frozen=True)
class _GibbsSweep:
    """Settings for one Gibbs sweep. `dishes` is the vocabulary size plus one for unknown words."""

    prior: PitmanYor
    number: int
    routes: Router
    dishes: int

    def random(self, level: int, shard: int = 0) -> np.random.Generator:
        """Return a seeded generator so that task retries are deterministic."""
        return np.random.default_rng([self.prior.seed, self.number, level, shard])


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    *,
    prior: PitmanYor = PitmanYor(),
    shard_bytes: int = 12 << 20,
    direct_shards: int = parcels.MAX_DIRECT_SHARDS,
) -> DataFrame:
    """Train on the documents matching `train_filter`, then score every document.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
    Words are identified by a 64-bit hash. The output columns are `doc_id`, `learned`, `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability under the
    smoothed unigram baseline), `score` (log10 probability under the model) and `perplexity`. Each
    out-of-vocabulary word is scored as one extra vocabulary entry. A task processes about
    `shard_bytes` of text or its share of the model, and needs roughly 15 times that in memory.
    Above `direct_shards` shards, counts are relayed through hubs, which does not affect results.

    A null or empty text has only the end-of-text token, and a null `train_filter` counts as false.
    With no training data, both scores are 0. Identical texts get identical scores. See
    `carrel.llm.corpus` for null or duplicate ids, long texts, extra columns and empty tables.
    """
    corpus = texts(docs, learned=F.coalesce(train_filter, F.lit(False)))
    shards = ceil(
        (corpus.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / shard_bytes
    )
    routes = Router(shards, relayed=shards > direct_shards)
    with short_lived_shuffles(docs.sparkSession):
        blocks, train_tokens, vocab_size = _encode_corpus(corpus, routes, shard_bytes)
        bigram_counts = routes.forward(
            map_state(blocks, partial(_emit_bigram_counts, routes))
        )
        model = _run_gibbs_sampler(bigram_counts, routes, prior, vocab_size + 1)
        probabilities = materialize(
            cogroup_with_state(
                model, bigram_counts, partial(_look_up_probabilities, routes)
            )
        )
        replies = routes.forward(probabilities)
        scores = materialize(
            cogroup_with_state(
                blocks, replies, partial(_score_block, shards), _SCORE_SCHEMA
            )
        )
    release(blocks, model, probabilities)

    base_log_normalizer = log10(train_tokens + BASE_SMOOTHING * (vocab_size + 1))
    return scores.select(
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * base_log_normalizer).alias(
            "base_score"
        ),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _encode_corpus(
    corpus: DataFrame, routes: Router, block_bytes: int
) -> tuple[DataFrame, int, int]:
    """Return the corpus as blocks of word ids, the training token count and the vocabulary size."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Block addresses start after the range reserved for shards.
        first_address = routes.shards + (TaskContext.get().partitionId() << 32)
        for address, block in enumerate(
            split_into_blocks(batches, block_bytes), first_address
        ):
            yield from _emit_word_counts(routes, address, block).to_batches()

    messages = materialize(corpus.mapInArrow(tokenize_partition, parcels.SCHEMA))
    is_block = F.col("address") >= routes.shards
    id_requests = routes.forward(messages.where(~is_block))
    word_ids = materialize(
        apply_by_address(id_requests, partial(_assign_word_ids, routes), _TOTALS_SCHEMA)
    )
    blocks = materialize(
        cogroup_with_state(
            messages.where(is_block), routes.forward(word_ids), _apply_word_ids
        )
    )
    train_tokens, vocab_size = _collect_totals(word_ids)
    release(messages, word_ids)
    return blocks, train_tokens, vocab_size


def _run_gibbs_sampler(
    bigram_counts: DataFrame, routes: Router, prior: PitmanYor, num_dishes: int
) -> DataFrame:
    """Run the sampler and return shards holding each bigram's mean predictive `probability`."""
    model = materialize(apply_by_address(bigram_counts, partial(_init_seating, prior)))
    parent_tables = num_dishes
    for iteration in range(prior.burn_in + prior.samples):
        sweep = _GibbsSweep(prior, iteration, routes, num_dishes)
        weight = draw_table_weight(
            parent_tables, prior.parent_discount, prior.parent_strength, sweep.random(0)
        )
        reports = routes.forward(map_state(model, partial(_report_seating, routes)))
        word_stats = materialize(
            apply_by_address(
                reports, partial(_resample_parent, sweep, weight), _TOTALS_SCHEMA
            )
        )
        parent_customers, parent_tables = _collect_totals(word_stats)
        resample = partial(_resample_contexts, sweep, parent_customers, parent_tables)
        previous_model = model
        model = materialize(
            cogroup_with_state(model, routes.forward(word_stats), resample)
        )
        release(previous_model, word_stats)
    return model


def _with_totals(replies: pa.Table, customers: int, tables: int) -> pa.Table:
    """Add a shard's two subtotals to its first reply only, so a global sum counts them once."""
    is_first = np.arange(len(replies)) == 0
    replies = replies.append_column("customers", pa.array(is_first * int(customers)))
    return replies.append_column("tables", pa.array(is_first * int(tables)))


def _collect_totals(replies: DataFrame) -> tuple[int, int]:
    customers, tables = replies.agg(F.sum("customers"), F.sum("tables")).first()
    return customers or 0, tables or 0


def _sum_by(groups: np.ndarray, values: np.ndarray, min_length: int = 0) -> np.ndarray:
    return np.bincount(groups, values, min_length).astype(np.int64)


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of a non-negative integer array.

    Indices are packed into the low bits when they fit, as sort is several times faster than argsort.
    """
    index_bits = len(values).bit_length()
    if int(values.max()).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)
    sort_keys = values << index_bits
    sort_keys |= np.arange(len(values), dtype=np.int32)
    sort_keys.sort()
    positions = sort_keys.astype(np.int32) & (1 << index_bits) - 1
    sort_keys >>= index_bits
    is_new = np.r_[True, sort_keys[1:] != sort_keys[:-1]]
    inverse = np.empty(len(values), np.int32)
    inverse[positions] = np.cumsum(is_new, dtype=np.int32) - 1
    return sort_keys[is_new], inverse


def _emit_word_counts(routes: Router, address: int, block: pa.RecordBatch) -> pa.Table:
    """Tokenize a block, store its tokens as block-local ids, and send word counts to the shards."""
    # A trailing space makes the split end in an empty string, which acts as the end-of-text token.
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(block["text"]))
    space = pa.scalar(" ", trimmed.type)
    empty = pa.scalar("", trimmed.type)
    suffix = pc.if_else(pc.equal(trimmed, empty), empty, space)
    words = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, suffix, empty)
    )
    encoded = words.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    lengths = words.value_lengths().to_numpy().astype(np.int64)
    is_train = block["learned"].to_numpy(zero_copy_only=False)

    # Give frequent words small ids so messages compress well, here and in `_assign_word_ids`.
    order = np.argsort(-np.bincount(codes), kind="stable")
    hashes = np.fromiter(
        map(xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )[order]
    counts = _sum_by(codes, np.repeat(is_train, lengths))[order]
    shard_ids = (hashes % np.uint64(routes.shards)).astype(np.int64)
    doc_columns = {
        "doc_id": block["doc_id"].to_numpy(),
        "learned": is_train,
        "n_tokens": lengths,
    }
    state = pack_state(
        address, **doc_columns, tokens=np.argsort(order)[codes], homes=shard_ids
    )
    return pa.concat_tables(
        [state, routes.send(address, shard_ids, hash=hashes, count=counts)]
    )


def _assign_word_ids(routes: Router, asked: Inbox) -> pa.Table:
    """Reply with each word's total count and global id; id modulo the shard count is its shard."""
    word_index, hashes = pd.factorize(asked["hash"], sort=True)
    counts = _sum_by(word_index, asked["count"])
    ids = np.empty(len(hashes), np.int64)
    ids[np.argsort(-counts, kind="stable")] = np.arange(len(hashes)) * routes.shards
    replies = routes.reply(
        asked, id=(ids + asked.address)[word_index], count=counts[word_index]
    )
    return _with_totals(replies, counts.sum(), np.count_nonzero(counts))


def _apply_word_ids(block: Inbox, replies: Inbox) -> pa.Table:
    vocab = replies.as_asked(block["homes"])
    tokens = block["tokens"]
    doc_offsets = np.cumsum(block["n_tokens"]) - block["n_tokens"]
    return pack_state(
        block.address,
        **{name: block[name] for name in ("doc_id", "learned", "n_tokens")},
        n_known=np.add.reduceat(
            (vocab["count"] > 0)[tokens], doc_offsets, dtype=np.int64
        ),
        log_counts=np.add.reduceat(
            np.log10(vocab["count"] + BASE_SMOOTHING)[tokens], doc_offsets
        ),
        tokens=vocab["id"][tokens],
    )


@dataclass(frozen=True)
class _Pairs:
    """Distinct bigrams, with `context` and `dish` (next word) indexing the sorted ids in `words`.

    `of` is the inverse index, mapping each input bigram to its distinct bigram.
    """

    words: np.ndarray
    context: np.ndarray
    dish: np.ndarray
    of: np.ndarray

    @classmethod
    def named(cls, messages: Inbox) -> "_Pairs":
        words, inverse = _unique_with_inverse(
            np.concatenate([messages["context"], messages["dish"]])
        )
        return cls._among(words, *np.split(inverse, 2))

    @classmethod
    def in_block(cls, block: Inbox) -> "_Pairs":
        """Extract a block's bigrams. Each text's first word has an end-of-text token as context."""
        words, inverse = _unique_with_inverse(block["tokens"])
        return cls._among(words, np.roll(inverse, 1), inverse)

    @classmethod
    def _among(
        cls, words: np.ndarray, contexts: np.ndarray, dishes: np.ndarray
    ) -> "_Pairs":
        index_bits = len(words).bit_length()
        keys, inverse = _unique_with_inverse(
            contexts.astype(np.int64) << index_bits | dishes
        )
        return cls(
            words,
            np.int32(keys >> index_bits),
            np.int32(keys & (1 << index_bits) - 1),
            inverse,
        )

    def homes(self, shards: int) -> np.ndarray:
        """Return each bigram's shard id. A word's bigrams are spread evenly across all shards."""
        word_hashes = pd.util.hash_array(self.words)
        context_hashes = np.int32(word_hashes % shards)
        dish_hashes = np.int32(pd.util.hash_array(word_hashes) % shards)
        return (context_hashes[self.context] + dish_hashes[self.dish]) % shards


def _emit_bigram_counts(routes: Router, block: Inbox) -> pa.Table:
    """Send a block's distinct bigrams and their training counts to their shards."""
    bigrams = _Pairs.in_block(block)
    return routes.send(
        block.address,
        bigrams.homes(routes.shards),
        context=bigrams.words[bigrams.context],
        dish=bigrams.words[bigrams.dish],
        count=_sum_by(bigrams.of, np.repeat(block["learned"], block["n_tokens"])),
    )


def _init_seating(prior: PitmanYor, named: Inbox) -> pa.Table:
    """Initialize a shard's table counts to roughly their expected values under the prior."""
    bigrams = _Pairs.named(named)
    customers = _sum_by(bigrams.of, named["count"])
    return pack_state(
        named.address,
        words=bigrams.words,
        context=bigrams.context,
        dish=bigrams.dish,
        customers=customers,
        tables=(customers**prior.discount).astype(np.int64),
        probability=np.zeros(len(customers), np.float32),
    )


def _report_seating(routes: Router, shard: Inbox) -> pa.Table:
    """Send each word's partial seating counts, as a context and as a dish, to that word's shard."""
    words = shard["words"]
    return routes.send(
        shard.address,
        words % routes.shards,
        word=words // routes.shards,
        customers=_sum_by(shard["context"], shard["customers"], len(words)),
        tables=_sum_by(shard["context"], shard["tables"], len(words)),
        served=_sum_by(shard["dish"], shard["tables"], len(words)),
        movable=(_sum_by(shard["context"], shard["customers"] > 1, len(words)) > 0)
        | (_sum_by(shard["dish"], shard["customers"] > 1, len(words)) > 0),
    )


def _resample_parent(sweep: _GibbsSweep, weight: float, reports: Inbox) -> pa.Table:
    """Aggregate a shard's counts by word, resample parent tables, and draw auxiliary variables.

    The context update needs the `weight` of a new table in each word's restaurant and each word's
    `share` of the parent distribution. The parent's unallocated mass is assumed to be uniform.
    """
    prior = sweep.prior
    word_index = reports["word"]
    rng = sweep.random(1, reports.address)
    customers, tables, parent_customers = (
        _sum_by(word_index, reports[name]) for name in ("customers", "tables", "served")
    )
    base_mass = np.full(len(parent_customers), weight / sweep.dishes)
    parent_tables = draw_table_counts(
        parent_customers, base_mass, prior.parent_discount, rng
    )
    auxiliary = {
        "weight": draw_table_weight(tables, prior.discount, prior.strength, rng),
        "share": rng.gamma(
            parent_customers - prior.parent_discount * parent_tables + base_mass
        ),
    }
    replies = sweep.routes.reply(
        reports,
        customers=customers[word_index],
        tables=tables[word_index],
        served=parent_customers[word_index],
        parent_tables=parent_tables[word_index],
        # Singleton bigrams have fixed seating, so most words need no draws; zeros compress away.
        **{
            name: np.float32(values[word_index] * reports["movable"])
            for name, values in auxiliary.items()
        },
    )
    return _with_totals(replies, parent_customers.sum(), parent_tables.sum())


def _resample_contexts(
    sweep: _GibbsSweep,
    parent_customers: int,
    parent_tables: int,
    shard: Inbox,
    replies: Inbox,
) -> pa.Table:
    """Accumulate mean predictive probabilities after burn-in, and resample the table counts."""
    prior, state = sweep.prior, dict(shard.columns)
    context, dish = state["context"], state["dish"]
    word_stats = replies.as_asked(state["words"] % sweep.routes.shards)
    parent_mass = prior.parent_strength + parent_customers

    if sweep.number >= prior.burn_in:
        base_mass = (
            prior.parent_strength + prior.parent_discount * parent_tables
        ) / sweep.dishes
        discounted_counts = (
            word_stats["served"] - prior.parent_discount * word_stats["parent_tables"]
        )
        parent_probs = ((discounted_counts + base_mass) / parent_mass)[dish]
        mass = state["customers"] - prior.discount * state["tables"]
        mass += (prior.strength + prior.discount * word_stats["tables"])[
            context
        ] * parent_probs
        predictive_probs = mass / (prior.strength + word_stats["customers"])[context]
        state["probability"] = np.float32(
            state["probability"] + predictive_probs / prior.samples
        )
    if sweep.number == prior.burn_in + prior.samples - 1:
        return pack_state(shard.address, probability=state["probability"])

    weights = (
        word_stats["weight"].astype(float)[context]
        * word_stats["share"][dish]
        / parent_mass
    )
    rng = sweep.random(2, shard.address)
    state["tables"] = draw_table_counts(
        state["customers"], weights, prior.discount, rng
    )
    return pack_state(shard.address, **state)


def _look_up_probabilities(routes: Router, shard: Inbox, named: Inbox) -> pa.Table:
    bigrams = _Pairs.named(named)
    return routes.reply(named, probability=shard["probability"][bigrams.of])


def _score_block(shards: int, block: Inbox, replies: Inbox) -> pa.Table:
    bigrams = _Pairs.in_block(block)
    log_probs = np.log10(
        replies.as_asked(bigrams.homes(shards))["probability"], dtype=float
    )
    doc_offsets = np.cumsum(block["n_tokens"]) - block["n_tokens"]
    doc_columns = {
        name: values for name, values in block.columns.items() if name != "tokens"
    }
    return pa.table(
        {**doc_columns, "score": np.add.reduceat(log_probs[bigrams.of], doc_offsets)}
    )
