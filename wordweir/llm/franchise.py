"""Sample the seating arrangement of a Chinese restaurant franchise over a corpus's bigrams.

Each sweep runs two cogroups. First, each tile samples table counts for its repeated bigrams and
sends the per-word sums to the shards. Then each shard aggregates those sums, samples the parent
seating for its words, and sends back each word's scale (as a restaurant) and weight (as a dish).
Only a few aggregates are collected to the driver.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from wordweir.llm.bigrams import Bigrams, Tile, split_by_shard, shard_local_indices
from wordweir.llm.parts import (
    MESSAGE_SCHEMA,
    Inbox,
    Rows,
    decode_routing_table,
    serialize_arrays,
    delta_encode,
    map_parts,
    message,
    encode_routing_table,
    cogroup_messages,
    store_parts,
    deserialize_arrays,
)
from wordweir.llm.seating import (
    CONCENTRATION_GRID,
    PitmanYorLevel,
    concentration_log_likelihoods,
    estimate_concentration,
)
from wordweir.session import run_with_metrics, write_and_read

# Number of deterministic steps toward the most likely seating before sampling starts.
_INIT_STEPS = 4
_INITIAL_CONCENTRATION = 10.0
# Scales and weights are sent as logarithms quantized to this step; the error is at most 0.4%.
_LOG_QUANTIZATION_STEP = 1 / 128

_PARENT_SCHEMA = f"{MESSAGE_SCHEMA}, n_customers long, n_tables long, weight double, evidence array<double>"
_TOTAL_AGGREGATES = {
    name: f"coalesce(sum({name}), 0)" for name in ("n_customers", "n_tables", "weight")
}
_EVIDENCE_AGGREGATES = {
    f"for_{i}": f"coalesce(sum(evidence[{i}]), 0)"
    for i in range(len(CONCENTRATION_GRID))
}


@dataclass(frozen=True)
class Sampler:
    """Sampler settings: retain ``n_samples`` seatings, one per sweep, after ``burn_in`` sweeps.

    If ``concentration`` is None, it is re-estimated for each level after every burn-in sweep.
    """

    discount: float = 0.75
    burn_in: int = 6
    n_samples: int = 4
    concentration: float | None = None
    seed: int = 0


@dataclass(frozen=True)
class SweepContext:
    """State shared by all tasks in a sweep, including the latest parent-level totals."""

    number: int
    seed: int
    base: float
    children: PitmanYorLevel
    parent: PitmanYorLevel
    n_customers: int = 0
    n_tables: int = 0
    weight: float = 0.0

    @property
    def is_starting(self) -> bool:
        return self.number <= _INIT_STEPS

    def random(self, part: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.number, 0, part])

    def parent_rate(self) -> float:
        """Return the parent's per-dish table rate, seeded so every shard draws the same value."""
        if self.is_starting:
            return self.parent.new_table_weights(self.n_tables) * self.base
        rng = np.random.default_rng([self.seed, self.number, 1])
        return self.parent.draw_scales(self.n_tables, rng) * self.base

    def shares(self, weights: np.ndarray) -> np.ndarray:
        """Return each dish's parent probability; new-table mass follows the base distribution."""
        new_table_mass = self.parent.new_table_weights(self.n_tables)
        if not self.is_starting:
            new_table_mass = np.random.default_rng([self.seed, self.number, 2]).gamma(
                new_table_mass
            )
        return (weights + new_table_mass * self.base) / (self.weight + new_table_mass)


@dataclass(frozen=True)
class SeatingSamples:
    """The retained sweeps and the messages each block needs to score its bigrams.

    A shard sends its word counts followed by three arrays per sweep: each word's table count as a
    restaurant, its parent customer count and its parent table count. A tile sends mean discounted
    bigram counts.
    """

    sweeps: list[SweepContext]
    to_blocks: DataFrame


def sample_seatings(bigrams: Bigrams, sampler: Sampler) -> SeatingSamples:
    """Run the Markov chain, checkpointing each step so a lost executor costs at most one step."""
    tiles = bigrams.tiles.select("part", "repeated")
    roles = map_parts(
        bigrams.tiles.select("part", "repeated", "lone"), _send_roles_to_shards
    )
    schema = "part long, counts binary, lone binary, tiles binary"
    shards = store_parts(
        cogroup_messages(
            bigrams.shards.select("part", "counts"), roles, _init_shard_state, schema
        )
    )

    level = PitmanYorLevel(
        sampler.discount, sampler.concentration or _INITIAL_CONCENTRATION
    )
    # The base distribution is uniform over the vocabulary, which always includes the end token,
    # plus one unknown word.
    base = 1 / (max(bigrams.n_words, 1) + 1)
    sweep = SweepContext(0, sampler.seed, base, level, level, n_tables=bigrams.n_words)
    first_sample_sweep = 1 + _INIT_STEPS + sampler.burn_in
    children = write_and_read(map_parts(tiles, _init_child_seating))
    parent = None
    samples = []
    for sweep_number in range(first_sample_sweep + sampler.n_samples):
        sweep = replace(sweep, number=sweep_number)
        is_kept = sweep_number >= first_sample_sweep
        if parent is not None:
            seating = cogroup_messages(
                tiles,
                _union_messages_and_state(parent, children),
                partial(_sample_child_seating, sweep),
            )
            children = write_and_read(seating)
        sample_parent = partial(_sample_parent_seating, sweep, is_kept)
        seating = cogroup_messages(
            shards,
            _union_messages_and_state(children, parent),
            sample_parent,
            _PARENT_SCHEMA,
        )
        parent, totals = run_with_metrics(
            write_and_read, seating, **_TOTAL_AGGREGATES, **_EVIDENCE_AGGREGATES
        )
        log_likelihoods = np.array([totals.pop(name) for name in _EVIDENCE_AGGREGATES])
        sweep = replace(sweep, **totals)
        if is_kept:
            samples.append(
                (
                    sweep,
                    _select_state(children, sweep_number),
                    _select_state(parent, sweep_number),
                )
            )
        elif sweep_number > 0 and sampler.concentration is None:
            # Skip sweep 0: it has one table per customer, which would imply a huge concentration.
            sweep = _update_concentrations(sweep, log_likelihoods)

    sweeps, *states = zip(*samples)
    tile_states, shard_states = (reduce(lambda a, b: a.union(b), dfs) for dfs in states)
    tile_messages = cogroup_messages(
        bigrams.tiles.drop("lone"), tile_states, partial(_send_bigram_stats, sampler)
    )
    return SeatingSamples(
        list(sweeps),
        tile_messages.union(
            cogroup_messages(bigrams.shards, shard_states, _send_word_stats)
        ),
    )


def _union_messages_and_state(
    other_level: DataFrame, previous: DataFrame | None
) -> DataFrame:
    """Union the other level's messages with each part's previous state (its message to itself)."""
    columns = ("part", "sender", "columns")
    incoming = other_level.filter("part <> sender").select(*columns)
    return (
        incoming
        if previous is None
        else incoming.union(previous.filter("part = sender").select(*columns))
    )


def _select_state(messages: DataFrame, sweep_number: int) -> DataFrame:
    return messages.filter("part = sender").selectExpr(
        "part", f"{sweep_number}L AS sender", "columns"
    )


def _update_concentrations(
    sweep: SweepContext, child_log_likelihoods: np.ndarray
) -> SweepContext:
    parent_log_likelihoods = concentration_log_likelihoods(
        sweep.n_customers, sweep.n_tables, sweep.parent.discount
    )
    return replace(
        sweep,
        children=replace(
            sweep.children, concentration=estimate_concentration(child_log_likelihoods)
        ),
        parent=replace(
            sweep.parent, concentration=estimate_concentration(parent_log_likelihoods)
        ),
    )


def _send_roles_to_shards(row: dict) -> Rows:
    """Send each shard, once, the role indices that this tile's later messages refer to."""
    roles, (singleton_deltas, singleton_counts) = Tile(
        row["repeated"]
    ).roles, deserialize_arrays(row["lone"])
    singleton_roles = singleton_deltas.cumsum()
    repeated_slices = dict(split_by_shard(roles))
    singleton_slices = dict(split_by_shard(singleton_roles))
    for shard in repeated_slices.keys() | singleton_slices.keys():
        repeated_slice, singleton_slice = repeated_slices.get(
            shard, slice(0)
        ), singleton_slices.get(shard, slice(0))
        index_deltas = (
            delta_encode(shard_local_indices(x))
            for x in (roles[repeated_slice], singleton_roles[singleton_slice])
        )
        yield message(
            shard, row["part"], *index_deltas, singleton_counts[singleton_slice]
        )


def _init_shard_state(shard: dict, inbox: Inbox) -> Rows:
    """Sum the table counts of singleton bigrams, which are constant across sweeps."""
    singleton_tables = np.zeros(
        2 * len(deserialize_arrays(shard["counts"])[0]), np.int64
    )
    for _, index_deltas, singleton_counts in inbox.values():
        singleton_tables[index_deltas.cumsum()] += singleton_counts
    indices_by_tile = {
        tile: deltas.cumsum() for tile, (deltas, *_) in inbox.items() if len(deltas)
    }
    yield shard | {
        "lone": serialize_arrays(singleton_tables),
        "tiles": encode_routing_table(indices_by_tile),
    }


def _init_child_seating(row: dict) -> Rows:
    tile = Tile(row["repeated"])
    return _send_table_counts(row["part"], tile, tile.counts)


def _sample_child_seating(sweep: SweepContext, row: dict, inbox: Inbox) -> Rows:
    part, tile = row["part"], Tile(row["repeated"])
    (tables,) = inbox.pop(part)
    if inbox:
        values = np.exp(
            np.concatenate([quantized_logs for (quantized_logs,) in inbox.values()])
            * _LOG_QUANTIZATION_STEP
        )
        rates = values[tile.contexts] * sweep.shares(values)[tile.dishes]
        if sweep.is_starting:
            tables = sweep.children.likeliest_tables(tile.counts, rates)
        else:
            tables = sweep.children.draw_tables(
                tile.counts, tables, rates, sweep.random(part)
            )
    return _send_table_counts(part, tile, tables)


def _send_table_counts(part: int, tile: Tile, tables: np.ndarray) -> Rows:
    yield message(part, part, tables)
    role_totals = tile.per_role(tables)
    for shard, shard_slice in split_by_shard(tile.roles):
        yield message(shard, part, role_totals[shard_slice])


def _sample_parent_seating(
    sweep: SweepContext, is_kept: bool, shard: dict, inbox: Inbox
) -> Rows:
    part = shard["part"]
    rng = sweep.random(shard["part"])
    discount = sweep.parent.discount
    (counts,), (role_totals,) = deserialize_arrays(shard["counts"]), deserialize_arrays(
        shard["lone"]
    )
    indices_by_tile = dict(decode_routing_table(shard["tiles"]))
    for tile, indices in indices_by_tile.items():
        role_totals[indices] += inbox[tile][0]
    is_known = counts > 0
    child_tables, customers = role_totals.reshape(-1, 2)[is_known].T

    if sweep.is_starting:
        tables = sweep.parent.likeliest_tables(customers, sweep.parent_rate())
        scales = sweep.children.new_table_weights(child_tables)
        weights = customers - discount * tables
    else:
        tables = sweep.parent.draw_tables(
            customers, inbox[part][-1], sweep.parent_rate(), rng
        )
        scales = sweep.children.draw_scales(child_tables, rng)
        weights = rng.gamma(customers - discount * tables)

    state = (child_tables, customers, tables) if is_kept else (tables,)
    yield message(part, part, *state) | {
        "n_customers": int(customers.sum()),
        "n_tables": int(tables.sum()),
        "weight": float(weights.sum()),
        "evidence": (
            None
            if is_kept
            else concentration_log_likelihoods(counts[is_known], child_tables, discount)
        ),
    }
    quantized_logs = np.zeros((len(counts), 2), np.int64)
    values = np.maximum(np.stack([scales, weights], 1), np.finfo(np.float32).tiny)
    quantized_logs[is_known] = np.rint(np.log(values) / _LOG_QUANTIZATION_STEP)
    for tile, indices in indices_by_tile.items():
        yield message(tile, part, quantized_logs.ravel()[indices])


def _send_word_stats(shard: dict, states: Inbox) -> Rows:
    (counts,) = deserialize_arrays(shard["counts"])
    # State arrays cover known words only, so unknown words map to a zero prepended at index 0.
    state_indices = np.where(counts > 0, np.cumsum(counts > 0), 0)
    columns = [
        np.insert(x, 0, 0)
        for sweep_number in list(states)
        for x in states.pop(sweep_number)
    ]
    for block, word_indices in decode_routing_table(shard["blocks"]):
        block_indices = state_indices[word_indices]
        yield message(
            block,
            shard["part"],
            counts[word_indices],
            *(column[block_indices] for column in columns),
        )


def _send_bigram_stats(sampler: Sampler, row: dict, states: Inbox) -> Rows:
    mean_tables = np.mean([tables for (tables,) in states.values()], axis=0)
    repeated_weights = Tile(row["repeated"]).counts - sampler.discount * mean_tables
    end_offsets, occurrences = deserialize_arrays(row["times_seen"])
    for (block, indices), block_occurrences in zip(
        decode_routing_table(row["blocks"]), np.split(occurrences, end_offsets)
    ):
        weights = (block_occurrences * (1 - sampler.discount)).astype(np.float32)
        weights[block_occurrences > 1] = repeated_weights[indices]
        yield message(block, row["part"], weights)
