"""Per-task computation for ALS training: solve for the ids in one block of ratings.

With the opposite side's terms fixed, an id's terms ``[bias, *factors]`` solve a ridge regression.
Over its n ratings, with x = [1, partner factors] and y = stars - global mean - partner bias:

    (sum(x x') + penalty * n * I) terms = sum(x y)

A *partner* is the id on the opposite side of a rating. The two sums form an augmented matrix, the
id's *moments*. Blocks exchange terms and moments as ``MESSAGE_SCHEMA`` rows, which Spark shuffles
to the destination block. Sender and receiver order their ids identically, so a terms payload needs
no keys: it has one row per id, with the terms of all models concatenated.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.arrays import to_list_array
from starcast.schemas import SIDE_KEYS
from starcast.settings import MAX_STARS, MIN_STARS, FactorSettings

# Message kinds:
#   ratings, ids      a serialized block and its ids, both immutable
#   user, business    a block's own terms, addressed to itself
#   measured          a business block's terms before their latest update
#   partners          terms sent to a block on the opposite side
#   share             one block's partial moments for its split ids
#   errors            one block's partial loss and error sums per model for one pass
MESSAGE_SCHEMA = pa.schema(
    [
        ("block", pa.int32()),
        ("kind", pa.string()),
        ("sender", pa.int32()),
        ("payload", pa.binary()),
        ("pass_no", pa.int32()),
        ("errors", pa.list_(pa.float64())),
    ]
)

# Terms are serialized in single precision; sums and solutions are computed in double precision.
_TERM_DTYPE = np.float32
# Standard deviation of the randomly initialized factors.
_INIT_SCALE = 0.1
# Approximate tile size (ratings * models), chosen so that a tile fits in the CPU cache.
_TILE_VALUES = 16_384
# Ids can share a tile if their rating counts are within this ratio; shorter ones are padded.
_TILE_RATIO = 1.2


@dataclass(frozen=True)
class ModelSpec:
    """Specification of one model in a multi-model fit."""

    number: int
    settings: FactorSettings
    held_out_fold: int
    global_mean: float

    @property
    def count_name(self) -> str:
        """Name of this model's training rating count column in a multi-model table."""
        return f"n_{self.number}"

    @property
    def term_names(self) -> list[str]:
        """Names of this model's bias and factor columns in a multi-model table."""
        return [f"term_{self.number}_{i}" for i in range(self.settings.n_factors + 1)]


def term_count(problems: Sequence[ModelSpec]) -> int:
    """Return the total number of terms per id across all models."""
    return sum(spec.settings.n_factors + 1 for spec in problems)


def term_columns(problems: Sequence[ModelSpec]) -> dict[ModelSpec, np.ndarray]:
    """Map each model to its column indices in the concatenated terms matrix."""
    columns, start = {}, 0
    for spec in problems:
        columns[spec] = np.arange(start, start + spec.settings.n_factors + 1)
        start += len(columns[spec])
    return columns


@dataclass(frozen=True)
class RatingBlock:
    """A partition of the ratings by user or by business, sorted by id.

    ``starts`` holds the offset of each id's first rating, and ``rated`` each rating's row index in
    the partner terms. ``split`` indexes the ids that span multiple blocks. ``routes`` indexes the
    ids needed by each opposite-side block in ``readers``, with one segment per reader starting at
    the offsets in ``route_starts``.
    """

    starts: np.ndarray
    rated: np.ndarray
    stars: np.ndarray
    folds: np.ndarray
    split: np.ndarray
    split_ids: list[str]
    readers: np.ndarray
    route_starts: np.ndarray
    routes: np.ndarray

    def tiles(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(ids, counts)`` batches of similar counts: up to ``size`` ratings, or one id."""
        counts = np.diff(self.starts, append=len(self.stars))
        buckets = (np.log(counts) / np.log(_TILE_RATIO)).astype(np.uint8)
        order = buckets.argsort(kind="stable")
        for bucket in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            step = max(size // counts[bucket].max(), 1)
            for ids in np.split(bucket, range(step, len(bucket), step)):
                yield ids, counts[ids]


class Mailbox:
    """Message buffer for one block. Unconsumed and newly posted messages enter the next shuffle."""

    def __init__(self, block_id: int, rows: pa.Table):
        self.number = block_id
        self.rows = rows

    @classmethod
    def of(cls, messages: pa.Table) -> Mailbox:
        """Create a mailbox from ``messages``, which must all be addressed to the same block."""
        return cls(messages["block"][0].as_py(), messages.cast(MESSAGE_SCHEMA))

    def has(self, kind: str) -> bool:
        """Return whether the mailbox contains a message of the given kind."""
        return pc.any(pc.equal(self.rows["kind"], kind)).as_py()

    def take(self, kind: str) -> pa.Table:
        """Remove and return the messages of the given kind, sorted by sender for determinism."""
        kinds, senders = (self.rows[name].to_pylist() for name in ("kind", "sender"))
        matches = [row for row, row_kind in enumerate(kinds) if row_kind == kind]
        # Slicing is zero-copy, whereas filtering or sorting would copy the payloads.
        taken = [
            self.rows.slice(row, 1) for row in sorted(matches, key=senders.__getitem__)
        ]
        gaps = pairwise([-1, *matches, len(kinds)])
        rest = [
            self.rows[lower + 1 : upper] for lower, upper in gaps if upper > lower + 1
        ]
        taken, self.rows = (
            pa.concat_tables(t or [MESSAGE_SCHEMA.empty_table()]) for t in (taken, rest)
        )
        return taken

    def take_bytes(self, kind: str) -> bytes:
        """Remove the messages of the given kind and return their concatenated payloads."""
        return b"".join(payload.as_buffer() for payload in self.take(kind)["payload"])

    def take_block(self) -> RatingBlock:
        """Remove and deserialize the rating block."""
        return RatingBlock(**pickle.loads(self.take_bytes("ratings")))

    def post(
        self, kind: str, targets: Sequence[int] | None = None, **columns: Sequence
    ) -> None:
        """Append one message per block in ``targets``, which defaults to this block."""
        targets = [self.number] if targets is None else targets
        values = {
            "block": targets,
            "kind": [kind] * len(targets),
            "sender": [self.number] * len(targets),
            **columns,
        }
        nulls = dict.fromkeys(MESSAGE_SCHEMA.names, [None] * len(targets))
        self.rows = pa.concat_tables(
            [self.rows, pa.table(nulls | values, schema=MESSAGE_SCHEMA)]
        )

    def take_terms(self, kind: str, block: RatingBlock) -> np.ndarray:
        """Remove and return this block's stored terms as a matrix with one row per id."""
        return (
            np.frombuffer(self.take_bytes(kind), _TERM_DTYPE)
            .reshape(len(block.starts), -1)
            .copy()
        )

    def keep_terms(self, kind: str, terms: np.ndarray) -> None:
        """Store terms for a later step on this block."""
        self.post(kind, payload=[terms.astype(_TERM_DTYPE).tobytes()])


def _hash_ids(ids: Sequence[str], seed: int) -> np.ndarray:
    key = f"{seed % 2**64:016x}"
    return pd.util.hash_array(
        np.array(ids, dtype=object), hash_key=key, categorize=False
    )


def _ranks(values: pa.ChunkedArray) -> np.ndarray:
    ranks = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int32) - 1
    pa.default_memory_pool().release_unused()
    return ranks


def _sorted_unique(numbers: np.ndarray) -> np.ndarray:
    """Sort ``numbers`` in place and return the distinct values."""
    numbers.sort()
    return numbers[np.append(True, numbers[1:] != numbers[:-1])]


def _take_strings(values: pa.ChunkedArray, rows: np.ndarray) -> list[str]:
    """Select ``rows`` chunk by chunk, because ``take`` would first concatenate all chunks."""
    result, start = np.empty(len(rows), object), 0
    for chunk in values.chunks:
        in_chunk = np.flatnonzero((rows >= start) & (rows < start + len(chunk)))
        result[in_chunk] = chunk.take(rows[in_chunk] - start).to_numpy(
            zero_copy_only=False
        )
        start += len(chunk)
    return result.tolist()


def _init_random_terms(ids: list[str], settings: FactorSettings) -> np.ndarray:
    """Return zero biases and uniform random factors that depend only on the id and the seed."""
    hashes = _hash_ids(ids, settings.seed)
    terms = np.zeros((len(ids), settings.n_factors + 1))
    for column in range(1, terms.shape[1]):
        uniform = pd.util.hash_array(hashes + np.uint64(column)) / 2.0**64
        terms[:, column] = (uniform - 0.5) * np.sqrt(12) * _INIT_SCALE
    return terms


def pack(ratings: pa.Table) -> list[pa.RecordBatch]:
    """Serialize one block's rows into a ``ratings`` message and an ``ids`` message."""
    id_ranks = _ranks(ratings["id"])
    partner_ranks = _ranks(ratings["partner"])
    # A fixed summation order keeps the fit deterministic.
    order = np.lexsort((ratings["line_no"].to_numpy(), id_ranks))
    starts = np.flatnonzero(np.diff(id_ranks[order], prepend=-1))
    ids = _take_strings(ratings["id"], order[starts])
    split = np.flatnonzero(ratings["split"].to_numpy()[order[starts]])
    prefix = ratings["partner_block"].to_numpy().astype(np.int64) << 32
    partner_rows = (
        _sorted_unique(prefix | partner_ranks)
        .searchsorted(prefix | partner_ranks)
        .astype(np.int32)
    )
    routes = _sorted_unique(prefix | id_ranks)
    del prefix, id_ranks, partner_ranks
    readers, route_starts = np.unique(routes >> 32, return_index=True)
    block = RatingBlock(
        starts=starts,
        rated=partner_rows[order],
        stars=ratings["stars"].to_numpy()[order],
        folds=ratings["fold"].to_numpy()[order],
        split=split,
        split_ids=[ids[row] for row in split],
        readers=readers,
        route_starts=route_starts,
        routes=routes.astype(np.int32),
    )
    box = Mailbox(ratings["block"][0].as_py(), MESSAGE_SCHEMA.empty_table())
    box.post("ratings", payload=[pickle.dumps(vars(block))])
    box.post("ids", payload=[pickle.dumps(ids)])
    return box.rows.to_batches()


def first_terms(
    id_messages: Iterator[pa.RecordBatch], side: str, problems: Sequence[ModelSpec]
) -> Iterator[pa.RecordBatch]:
    """Yield one message per block containing the initial terms for its ids."""
    for batch in id_messages:
        for block_id, payload in zip(batch["block"], batch["payload"]):
            box = Mailbox(block_id.as_py(), MESSAGE_SCHEMA.empty_table())
            ids = pickle.loads(payload.as_py())
            box.keep_terms(
                side, np.hstack([_init_random_terms(ids, s.settings) for s in problems])
            )
            yield from box.rows.to_batches()


def solve_ridge(moments: np.ndarray, penalty: float | np.ndarray) -> np.ndarray:
    """Solve each id's ridge regression from its moments. Ids without ratings get zeros.

    The systems are tiny, so vectorized Gaussian elimination is faster than one solver call per id.
    They are positive definite, so no pivoting is needed and only the upper triangle is used.
    """
    system = moments.transpose(1, 2, 0).copy()
    size = len(system)
    system[range(size), range(size)] += penalty * np.maximum(system[0, 0], 1)
    for i in range(size):
        scaled = system[i, i + 1 :] / system[i, i]
        for j in range(i + 1, size):
            system[j, j:] -= system[i, j] * scaled[j - i - 1 :]
        system[i, i + 1 :] = scaled
    terms = system[:, -1]
    for i in reversed(range(size)):
        terms[:i] -= system[:i, i] * terms[i]
    return terms.T


class _MomentAggregator:
    """Aggregates a block's ratings by id for several models with the same number of factors.

    A tile has one column per (id, model), and row k holds each id's k-th rating. This vectorizes
    the sums across whole rows; summing one id at a time would be dominated by per-id overhead.
    """

    def __init__(
        self, block: RatingBlock, problems: Sequence[ModelSpec], partners: np.ndarray
    ):
        self._block = block
        self._partners = np.ascontiguousarray(partners)
        self._means = np.array([spec.global_mean for spec in problems])
        self._penalties = np.array([spec.settings.penalty for spec in problems])
        self._held_out = np.array([spec.held_out_fold for spec in problems], np.int32)
        self.tile_ratings = max(_TILE_VALUES // len(problems), 1)
        # Per model: regularized loss, then training and held-out squared error after clipping.
        self.errors = np.zeros((len(problems), 3))

    def moments(
        self, ids: np.ndarray, counts: np.ndarray, terms: np.ndarray | None
    ) -> np.ndarray:
        """Return moments per id and model. If ``terms`` is given, also accumulate ``errors``."""
        block = self._block
        n_models = len(self._means)
        max_count = counts.max()
        size = self._partners.shape[1] // n_models
        means = np.tile(self._means, len(ids))
        held_out_folds = np.tile(self._held_out, len(ids))
        moments = np.zeros((size, size + 1, len(means)))
        for start in range(0, max_count, self.tile_ratings):
            offsets = np.arange(start, min(start + self.tile_ratings, max_count))[
                :, None
            ]
            rows = block.starts[ids] + np.minimum(offsets, counts - 1)
            is_rating, folds, stars = (
                values.repeat(n_models, axis=1)
                for values in (
                    offsets < counts,
                    block.folds.take(rows),
                    block.stars.take(rows),
                )
            )
            is_train = is_rating & (folds != held_out_folds)
            partner_terms = self._partners.take(block.rated.take(rows), axis=0)
            columns = np.empty((size + 1, *is_train.shape))
            columns[:-1] = partner_terms.reshape(*is_train.shape, size).transpose(
                2, 0, 1
            )
            np.subtract(stars - means, columns[0], out=columns[-1])
            if terms is not None:
                self._measure(terms, columns, stars, is_train, is_rating & ~is_train)
            columns[0] = is_train
            columns[1:] *= columns[0]
            for i in range(size):
                moments[i, i:] += np.einsum("rc,jrc->jc", columns[i], columns[i:])
        return moments.transpose(2, 0, 1)

    def _measure(
        self,
        terms: np.ndarray,
        columns: np.ndarray,
        stars: np.ndarray,
        is_train: np.ndarray,
        is_held_out: np.ndarray,
    ) -> None:
        """Accumulate one tile's errors. ``columns`` holds the partner terms followed by y."""
        id_terms = np.ascontiguousarray(terms.T, float)
        partners = columns[:-1]
        error = (
            columns[-1]
            - id_terms[0]
            - np.einsum("jc,jrc->rc", id_terms[1:], partners[1:])
        )
        clipped_sq_error = np.square(stars - (stars - error).clip(MIN_STARS, MAX_STARS))
        sq_norm = np.einsum("jrc,jrc->rc", partners, partners) + np.einsum(
            "jc,jc->c", id_terms, id_terms
        )
        loss = (
            error * error
            + np.tile(self._penalties, len(terms) // len(self.errors)) * sq_norm
        )
        for sums, values, mask in zip(
            self.errors.T,
            (loss, clipped_sq_error, clipped_sq_error),
            (is_train, is_train, is_held_out),
        ):
            sums += (
                np.einsum("rc,rc->c", values, mask).reshape(-1, len(sums)).sum(axis=0)
            )


@dataclass(frozen=True)
class SideUpdate:
    """The steps that update one side's terms in pass ``pass_no`` (1-based)."""

    side: str
    pass_no: int
    problems: Sequence[ModelSpec]

    def _moved(
        self, terms: np.ndarray, moments: np.ndarray, problems: Sequence[ModelSpec]
    ) -> np.ndarray:
        """Return the updated ``terms``, with one row per id and model."""
        settings = [
            (spec.settings.penalty, spec.settings.relaxation) for spec in problems
        ]
        penalty, relaxation = np.tile(
            np.transpose(settings), len(terms) // len(problems)
        )
        step = solve_ridge(moments, penalty).T - terms.T
        return (terms.T + (relaxation * step if self.pass_no > 1 else step)).T

    def solve(self, box: Mailbox, block: RatingBlock, n_blocks: int) -> None:
        """Update the block's terms and send the partial moments of its split ids to every block.

        Businesses are updated first in each pass, so they also report the previous pass's errors.
        """
        report_errors = self.side == "business" and self.pass_no > 1
        terms = box.take_terms(self.side, block)
        partner_terms = np.frombuffer(box.take_bytes("partners"), _TERM_DTYPE).reshape(
            -1, terms.shape[1]
        )
        old_split_terms = terms[block.split]
        partials = []
        errors = []
        stop = 0
        split_index = np.full(len(terms), -1, np.int32)
        split_index[block.split] = range(len(block.split))
        for size, specs in groupby(
            self.problems, lambda spec: spec.settings.n_factors + 1
        ):
            specs = list(specs)
            columns = slice(stop, stop := stop + size * len(specs))
            aggregator = _MomentAggregator(block, specs, partner_terms[:, columns])
            partial = np.zeros((len(block.split), len(specs), size, size + 1))
            for ids, counts in block.tiles(aggregator.tile_ratings):
                tile_terms = terms[ids, columns].reshape(-1, size)
                moments = aggregator.moments(
                    ids, counts, tile_terms if report_errors else None
                )
                terms[ids, columns] = self._moved(tile_terms, moments, specs).reshape(
                    len(ids), -1
                )
                is_split = split_index[ids] >= 0
                partial[split_index[ids[is_split]]] = moments.reshape(
                    -1, *partial.shape[1:]
                )[is_split]
            partials.append(partial.reshape(-1, len(specs) * size * (size + 1)))
            errors.extend(aggregator.errors.ravel())
        box.keep_terms(self.side, terms)
        if report_errors:
            box.post("errors", pass_no=[self.pass_no - 1], errors=[errors])
        if block.split_ids:
            _send_partial_moments(
                box, block, old_split_terms, np.hstack(partials), n_blocks
            )

    def solve_split(self, box: Mailbox) -> None:
        """Solve the split ids from their partial moments and overwrite their stale terms.

        Every block sums the same partial moments in the same order, so all get identical results.
        """
        received = box.take("share").to_pydict()
        partials = dict(zip(received["sender"], map(pickle.loads, received["payload"])))
        if not partials:
            return
        ids, old_terms, partial_moments, local_rows, sent_rows = map(
            np.concatenate, zip(*partials.values())
        )
        senders = np.repeat(
            list(partials), [len(partial[0]) for partial in partials.values()]
        )
        _, first_rows, inverse = np.unique(ids, return_index=True, return_inverse=True)
        solved = old_terms[first_rows]
        totals = np.zeros((len(first_rows), partial_moments.shape[1]))
        np.add.at(totals, inverse, partial_moments)
        for spec, columns in term_columns(self.problems).items():
            size = len(columns)
            moments, totals = np.hsplit(totals, [size * (size + 1)])
            solved[:, columns] = self._moved(
                solved[:, columns], moments.reshape(-1, size, size + 1), [spec]
            )

        def replace_stale_terms(kind: str, rows: np.ndarray) -> None:
            messages = box.take(kind)
            payloads = list(map(bytearray, messages["payload"].to_pylist()))
            for sender, payload in zip(messages["sender"].to_pylist(), payloads):
                is_stale = (senders == sender) & (rows >= 0)
                terms = np.frombuffer(payload, _TERM_DTYPE).reshape(-1, solved.shape[1])
                terms[rows[is_stale]] = solved[inverse[is_stale]]
            if payloads:
                box.post(kind, payload=[b"".join(payloads)])

        replace_stale_terms(self.side, local_rows)
        replace_stale_terms("partners", sent_rows)


def _send_partial_moments(
    box: Mailbox,
    block: RatingBlock,
    terms: np.ndarray,
    moments: np.ndarray,
    n_blocks: int,
) -> None:
    """Send every block the split ids' terms, partial moments, and local and route row indices."""
    sent_rows = np.full((n_blocks, len(block.split)), -1)
    for reader, segment in zip(
        block.readers, np.split(block.routes, block.route_starts[1:])
    ):
        rows = segment.searchsorted(block.split).clip(max=len(segment) - 1)
        sent_rows[reader] = np.where(segment[rows] == block.split, rows, -1)
    common_fields = np.array(block.split_ids, object), terms, moments, block.split
    payloads = [pickle.dumps((*common_fields, rows)) for rows in sent_rows]
    box.post("share", list(range(n_blocks)), payload=payloads)


def send_terms(box: Mailbox, block: RatingBlock, side: str) -> None:
    """Send each opposite-side block the terms that its ratings reference."""
    terms = box.take_terms(side, block)
    box.keep_terms(side, terms)
    segments = np.split(terms.take(block.routes, axis=0), block.route_starts[1:])
    box.post(
        "partners", block.readers, payload=[segment.tobytes() for segment in segments]
    )


def keep_measured_terms(box: Mailbox, block: RatingBlock) -> None:
    """Snapshot the business terms before the next update evaluates and overwrites them."""
    terms = box.take_terms("business", block)
    box.keep_terms("business", terms)
    box.keep_terms("measured", terms)


def drop_problems(
    box: Mailbox, before: Sequence[ModelSpec], after: Sequence[ModelSpec]
) -> None:
    """Drop the stored terms of models that are in ``before`` but not in ``after``."""
    columns = term_columns(before)
    width = sum(map(len, columns.values()))
    active_cols = np.concatenate([columns[s] for s in after])
    for side in SIDE_KEYS:
        if payload := box.take_bytes(side):
            box.keep_terms(
                side,
                np.frombuffer(payload, _TERM_DTYPE).reshape(-1, width)[:, active_cols],
            )


def unpack(
    messages: pa.Table,
    kind: str,
    problems: Sequence[ModelSpec],
    selected: Sequence[ModelSpec],
) -> pa.Table:
    """Return one row per ``id`` with each ``selected`` model's training rating count and terms."""
    box = Mailbox.of(messages)
    block = box.take_block()
    data = {"id": pickle.loads(box.take_bytes("ids"))}
    terms = box.take_terms(kind, block)
    columns = term_columns(problems)
    for spec in selected:
        is_train = (block.folds != spec.held_out_fold).astype(np.int64)
        data[spec.count_name] = np.add.reduceat(is_train, block.starts)
    for spec in selected:
        data.update(zip(spec.term_names, terms.T[columns[spec]]))
    return pa.table(data)
