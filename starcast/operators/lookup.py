"""Skew-resistant joins from fact tables to dimension tables.

A dimension that is known to be small is broadcast. Otherwise both sides are shuffled and hot keys
are salted: each hot key's fact rows are spread over a number of tasks proportional to their count,
and the matching dimension rows are replicated to each of those tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    xxhash64,
)

from starcast.cluster import fits_broadcast, materialize, estimate_source_bytes

# A key with more fact rows than this is a hot key.
HOT_KEY_ROWS = 100_000
# Fact inputs up to this size fit easily in one task, so hot key detection is skipped.
SMALL_INPUT_BYTES = 8 << 20
# Caps the broadcast hot key table at 12 MB. Any key past the limit has under a millionth of the
# fact rows, far less than one task's share, and is joined without salting.
MAX_SALTED_KEYS = 1_000_000
# Maximum replication factor for a dimension row.
MAX_SALTS = 100_000
# Maximum size of a broadcast Bloom filter, in 64-bit words. Saturation only adds false positives.
SIEVE_WORDS = 1 << 19

JoinKey = str | Sequence[str]
# The ``_hash`` and ``_n_salts`` of each hot key, or None if there are no hot keys.
HotKeys = DataFrame | None


def _key_columns(key: JoinKey) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)


def _compute_salt_counts(loads_df: DataFrame) -> HotKeys:
    """Return the salt count for each hot key in ``(_hash, load)`` rows. Hashes may repeat."""
    hot_df = loads_df.filter(col("load") > HOT_KEY_ROWS)
    if hot_df.isEmpty():
        return None
    n_salts_sql = (
        f"int(least(ceil(2 * max(load) / {HOT_KEY_ROWS}), {MAX_SALTS})) AS _n_salts"
    )
    salt_counts_df = hot_df.groupBy("_hash").agg(expr(n_salts_sql))
    return materialize(salt_counts_df.orderBy(desc("_n_salts")).limit(MAX_SALTED_KEYS))


def get_hot_keys(loads_df: DataFrame, key: JoinKey, load_col: str) -> HotKeys:
    """Return the hot values of ``key`` from a materialized table with row counts in ``load_col``."""
    return _compute_salt_counts(
        loads_df.select(xxhash64(*_key_columns(key)), load_col).toDF("_hash", "load")
    )


def _find_hot_keys(
    fact_df: DataFrame, keys: list[tuple[str, ...]]
) -> dict[tuple, HotKeys]:
    """Find the hot values of every join key in a single scan."""
    if not keys or estimate_source_bytes(fact_df) <= SMALL_INPUT_BYTES:
        return dict.fromkeys(keys)
    hashes_df = fact_df.select(posexplode(array(*(xxhash64(*key) for key in keys))))
    loads_df = hashes_df.groupBy("pos", "col").count().toDF("key_no", "_hash", "load")
    hot_df = materialize(loads_df.filter(col("load") > HOT_KEY_ROWS))
    return {
        key: _compute_salt_counts(hot_df.filter(f"key_no = {i}"))
        for i, key in enumerate(keys)
    }


def _row_hash(rows: DataFrame) -> Column:
    """Return a deterministic row hash, so a retried task sends each row to the same partition."""
    hash_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "bigint", "int")
    ]
    return xxhash64(*hash_cols)


def _add_salt(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: tuple[str, ...],
    hot_keys: DataFrame,
    spread: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides: one salt per fact row, with dimension rows replicated per salt."""

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = rows.join(
            broadcast(hot_keys), xxhash64(*key) == col("_hash"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop(*hot_keys.columns)

    n_salts = coalesce("_n_salts", lit(1))
    return (
        with_salt(fact_df, pmod(spread, n_salts).cast("int")),
        with_salt(dim_df, explode(sequence(lit(0), n_salts - 1))),
    )


def prune_dimension(dim_df: DataFrame, fact_df: DataFrame, key: str) -> DataFrame:
    """Filter a large dimension to the keys of a small fact table, to avoid shuffling unused rows."""
    if fits_broadcast(dim_df) or not fits_broadcast(fact_df):
        return dim_df
    return dim_df.join(broadcast(fact_df.select(key)), key, "semi")


def bloom_filter_rows(rows: DataFrame, key: JoinKey, hashes_df: DataFrame) -> DataFrame:
    """Keep the rows whose key's ``xxhash64`` is in ``hashes_df``, plus some false positives.

    Applies a Bloom filter without shuffling ``rows``. Use it as a pre-filter for a selective join
    or aggregation.
    """
    word_idx = pmod(shiftright("_hash", 12), SIEVE_WORDS)
    bitmask = expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
    )
    bloom_df = (
        hashes_df.toDF("_hash")
        .groupBy(word_idx.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_idx == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    hashed_df = rows.withColumn("_hash", xxhash64(*_key_columns(key)))
    return hashed_df.join(broadcast(bloom_df), might_contain, "semi").drop("_hash")


def join_dimensions(
    fact_df: DataFrame,
    *dimensions: tuple[DataFrame, JoinKey] | tuple[DataFrame, JoinKey, HotKeys | str],
    how: str = "left",
) -> DataFrame:
    """Join ``fact_df`` to each ``(dimension, key)`` in order; ``how`` is ``left`` or ``inner``.

    Join keys must have the same name and type in ``fact_df`` and the dimension. An optional third
    item is a skew hint that avoids scanning ``fact_df`` for hot keys: either the precomputed hot
    keys, or the name of a dimension column with each key's fact row count. The columns of
    ``fact_df`` come first in the result.
    """
    join_specs, hot_keys = [], {}
    for dim_df, key, *skew_hint in dimensions:
        key, can_broadcast = _key_columns(key), fits_broadcast(dim_df)
        join_specs.append((dim_df, key, can_broadcast))
        if skew_hint and not can_broadcast:
            hot_keys[key] = (
                get_hot_keys(dim_df, key, *skew_hint)
                if isinstance(skew_hint[0], str)
                else skew_hint[0]
            )
    keys_to_scan = dict.fromkeys(
        key
        for _, key, can_broadcast in join_specs
        if not can_broadcast and key not in hot_keys
    )
    hot_keys |= _find_hot_keys(fact_df, list(keys_to_scan))
    joined_df, salted_key = fact_df, None
    for dim_df, key, can_broadcast in join_specs:
        if can_broadcast:
            joined_df = joined_df.join(broadcast(dim_df), list(key), how)
        elif hot_keys[key] is not None:
            salted_fact_df, salted_dim_df = _add_salt(
                joined_df, dim_df, key, hot_keys[key], _row_hash(fact_df)
            )
            # Reuse the salt for consecutive joins on the same key to avoid reshuffling the facts.
            joined_df = (joined_df if key == salted_key else salted_fact_df).join(
                salted_dim_df, [*key, "_salt"], how
            )
            salted_key = key
        else:
            joined_df = joined_df.join(dim_df, list(key), how)
    output_cols = [name for name in joined_df.columns if name != "_salt"]
    return joined_df.selectExpr(*dict.fromkeys([*fact_df.columns, *output_cols]))
