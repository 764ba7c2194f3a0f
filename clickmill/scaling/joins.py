"""Many-to-one joins that stay balanced when the join keys are skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from clickmill.session import materialize

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 250_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

# More salts than this would only replicate a lookup row to tasks that already have it.
_MAX_SALTS = 100_000

_BYTES_PER_FIELD = 16


def _fixed_row_bytes(df: DataFrame) -> int:
    return _BYTES_PER_FIELD * (len(df.columns) + 1)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate an upper bound on the in-memory size of ``df`` by scanning all of its rows."""
    row_bytes = F.lit(_fixed_row_bytes(df))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            row_bytes += (
                F.coalesce(F.array_size(field.name), F.lit(0)) * _BYTES_PER_FIELD
            )
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name}")
    return df.agg(F.sum(row_bytes)).collect()[0][0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. This scans it once."""
    return estimate_size_bytes(df) <= BROADCAST_BYTES


def numeric_rows_fit_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Like :func:`fits_broadcast`, but sizes an all-numeric DataFrame from ``max_rows`` without a scan."""
    all_numeric = all(isinstance(field.dataType, NumericType) for field in df.schema)
    return all_numeric and max_rows * _fixed_row_bytes(df) <= BROADCAST_BYTES


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal. Key columns come from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``batch`` without shuffling ``rows``. May return false positives.

    Use this on a large table before joining a batch to it. If the batch's key hashes are too
    large to broadcast, ``rows`` is returned unfiltered.
    """
    key_hash = F.xxhash64(*keys)
    batch_hashes = batch.select(key_hash.alias("_wanted_hash")).distinct()
    if not fits_broadcast(batch_hashes):
        return rows
    return rows.join(
        F.broadcast(batch_hashes), key_hash == F.col("_wanted_hash"), "semi"
    )


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Find keys with too many rows for one task, and map each key's hash to the salt count it needs."""
    top_keys = (
        facts.groupBy(F.xxhash64(*keys).alias("key_hash"))
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("salts"))
        .filter(F.col("salts") > 1)
        .orderBy(F.desc("salts"), "key_hash")
        .limit(MAX_HOT_KEYS)
    )
    return {
        key_hash: min(n_salts, _MAX_SALTS) for key_hash, n_salts in top_keys.collect()
    }


def is_listed_hot(keys: Sequence[str], hot: Mapping[int, int]) -> Column:
    """Match the keys in a :func:`find_hot_keys` result, or all keys if it reached ``MAX_HOT_KEYS``."""
    return (
        F.lit(True) if len(hot) == MAX_HOT_KEYS else F.xxhash64(*keys).isin(list(hot))
    )


def may_be_hot(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Match every key with too many rows for one task. False positives are possible."""
    return is_listed_hot(keys, find_hot_keys(facts, keys))


def _salt_count(keys: Sequence[str], hot: Mapping[int, int]) -> Column:
    key_hash = F.xxhash64(*keys)
    salt_counts = F.map_from_arrays(F.lit(list(hot)), F.lit(list(hot.values())))
    return F.when(key_hash.isin(list(hot)), salt_counts[key_hash]).otherwise(1)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Shuffle-join ``lookup`` onto ``facts``, salting each hot key to spread it over many tasks.

    The salt is a hash of the whole fact row, so aggregate identical rows first. Only lookup rows
    for hot keys are replicated. Join keys must have the same types on both sides, null keys match
    each other, and ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

    The keys of ``facts`` are counted eagerly unless a :func:`find_hot_keys` result is passed as ``hot``.
    Iterative jobs should compute it before the loop, and streaming jobs from historical data.
    """
    hot = find_hot_keys(facts, keys) if hot is None else hot
    if not hot:
        return join_null_safe(facts, lookup, keys, how)
    n_salts = _salt_count(keys, hot)
    # Derive the salt from the row's content so a retried task sends the row to the same partition.
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(*facts.columns), n_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_null_safe(salted_facts, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Broadcast-join a small ``lookup`` to avoid shuffling ``facts``, or fall back to :func:`salted_join`.

    The lookup is materialized and sized eagerly, and broadcast only if it fits in ``BROADCAST_BYTES``.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return join_null_safe(facts, F.broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how, hot)
