"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

# Maximum number of 64-bit words in a Bloom filter, which caps its broadcast size regardless of the data.
_BLOOM_FILTER_WORDS = 2**20
# Bits that each key sets in its word. Four minimizes the false positive rate at about ten keys per word.
_BITS_PER_KEY = 4


def _key_hash_sql(df: DataFrame, on: Sequence[str], prefix: str = "") -> str:
    """Return SQL that hashes the join key, cast to its types in ``df`` so that equal values get equal hashes."""
    types = dict(df.dtypes)
    return f"xxhash64({', '.join(f'try_cast({prefix}{name} AS {types[name]})' for name in on)})"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    spread_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup_df`` that has few rows per key.

    No broadcast hint is used. Adaptive query execution broadcasts a side whose measured size is small, and
    otherwise splits skewed partitions. It can only do so if both sides come directly from a shuffle, which is
    not the case for a table just grouped by the join key. Also joining on the key's hash gives each side its
    own shuffle, and lets the join sort by one integer instead of several strings.

    If the join key is often null, ``spread_nulls_by`` names the columns used to distribute those rows, which
    never match, across all partitions.
    """
    row_hash = f"xxhash64({', '.join(on)})"
    if spread_nulls_by:
        has_null = " OR ".join(f"{name} IS NULL" for name in on)
        row_hash = f"IF({has_null}, xxhash64({', '.join(spread_nulls_by)}), {row_hash})"

    key_aliases = {name: f"_lookup_{name}" for name in on}
    equality_op = "<=>" if nulls_match else "="
    conditions = [f"{row_hash} = {_key_hash_sql(df, on, '_lookup_')}"]
    conditions += [
        f"{name} {equality_op} {alias}" for name, alias in key_aliases.items()
    ]
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*key_aliases.values())


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` on a materialized ``df``, salted on column ``by`` to spread skewed keys across all partitions.

    A ``lookup_df`` row is replicated only for the salts that occur with its key, so other keys add little overhead.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(xxhash64(by), lit(num_salts)))
    replicated_df = lookup(
        salted_df.select(*on, "_salt").distinct(), lookup_df, on, "inner"
    )
    return lookup(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def _bloom_mask_sql(key_hash: str) -> str:
    """Return SQL for a key's bitmask within its word. A shift uses only the lowest six bits of the shift amount."""
    return " | ".join(
        f"(1L << int({key_hash} >> {58 - 6 * i}))" for i in range(_BITS_PER_KEY)
    )


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter from ``keys_df``, returning its words and the join condition that tests membership.

    The low bits of a key's hash select a word, and groups of six high bits select the bits within it. All of a
    key's bits are in one word, so testing a row takes a single lookup.
    """
    row_hash = f"xxhash64({', '.join(on)})"
    index_mask = f"& {_BLOOM_FILTER_WORDS - 1}"
    hashed_df = keys_df.selectExpr(f"{_key_hash_sql(df, on)} AS _hash")
    bloom_df = hashed_df.groupBy(expr(f"_hash {index_mask} AS _word")).agg(
        expr(f"bit_or({_bloom_mask_sql('_hash')}) AS _bits")
    )
    return broadcast(bloom_df), expr(
        f"({row_hash} {index_mask}) = _word AND (~_bits & ({_bloom_mask_sql(row_hash)})) = 0"
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Use it before a selective join on a large table. The keys in ``keys_df`` are added to an 8 MB Bloom filter.
    The false positive rate is 0.03% at one million keys and 5% at ten million; beyond about fifty million, most
    rows pass and the join does the filtering.
    """
    return df.join(*_build_bloom_filter(df, keys_df, on), "left_semi")


def bloom_split(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass ``bloom_prefilter`` and rows whose keys are definitely not in ``keys_df``."""
    bloom_df, might_contain = _build_bloom_filter(df, keys_df, on)
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def _will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def exclude_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join a materialized ``df`` against a much smaller ``keys_df``.

    If there are too many keys to broadcast, only the rows that might match are shuffled. The rest bypass the
    join, at the cost of a second scan.
    """
    keys_df = keys_df.select(*on)
    if _will_be_broadcast(keys_df):
        return lookup(df, keys_df, on, "left_anti")
    candidates_df, unmatched_df = bloom_split(df, keys_df, on)
    return unmatched_df.union(lookup(candidates_df, keys_df, on, "left_anti"))


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti-join ``df`` against a much larger ``existing_df``, shuffling only a small share of the existing keys."""
    keys_df = existing_df.select(*on)
    return lookup(
        df,
        keys_df if _will_be_broadcast(keys_df) else bloom_prefilter(keys_df, df, on),
        on,
        "left_anti",
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key is in ``other_df``, which may contain duplicate keys."""
    return lookup(
        df, other_df.select(*on).distinct(), on, "left_semi", nulls_match=nulls_match
    )


def anti_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other_df``."""
    return lookup(df, other_df.select(*on).distinct(), on, "left_anti")
