"""Skew-resistant dimension and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedgauge.operators.ordering import sort_into_slices, with_previous
from feedgauge.runtime import materialize

BROADCAST_BYTES_KEY = "spark.feedgauge.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_HOT_KEYS = 1000
_ROWS_PER_SALT = 1000
_MAX_SALTS = 2048


class Dimension:
    """A dimension table with a flat schema and one row per key, materialised and sized once.

    It is broadcast if its estimated size is within ``spark.feedgauge.broadcastBytes``. Otherwise
    both sides are shuffled, and hot keys are salted to spread their fact rows across tasks.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = materialize(rows)
        self._keys = list(keys)
        broadcast_threshold = rows.sparkSession.conf.get(
            BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
        self.is_small = _estimate_size_bytes(self._rows) <= int(broadcast_threshold)

    def attach(
        self, fact_df: DataFrame, spread_by: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``fact_df`` to this dimension.

        The ``spread_by`` columns are hashed into the salt, so they should distinguish fact rows
        that share a join key.
        """
        if self.is_small:
            return fact_df.join(broadcast(self._rows), self._keys, how)
        return _salted_join(fact_df, self._rows, self._keys, spread_by, how)


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``fact_df`` to a single-use ``Dimension`` built from ``dimension_df``."""
    return Dimension(dimension_df, keys).attach(fact_df, spread_by, how)


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    event_time: str,
    state_time: str,
    event_id: str,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time.

    ``states_df`` must have one row per key and time, with no nulls in either. Unmatched events
    get nulls. The inputs are unioned into one timeline and the states are forward-filled, so an
    event is never paired with more than one state.
    """
    state_cols = [column for column in states_df.columns if column not in keys]
    timeline_df = events_df.withColumn("_time", col(event_time)).unionByName(
        states_df.select(
            *keys, col(state_time).alias("_time"), struct(*state_cols).alias("_state")
        ),
        allowMissingColumns=True,
    )
    # States have a null event ID and nulls sort first, so they precede events with the same time.
    sorted_df = sort_into_slices(timeline_df, keys, ["_time", event_id])
    filled_df = with_previous(sorted_df, keys, "_latest", col("_state"))
    return filled_df.filter(col("_state").isNull()).select(
        *events_df.columns, "_latest.*"
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    row_size = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_size += coalesce(octet_length(name), lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0


def _salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    skewed_keys_df = (
        fact_df.groupBy(*keys).count().filter(col("count") > _ROWS_PER_SALT)
    )
    top_keys_df = skewed_keys_df.orderBy(desc("count")).limit(_HOT_KEYS)
    required_salts = least(ceil(col("count") / _ROWS_PER_SALT), lit(_MAX_SALTS))
    hot_keys_df = broadcast(
        materialize(top_keys_df.select(*keys, required_salts.alias("_salts")))
    )

    n_salts = coalesce("_salts", lit(1))
    # Null join keys never match, so those rows can be spread across the full salt range.
    has_null_key = array_contains(array(*(col(key).isNull() for key in keys)), True)
    salt = pmod(xxhash64(*spread_by), when(has_null_key, _MAX_SALTS).otherwise(n_salts))
    all_salts = explode(sequence(lit(0), n_salts - 1))

    salted_fact_df = (
        fact_df.join(hot_keys_df, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_dimension_df = (
        dimension_df.join(hot_keys_df, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted_fact_df.join(replicated_dimension_df, [*keys, "_salt"], how).drop(
        "_salt"
    )
