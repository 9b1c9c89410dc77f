"""Deterministic pseudorandom values computed by hashing a row's key.

Unlike `rand`, they are stable across task retries and do not depend on row order or partitioning.
Different salts produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pricewright.functions.literals import sql_string

DEFAULT_SEED = 42


def _seeded_hash_sql(key: str, salt: str, seed: int) -> str:
    return f"xxhash64({seed}L, {sql_string(salt)}, {key})"


def draw(key: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform 64-bit integer. The hash is one-to-one on integer keys, so they never collide."""
    return expr(_seeded_hash_sql(key, salt, seed))


def uniform(key: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform double in [0, 1)."""
    return expr(
        f"shiftrightunsigned({_seeded_hash_sql(key, salt, seed)}, 11) / {2**53}D"
    )
