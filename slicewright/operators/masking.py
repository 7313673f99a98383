"""Copies of tables for testing, with identifiers replaced and revealing text emptied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HALF = 31  # identifiers are mixed as two halves of so many bits
LIMIT = 1 << (2 * HALF - 1)  # identifiers lie between -LIMIT and LIMIT, surrogates above
ROUNDS = 6


def surrogate(identifier: str, secret: str) -> Column:
    """A number in place of an identifier, which nobody can work out without the secret.

    A Feistel network, whose rounds are keyed hashes, deals the possible identifiers over
    as many numbers from ``LIMIT`` on.  So different identifiers never get the same
    surrogate, no surrogate is an identifier, and the same secret always gives the same
    ones, without a table of pairs to keep.  NULL stays NULL; an identifier
    beyond the limit is an error.  The secret is part of the query plan, so Spark's event
    logs need the protection that it needs itself.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    given, low = F.col(identifier).cast("long"), F.lit((1 << HALF) - 1)

    def mixed(halves: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(secret), number, halves.right), 256)
        drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").bitwiseAND(low)
        return F.struct(halves.right.alias("left"), halves.left.bitwiseXOR(drawn).alias("right"))

    shifted = given + F.lit(LIMIT)
    halves = F.struct(F.shiftright(shifted, HALF).alias("left"), shifted.bitwiseAND(low).alias("right"))
    result = F.aggregate(F.array(*map(F.lit, range(ROUNDS))), halves, mixed,
                         lambda halves: F.shiftleft(halves.left, HALF) + halves.right + F.lit(LIMIT))
    beyond = F.raise_error(F.lit(f"an identifier in {identifier} is too large for a surrogate")).cast("long")
    return F.when(given.isNull(), None).when((given >= -LIMIT) & (given < LIMIT), result).otherwise(beyond)


def masked(rows: DataFrame, identifiers: list[str], emptied: list[str], secret: str) -> DataFrame:
    """The rows with surrogates for ``identifiers`` and NULL in the ``emptied`` columns."""
    wrong = [name for name in identifiers if rows.schema[name].dataType != T.LongType()]
    if wrong:
        raise ValueError(f"surrogates are bigint numbers, but {', '.join(wrong)} is of another type")
    return rows.withColumns({name: surrogate(name, secret) for name in identifiers}
                            | {name: F.lit(None).cast(rows.schema[name].dataType) for name in emptied})
