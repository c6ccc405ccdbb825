"""Deterministic random values derived only from a seed and the row key.

Unlike `rand`, they are stable across task retries and repartitioning. Seeds are strings so that
one job can generate several independent values, e.g. `f"{seed}:comments"`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    base64,
    ceil,
    concat,
    concat_ws,
    lit,
    md5,
    rpad,
    sequence,
    sha2,
    shiftrightunsigned,
    transform,
    translate,
    unhex,
    xxhash64,
)

RANDOM_INT_RANGE = 2**63

# Random text uses code points 65 to 122: the 52 letters and the six symbols between "Z" and "a".
_PUNCTUATION = "[\\]^_`"
_BASE64_NON_LETTERS = "0123456789+/=\r\n"
# A SHA-512 digest yields 77 usable characters on average. Assuming fewer and adding some spare
# characters leaves a margin of over eight standard deviations at any length.
_CHARACTERS_PER_DIGEST = 72
_SPARE_CHARACTERS = 24


def draw(seed: str, *key: Column) -> Column:
    """Return a uniformly distributed integer in `[0, RANDOM_INT_RANGE)`."""
    return shiftrightunsigned(xxhash64(lit(seed), *key), 1)


def random_int_below(bound: Column | int, seed: str, *key: Column) -> Column:
    """Return a uniformly distributed integer in `[0, bound)`."""
    return draw(seed, *key) % bound


def _seed_text(seed: str, *key: Column) -> Column:
    return concat_ws(":", lit(seed), *(key_col.cast("string") for key_col in key))


def random_hex(seed: str, *key: Column) -> Column:
    """Return a string of 32 lowercase hex digits."""
    return md5(_seed_text(seed, *key))


def random_text(length: Column | int, seed: str, *key: Column) -> Column:
    """Return `length` characters sampled uniformly from code points 65 to 122.

    Hashing once per character is slow, so whole digests are Base64-encoded instead. Letters are
    kept, six digits are mapped to punctuation and all other characters are dropped, leaving 58
    equally likely characters.
    """

    def hash_block(block: Column) -> Column:
        return sha2(_seed_text(seed, *key, block), 512)

    block_count = (length + _SPARE_CHARACTERS) / _CHARACTERS_PER_DIGEST
    if isinstance(length, int):
        # Unroll the hashes so they use codegen; inside a lambda they would be interpreted.
        hex_digits = concat(
            *(hash_block(lit(i + 1)) for i in range(math.ceil(block_count)))
        )
    else:
        hex_digits = array_join(
            transform(sequence(lit(1), ceil(block_count)), hash_block), ""
        )
    text = translate(base64(unhex(hex_digits)), _BASE64_NON_LETTERS, _PUNCTUATION)
    return rpad(text, lit(length).cast("int"), "A")
