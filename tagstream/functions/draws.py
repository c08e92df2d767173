"""Deterministic random values.

Each draw hashes the seed, the row key and the draw name. Unlike ``rand``, the result is stable
across partitioning and task retries. Draws with different names are independent.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagstream.functions.columns import ColumnOrName, typed_literal


def _string_array_literal(values: Iterable[str]) -> Column:
    return typed_literal(list(values), "array<string>")


def random_int(
    key: ColumnOrName, seed: int, low: int, high: int, name: str = "uniform"
) -> Column:
    """Return a random integer between ``low`` and ``high``, inclusive."""
    hash_value = F.xxhash64(F.lit(f"{seed}:{name}"), key)
    return F.pmod(hash_value, F.lit(high - low + 1)) + low


def sample_positions(
    key: ColumnOrName, seed: int, pool_size: int, count: int
) -> list[Column]:
    """Sample ``count`` indices below ``pool_size`` without replacement, in random order.

    Draw ``i`` selects one of the ``pool_size - i`` remaining indices, offset from the previous
    selection with wraparound. The cost is independent of the pool size.
    """
    positions: list[Column] = []
    for i in reversed(range(count)):
        offset = random_int(key, seed, 0, pool_size - i - 1, f"position {i}")
        positions = [
            offset,
            *((offset + 1 + pos) % (pool_size - i) for pos in positions),
        ]
    return positions


def truncate_to_random_size(
    items: Sequence[Column], key: ColumnOrName, seed: int, min_size: int, name: str
) -> Column:
    """Return a prefix of ``items`` with a uniform random size from ``min_size`` to all items."""
    size = random_int(key, seed, min(min_size, len(items)), len(items), f"{name} size")
    return F.slice(F.array(*items).cast("array<string>"), 1, size.cast("int"))


def sample_tags(
    key: ColumnOrName,
    seed: int,
    pool: Sequence[str],
    min_tags: int = 1,
    max_tags: int = 4,
) -> Column:
    """Sample ``min_tags`` to ``max_tags`` distinct tags from ``pool``, in random order."""
    unique_tags = list(dict.fromkeys(pool))
    tags = _string_array_literal(unique_tags)
    positions = sample_positions(
        key, seed, len(unique_tags), min(max_tags, len(unique_tags))
    )
    return truncate_to_random_size(
        [tags[pos] for pos in positions], key, seed, min_tags, "tags"
    )


def random_text(
    key: ColumnOrName,
    seed: int,
    words: Sequence[str],
    min_words: int = 4,
    max_words: int = 9,
) -> Column:
    """Generate a capitalised sentence of ``min_words`` to ``max_words`` words and a full stop."""
    plain = _string_array_literal(words)
    capitalised = _string_array_literal(word.capitalize() for word in words)
    sampled_words = [
        (plain if i else capitalised)[
            random_int(key, seed, 0, len(words) - 1, f"word {i}")
        ]
        for i in range(max_words)
    ]
    sentence = F.array_join(
        truncate_to_random_size(sampled_words, key, seed, min_words, "sentence"), " "
    )
    return F.concat(sentence, F.lit("."))


def random_username(key: ColumnOrName, seed: int, words: Sequence[str]) -> Column:
    """Generate a username from a random word and number. Uniqueness is not guaranteed."""
    word = _string_array_literal(words)[
        random_int(key, seed, 0, len(words) - 1, "user word")
    ]
    return F.concat(word, random_int(key, seed, 1, 9999, "user number").cast("string"))
