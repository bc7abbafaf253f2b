"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a built-in expression."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.llm.words import let

#: The band of 2 * max_edits + 1 diagonals, and a carry, must fit into 63 bits.
MAX_EDITS = 30


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), masks)


def _strip_common_prefix(pair: Column) -> Column:
    """An array of two texts without their common prefix, which is found by bisection, and written backwards."""
    a, b = pair[0], pair[1]

    def extend(known: Column, power: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), power)
        return F.when(
            F.substr(a, known + 1, step) == F.substr(b, known + 1, step), known + step
        ).otherwise(known)

    common = F.aggregate(
        F.sequence(F.log2(F.octet_length(a) + 1).cast("int"), F.lit(0)),
        F.lit(0),
        extend,
    )
    return let(
        common,
        lambda skipped: F.transform(
            pair, lambda text: F.reverse(F.substr(text, skipped + 1))
        ),
    )


def _banded_distance(a: Column, b: Column, max_edits: int) -> Column:
    """The edit distance of two arrays that are not empty, or some value over ``max_edits``.

    The band of one column of the distance matrix is held as two bit vectors: the rows where the value rises,
    and those where it falls. The cost is followed along the diagonal that ends in the last cell.
    """
    width = 2 * max_edits + 1
    band = (1 << width) - 1
    above = (1 << max_edits) - 1

    def state(rises: Column, falls: Column, cost: Column) -> Column:
        return F.struct(
            rises.cast("long").alias("rises"),
            falls.cast("long").alias("falls"),
            cost.alias("cost"),
        )

    def advance(before: Column, column: Column) -> Column:
        rises, falls = before["rises"], before["falls"]
        rows = [F.get(a, column + (bit - max_edits)) for bit in range(width)]
        matches = _bitwise_or_all(
            *[
                F.when(row == b[column], 1 << bit).otherwise(0)
                for bit, row in enumerate(rows)
            ]
        )

        def free_diagonals(equal: Column) -> Column:
            return _bitwise_or_all(
                (equal.bitwiseAND(rises) + rises).bitwiseXOR(rises), equal, falls
            ).bitwiseAND(band)

        def after(free: Column) -> Column:
            gains = _bitwise_or_all(falls, F.bitwise_not(_bitwise_or_all(free, rises)))
            below = F.shiftright(free, 1)
            return state(
                _bitwise_or_all(
                    free.bitwiseAND(rises), F.bitwise_not(_bitwise_or_all(below, gains))
                ).bitwiseAND(band),
                below.bitwiseAND(gains),
                before["cost"] + 1 - F.getbit(free, F.size(a) - F.size(b) + max_edits),
            )

        return F.when(before["cost"] > max_edits, before).otherwise(
            let(let(matches, free_diagonals), after)
        )

    first = state(F.lit(band - above), F.lit(above), F.abs(F.size(a) - F.size(b)))
    return F.aggregate(
        F.sequence(F.lit(0), F.size(b) - 1), first, advance, lambda last: last["cost"]
    )


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether at most ``max_edits`` insertions, deletions and substitutions of code points turn ``a`` into ``b``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}")
    middles = let(let(F.array(a, b), _strip_common_prefix), _strip_common_prefix)
    # One more character on both sides leaves the distance as it is and neither side empty.
    chars = F.transform(middles, lambda text: F.split(F.concat(text, F.lit(".")), ""))
    return (
        let(chars, lambda pair: _banded_distance(pair[0], pair[1], max_edits))
        <= max_edits
    )
