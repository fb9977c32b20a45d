"""Running totals over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An array can only be made longer by copying it. So states are gathered in parts of this many.
PART = 256


def running(values: Column, start: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The states after each value, where step(state, value) gives the next one; kind is their type.

    start is the state before the first value. Time grows little faster than
    the number of values. An empty array gives an empty one.
    """
    def last(states: Column) -> Column:
        return F.element_at(states, -1)

    def one(state: Column) -> Column:
        return F.array(state).cast(f"array<{kind}>")

    def more(parts: Column, part: Column) -> Column:
        # The first state of a part repeats the last one before it.
        states = F.aggregate(part, one(last(last(parts))), lambda s, value: F.concat(s, one(step(last(s), value))))
        return F.concat(parts, F.array(states))

    def whole(array: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(array) / PART).cast("int")),
                            lambda i: F.slice(array, i * PART + 1, F.lit(PART)))
        return F.flatten(F.aggregate(parts, F.array(one(start)), more,
                                     lambda found: F.transform(found, lambda s: F.slice(s, F.lit(2), F.size(s)))))

    # As an element of an array, values are worked out once and not for each part.
    return F.element_at(F.transform(F.array(values), whole), 1)
