"""First-match rules that map a user's event types to a segment.

A segment can be computed from the set of event types, or as the minimum :func:`segment_rank` of
the events. The latter needs only one integer of state per group, so jobs use it unless they also
have to output the set.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schema import CART, PURCHASE, VIEW

Rules = Sequence[tuple[str, str]]

# (event type, segment) rules in priority order, and the fallback for users who match no rule.
DEFAULT_RULES: Rules = ((PURCHASE, "Buyer"), (CART, "Cart abandoner"), (VIEW, "Lurker"))
UNKNOWN = "Unknown"

SEGMENTS = (*(segment for _, segment in DEFAULT_RULES), UNKNOWN)
BUYER_RANK, ABANDONER_RANK, LURKER_RANK, UNKNOWN_RANK = range(len(SEGMENTS))


def segment_from_types(
    event_types: Column | str, rules: Rules = DEFAULT_RULES, default: str = UNKNOWN
) -> Column:
    """Return the segment of the first rule whose event type is in the array, or ``default``."""
    cases = [
        F.when(F.array_contains(event_types, event_type), segment)
        for event_type, segment in rules
    ]
    return F.coalesce(*cases, F.lit(default))


def segment_rank() -> Column:
    """Return the index in ``SEGMENTS`` of the segment implied by this event alone."""
    return _index_of(
        F.col("event_type"), [event_type for event_type, _ in DEFAULT_RULES]
    )


def segment_to_rank(segment: Column) -> Column:
    """Return the index of a segment name in ``SEGMENTS``."""
    return _index_of(segment, SEGMENTS[:UNKNOWN_RANK])


def rank_to_segment(rank: Column) -> Column:
    """Return the segment name at index ``rank`` in ``SEGMENTS``."""
    return F.get(F.lit(list(SEGMENTS)), rank.cast("int"))


def _index_of(value: Column, choices: Sequence[str]) -> Column:
    cases = [F.when(value == choice, index) for index, choice in enumerate(choices)]
    return F.coalesce(*cases, F.lit(len(choices)))
