"""Event types and the flags and labels derived from them. Matching is case- and whitespace-sensitive."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

# The event types that producers send.
EVENT_TYPES = ("view", "like", "purchase", "scroll", "search", "comment", "bookmark")

# Event types with a dedicated count column, in the column order of the feature tables.
COUNTED_TYPES = ("view", "purchase", "like")

# Relevance grades. A view counts as a click; unlisted types count as skips with grade 0.
RELEVANCE_GRADES = {"view": 1, "like": 2, "purchase": 3}
MAX_RELEVANCE_GRADE = max(RELEVANCE_GRADES.values())


def event_type_flags() -> dict[str, Column]:
    """Return the 0/1 indicator columns ``is_view``, ``is_purchase`` and ``is_like``."""
    return {
        f"is_{name}": col("event_type").eqNullSafe(name).cast("int")
        for name in COUNTED_TYPES
    }


def is_click() -> Column:
    """Return whether the event is a positive interaction (view, like or purchase). Never null."""
    return coalesce(col("event_type").isin(*RELEVANCE_GRADES), lit(False))


def relevance_grade(grades: Mapping[str, int] = RELEVANCE_GRADES) -> Column:
    """Map the event type to its relevance grade, defaulting to 0."""
    return coalesce(
        *[when(col("event_type") == name, grade) for name, grade in grades.items()],
        lit(0),
    )


def is_labelled() -> Column:
    """Return whether ``relevance`` is within the valid grade range."""
    return col("relevance").between(0, MAX_RELEVANCE_GRADE)


def click_through_rate(clicks: Column | str, events: Column | str) -> Column:
    """Return unsmoothed clicks per event, or 0 if there are no events."""
    return coalesce(try_divide(clicks, events), lit(0.0))
