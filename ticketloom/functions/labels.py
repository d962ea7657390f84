"""Canonical labels and aliases for priority, state and the SLA flag."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, try_element_at

UNKNOWN = "Unknown"
OPEN_STATES = ("New", "In Progress", "On Hold")
DONE_STATES = ("Resolved", "Closed")


@dataclass(frozen=True)
class Vocabulary:
    """Canonical labels with their aliases, and a fallback for unrecognized values."""

    aliases: Mapping[str, Sequence[str]]
    fallback: str | None = None

    @property
    def labels(self) -> list[str]:
        """Every non-null value that `standardize` can return."""
        return [label for label in (*self.aliases, self.fallback) if label is not None]

    def extended(self, aliases: Mapping[str, Sequence[str]]) -> "Vocabulary":
        """Return a copy with additional aliases for existing labels."""
        if unknown := aliases.keys() - self.aliases.keys():
            raise ValueError(f"not standard labels: {', '.join(sorted(unknown))}")
        merged = {
            label: (*existing, *aliases.get(label, ()))
            for label, existing in self.aliases.items()
        }
        return Vocabulary(merged, self.fallback)

    def standardize(
        self, text: Column, upper: Callable[[Column], Column] = F.upper
    ) -> Column:
        """Map `text` to its canonical label or the fallback, normalizing case with `upper`."""
        alias_to_label = {
            alias.upper(): label
            for label, aliases in self.aliases.items()
            for alias in (label, *aliases)
        }
        lookup = map_from_arrays(
            lit(list(alias_to_label)), lit(list(alias_to_label.values()))
        )
        return coalesce(try_element_at(lookup, upper(text)), lit(self.fallback))


# The service desk's labels and accepted aliases. "Moderate" and "P4" are not among them.
PRIORITY = Vocabulary(
    {
        "1 - Critical": ("Critical", "P1"),
        "2 - High": ("High", "P2"),
        "3 - Moderate": ("P3",),
        "4 - Low": ("Low",),
    },
    fallback=UNKNOWN,
)
STATE = Vocabulary(dict.fromkeys(OPEN_STATES + DONE_STATES, ()), fallback=UNKNOWN)
SLA_FLAG = Vocabulary({"Yes": (), "No": ()})

VOCABULARIES = {"priority": PRIORITY, "state": STATE, "sla_breached": SLA_FLAG}


def is_open() -> Column:
    """Check whether a cleaned incident is in an open state."""
    return col("state").isin(*OPEN_STATES)


def is_done() -> Column:
    """Check whether a cleaned incident is resolved or closed."""
    return col("state").isin(*DONE_STATES)


def is_breached() -> Column:
    """Check whether a cleaned incident is flagged as an SLA breach; null if the flag is null."""
    return col("sla_breached") == "Yes"
