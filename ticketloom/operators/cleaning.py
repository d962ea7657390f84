"""Clean incidents for the reports: trim, convert null markers, standardise, parse and deduplicate.

Date parsing is strict, while surrounding whitespace is tolerated. `table_cleaning` provides an
alternative rule set that preserves more of the source text.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, lower, xxhash64

from ticketloom.functions.dates import DATE_FORMATS, hours_between, parse_time
from ticketloom.functions.evaluation import built_once, isolate_codegen
from ticketloom.functions.labels import VOCABULARIES, Vocabulary
from ticketloom.functions.months import month_label
from ticketloom.functions.numbers import truncated_number
from ticketloom.functions.rounding import RoundingMode
from ticketloom.functions.text import NULL_MARKERS, strip, null_if_missing
from ticketloom.operators.dedup import keep_first, split_duplicate_candidates
from ticketloom.operators.joins import Lookup
from ticketloom.schemas import (
    FREE_TEXT_COLUMNS,
    INCIDENT_COLUMNS,
    TIME_COLUMNS,
    require_columns,
)


@dataclass(frozen=True, eq=False)
class CleaningRules:
    """Null markers, accepted date formats and label vocabularies used for cleaning.

    `respellings` is a materialized table `(column_name, alias_label, spelling)` for the free-text
    columns, such as the output of `aliases.respellings`. A label whose lower-cased value matches an
    alias is replaced once; mappings are not chained.
    """

    missing_words: Sequence[str] = NULL_MARKERS
    layouts: Sequence[str] = DATE_FORMATS
    vocabularies: Mapping[str, Vocabulary] = field(default_factory=VOCABULARIES.copy)
    respellings: DataFrame | None = None

    def extended(
        self,
        aliases: Mapping[str, Mapping[str, Sequence[str]]] | None = None,
        layouts: Sequence[str] = (),
        missing_words: Sequence[str] = (),
        respellings: DataFrame | None = None,
    ) -> "CleaningRules":
        """Return an extended copy of these rules. `aliases` lists spellings by column and label."""
        extended_vocabularies = {
            name: self.vocabularies[name].extended(aliases[name])
            for name in aliases or ()
        }
        return CleaningRules(
            (*self.missing_words, *missing_words),
            (*self.layouts, *layouts),
            {**self.vocabularies, **extended_vocabularies},
            self.respellings if respellings is None else respellings,
        )

    @cached_property
    def digest(self) -> str:
        """A fingerprint used to check whether a stored table was cleaned with these rules."""
        vocabularies = {
            name: asdict(vocab) for name, vocab in self.vocabularies.items()
        }
        content = [sorted(self.missing_words), self.layouts, vocabularies]
        if self.respellings is not None:
            content.append(self.respellings.agg(bit_xor(xxhash64("*"))).first()[0])
        return hashlib.sha256(json.dumps(content, sort_keys=True).encode()).hexdigest()

    @cached_property
    def spellings(self) -> dict[str, Lookup]:
        """A `respellings` lookup per free-text column, cached so its size is measured only once."""

        def build_lookup(name: str) -> Lookup:
            mappings = self.respellings.filter(col("column_name") == name)
            pairs = mappings.select("alias_label", "spelling").toDF(
                "_alias", "_spelling"
            )
            return Lookup(pairs, ["_alias"])

        return {name: build_lookup(name) for name in FREE_TEXT_COLUMNS}

    def tidy(self, text: Column) -> Column:
        """Trim surrounding whitespace and convert null markers to null."""
        return null_if_missing(strip(text), self.missing_words)

    def text(self, name: str) -> Column:
        """Return the named incident column, cleaned as in `tidy`."""
        return null_if_missing(self.stripped[name], self.missing_words)

    @property
    @built_once
    def stripped(self) -> dict[str, Column]:
        """Expressions that trim surrounding whitespace from each incident column."""
        return {name: isolate_codegen(strip(col(name))) for name in INCIDENT_COLUMNS}

    @property
    @built_once
    def typed(self) -> dict[str, Column]:
        """Expressions that convert each already trimmed incident column to its clean value."""
        return {
            name: isolate_codegen(self._value_of(name)) for name in INCIDENT_COLUMNS
        }

    def _value_of(self, name: str) -> Column:
        text = col(name)
        if name in self.vocabularies:
            return self.vocabularies[name].standardize(text)
        if name in TIME_COLUMNS:
            return parse_time(text, self.layouts)
        if name == "months_since_onboard":
            return truncated_number(text)
        return null_if_missing(text, self.missing_words)


DEFAULT_RULES = CleaningRules()


def _apply_label_mappings(df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    for name, lookup in lookups.items():
        df = (
            lookup.joined_to(df.withColumn("_alias", lower(name)), "left")
            .withColumn(name, coalesce("_spelling", name))
            .drop("_alias", "_spelling")
        )
    return df


def normalize_values(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean text, standardise labels, parse timestamps and truncate the period to an integer.

    No row is dropped, and columns other than the incident columns pass through untouched.
    """
    require_columns(raw, INCIDENT_COLUMNS)
    typed_df = raw.withColumns(rules.stripped).withColumns(rules.typed)
    return (
        typed_df
        if rules.respellings is None
        else _apply_label_mappings(typed_df, rules.spellings)
    )


@built_once
def _month_and_hours_columns() -> dict[str, Column]:
    opened = col("opened_at")
    resolved = col("resolved_at")
    return {
        "incident_month": month_label(opened),
        "resolution_hrs_calc": hours_between(opened, resolved, RoundingMode.TO_EVEN),
    }


def with_month_and_hours(df: DataFrame) -> DataFrame:
    """Add the opening month and the hours from opening to resolution, keeping negative values."""
    return df.withColumns(_month_and_hours_columns())


def clean_incidents(
    raw: DataFrame,
    arrival: Sequence[str] = ("ingest_seq",),
    rules: CleaningRules = DEFAULT_RULES,
    in_place: bool = False,
    repeats: DataFrame | None = None,
) -> DataFrame:
    """Clean and deduplicate incidents, keeping the first by `arrival`. Null ids count as one key.

    Values are parsed before the shuffle, which makes its rows narrower and keeps later filters
    from repeating the parsing. With `in_place`, only rows with duplicate ids are shuffled, at the
    cost of scanning `raw` three times, or twice if the duplicate keys are supplied in `repeats`.
    """
    if in_place:
        duplicate_candidates, unique_df = split_duplicate_candidates(
            raw, rules.text("incident_id"), repeats
        )
        deduplicated_df = clean_incidents(duplicate_candidates, arrival, rules)
        return with_month_and_hours(normalize_values(unique_df, rules)).union(
            deduplicated_df
        )
    return with_month_and_hours(
        keep_first(normalize_values(raw, rules), ["incident_id"], arrival)
    )
