"""Normalization and formatting of names, labels and error messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from runwatch.config import Teams
from runwatch.functions import ColumnOrName, as_column

# Characters stripped from an error message before it is sent to recipients.
UNSAFE_MESSAGE_CHARACTERS = "[^a-zA-Z, ._]+"


def normalize_name(name: ColumnOrName) -> Column:
    """Uppercase a name and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return F.upper(F.trim(name))


def loose_name(name: ColumnOrName) -> Column:
    """Uppercase a name and remove all spaces, tabs and non-breaking spaces, to match mistyped names."""
    return F.translate(F.upper(name), " \t\u00a0", "")


def classify_team(label: ColumnOrName, teams: Teams) -> Column:
    """Return the label if it exactly matches a known team. Other labels and nulls map to the default team."""
    label = as_column(label)
    return F.when(label.isin(list(teams.known)), label).otherwise(teams.default)


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def procedure_name(query_text: ColumnOrName) -> Column:
    """Extract the text after a statement's last dot, including arguments. Return null if it is empty."""
    return empty_to_null(F.substring_index(query_text, ".", -1))


def strip_quotes(message: ColumnOrName) -> Column:
    """Remove single quotes from an error message for storage in the ledger."""
    return F.replace(message, F.lit("'"), F.lit(""))


def sanitize_message(message: ColumnOrName) -> Column:
    """Strip unsafe characters from an outgoing error message. Reports use the result as the error signature."""
    return F.regexp_replace(message, UNSAFE_MESSAGE_CHARACTERS, "")


def render_field(value: ColumnOrName, null_text: str | None) -> Column:
    """Render a message field, replacing null with ``null_text``."""
    return F.coalesce(value, F.lit(null_text))


def first_oversized_column(max_lengths: Mapping[str, int]) -> Column:
    """Return the name of the first column that exceeds its character limit, or null if none does."""
    return F.coalesce(
        *[
            F.when(F.length(name) > max_length, name)
            for name, max_length in max_lengths.items()
        ]
    )
