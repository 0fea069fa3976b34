"""String expressions over URIs and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The id is the run of letters and digits of any script and underscores at the
# very end; a line end after it leaves no id.
_TRAILING_ID = r"([\p{L}\p{Nd}_]+)\z"

# Title tokens: maximal runs of letters, digits and apostrophes.
_TOKEN = r"[\p{L}\p{Nd}']+"


def extract_track_id(uri: Column | str) -> Column:
    """The bare track id at the end of a track URI, or null when there is none."""
    uri = F.col(uri) if isinstance(uri, str) else uri
    return F.nullif(F.regexp_extract(uri, _TRAILING_ID, 1), F.lit(""))


def title_tokens(title: Column | str) -> Column:
    """Lower-cased word tokens of a title; an empty array for a null title."""
    title = F.col(title) if isinstance(title, str) else title
    return F.coalesce(
        F.regexp_extract_all(F.lower(title), F.lit(_TOKEN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def track_url(track_id: Column | str, prefix: str) -> Column:
    """A link to a track: a fixed prefix followed by the id."""
    track_id = F.col(track_id) if isinstance(track_id, str) else track_id
    return F.concat(F.lit(prefix), track_id)
