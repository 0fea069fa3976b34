"""Column expressions: pure ``pyspark.sql.functions`` compositions that stay in
whole-stage code generation."""

from cadenza.functions.text import extract_track_id, title_tokens, track_url
from cadenza.functions.vectors import (
    bucket_polarity,
    bucket_subjectivity,
    cosine_similarity,
    dot,
    min_max_scale,
    norm,
    one_hot,
)
from cadenza.functions.messages import (
    decode_first_entry,
    string_elements,
    to_compact_json,
)

__all__ = [
    "bucket_polarity",
    "bucket_subjectivity",
    "cosine_similarity",
    "decode_first_entry",
    "dot",
    "extract_track_id",
    "min_max_scale",
    "norm",
    "one_hot",
    "string_elements",
    "title_tokens",
    "to_compact_json",
    "track_url",
]
