"""Column functions: calendar buckets, text normalization, scores and tokens."""

from ledgerlab.functions.dates import lag_days, month_bucket, year_bucket
from ledgerlab.functions.scores import (
    argmax_first,
    decode_label,
    encode_label,
    has_tie,
    log_probability,
    second_probability,
    softmax,
    softmax_denominator,
    top_probability,
)
from ledgerlab.functions.text import normalize_description, normalized_text

__all__ = [
    "argmax_first",
    "decode_label",
    "encode_label",
    "has_tie",
    "lag_days",
    "log_probability",
    "month_bucket",
    "normalize_description",
    "normalized_text",
    "second_probability",
    "softmax",
    "softmax_denominator",
    "top_probability",
    "year_bucket",
]
