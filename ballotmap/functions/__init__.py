"""Column-to-Column helpers built from Spark's built-in expressions."""

from ballotmap.functions.geo import (
    CITY_BOX,
    Box,
    clamp,
    clamp_lat,
    clamp_lon,
    flat_distance_m,
    offset_lat_lon,
    parse_decimal,
    round6,
    seeded_uniform,
)
from ballotmap.functions.numeric import percent_half_even, round_half_even, sum_or_zero, vote_share
from ballotmap.functions.text import (
    CITY_SUFFIX,
    INVALID_BALLOTS,
    address_display,
    address_query,
    ballot_label,
    candidate_label,
    is_valid_ballot,
    location_key,
    normalized_address,
    null_tokens_to_null,
    party_label,
    party_pair_label,
    party_prefix,
)

__all__ = [
    "CITY_BOX",
    "CITY_SUFFIX",
    "INVALID_BALLOTS",
    "Box",
    "address_display",
    "address_query",
    "ballot_label",
    "candidate_label",
    "clamp",
    "clamp_lat",
    "clamp_lon",
    "flat_distance_m",
    "is_valid_ballot",
    "location_key",
    "normalized_address",
    "null_tokens_to_null",
    "offset_lat_lon",
    "parse_decimal",
    "party_label",
    "party_pair_label",
    "party_prefix",
    "percent_half_even",
    "round6",
    "round_half_even",
    "seeded_uniform",
    "sum_or_zero",
    "vote_share",
]
