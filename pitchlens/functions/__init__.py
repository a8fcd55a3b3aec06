"""Reusable Spark column expressions."""

from pitchlens.functions.columns import (
    is_number_text,
    money_unparsed,
    normalise_route,
    parse_money,
    parse_player_ref,
    position_tokens,
    potential_flag,
    ratings_array,
)

__all__ = [
    "is_number_text",
    "money_unparsed",
    "normalise_route",
    "parse_money",
    "parse_player_ref",
    "position_tokens",
    "potential_flag",
    "ratings_array",
]
