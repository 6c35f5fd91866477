"""Derive shopper actions from events and encode them for the intent models."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    map_from_arrays,
    sequence,
    size,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shoptrail.functions.arrays import drop_last, constant_array
from shoptrail.functions.text import split_words

# Integer codes used in intent sequences. PAD also encodes unknown action names.
START, END, ADD, REMOVE, PURCHASE, DETAIL, VIEW, PAD = range(8)
NUM_CODES = PAD + 1
NUM_CODE_PAIRS = NUM_CODES * NUM_CODES

# Action name to code mappings. A page view is "view" in exports and "pageview" in the warehouse.
PRODUCT_CODES = {"add": ADD, "remove": REMOVE, "purchase": PURCHASE, "detail": DETAIL}
EXPORT_CODES = {**PRODUCT_CODES, "view": VIEW}
WAREHOUSE_CODES = {**PRODUCT_CODES, "pageview": VIEW}
REQUEST_CODES = {"start": START, "end": END, **EXPORT_CODES, **WAREHOUSE_CODES}


def derive_export_action(event_type: Column, product_action: Column) -> Column:
    """Derive the file flow's action: the product action if non-empty, else 'view' for a page view, else null."""
    return when(product_action != "", product_action).when(
        event_type == "pageview", "view"
    )


def warehouse_action(event_type: Column, product_action: Column) -> Column:
    """Derive the warehouse action: always 'pageview' for a page view, else the product action."""
    return when(event_type == "pageview", "pageview").otherwise(product_action)


def encode_action(action: Column, codes: Mapping[str, int]) -> Column:
    """Look up the action's code, returning null if ``codes`` has no exact match."""
    return try_element_at(
        map_from_arrays(lit(list(codes)), lit(list(codes.values()))), action
    )


def encode_actions(actions: Column, codes: Mapping[str, int]) -> Column:
    """Encode an array of actions, dropping unknown ones."""
    return array_compact(
        transform(actions, lambda action: encode_action(action, codes))
    )


def add_boundary_codes(codes: Column) -> Column:
    """Prepend START and append END to a code sequence."""
    return concat(lit([START]), codes.cast("array<int>"), lit([END]))


def request_codes(session_text: Column) -> Column:
    """Encode comma-separated action names and add boundary codes. Unknown names are encoded as PAD."""

    def encode_token(token: Column) -> Column:
        return coalesce(
            encode_action(btrim(token, lit(" \t\r\n")), REQUEST_CODES), lit(PAD)
        )

    return add_boundary_codes(transform(split_words(session_text), encode_token))


def one_hot(codes: Column) -> Column:
    """One-hot encode each code as a seven-element vector; PAD maps to all zeros."""
    encodings = [[int(i == code) for i in range(PAD)] for code in range(PAD + 1)]
    return transform(codes, lambda code: constant_array(encodings, "array<int>")[code])


def pair_number(first: Column, second: Column | int) -> Column:
    """Return the index of the bigram (``first``, ``second``), which is less than ``NUM_CODE_PAIRS``."""
    return first * NUM_CODES + second


def pair_counts(codes: Column) -> Column:
    """Return the bigram counts of a code sequence, indexed by ``pair_number``."""

    def count_bigrams(bigrams: Column) -> Column:
        indices = sequence(lit(0), lit(NUM_CODE_PAIRS - 1))
        return transform(
            indices, lambda index: size(bigrams) - size(array_remove(bigrams, index))
        )

    # Wrap the bigrams in a single-element array so they are evaluated once instead of once per index.
    bigrams = zip_with(drop_last(codes), F.slice(codes, 2, size(codes)), pair_number)
    return transform(array(bigrams), count_bigrams)[0].cast("array<double>")


def cart_label(first_add: Column, first_purchase: Column) -> Column:
    """Return 1 if the first purchase is at or after the first add, 0 for an add without a purchase, else null."""
    return when(first_purchase >= first_add, 1).when(
        first_add.isNotNull() & first_purchase.isNull(), 0
    )


def first_action_time(action_name: str, action: Column, event_time: Column) -> Column:
    """Aggregate to the earliest event time of ``action_name``."""
    return F.min(when(action == action_name, event_time))


def session_label(action: Column, event_time: Column) -> Column:
    """Aggregate a session's events into its cart label without sorting them."""
    return cart_label(
        first_action_time("add", action, event_time),
        first_action_time("purchase", action, event_time),
    )
