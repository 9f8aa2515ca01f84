"""Event-level column expressions for session keys, marketing channels and funnel steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SESSION_PARAMETER = "ga_session_id"
NOT_SET = "(not set)"
PURCHASE = "purchase"
MICROS_PER_MINUTE = 60_000_000

# Purchase funnel events, in order.
FUNNEL_STEPS = ("view_item", "add_to_cart", "begin_checkout", PURCHASE)
TRACKED_EVENTS = ("session_start", *FUNNEL_STEPS)

# Mediums that map to a channel regardless of source, followed by the direct traffic markers.
MEDIUM_CHANNELS = {
    "organic": "Organic Search",
    "cpc": "Paid Search",
    "ppc": "Paid Search",
    "paidsearch": "Paid Search",
    "email": "Email",
    "referral": "Referral",
    "affiliate": "Affiliate",
}
DIRECT_SOURCE = "(direct)"
DIRECT_MEDIUM = "(none)"
CHANNELS = (*dict.fromkeys(MEDIUM_CHANNELS.values()), "Direct", "Other")

EVENT_BITS = {name: 1 << position for position, name in enumerate(TRACKED_EVENTS)}


def event_param(key: str, field: str = "int_value") -> Column:
    """Extract ``field`` from the first ``event_params`` entry matching ``key``, or null if there is none.

    Searching the key array instead of filtering with a lambda preserves code generation and
    lets Parquet prune the other value fields, which contain long page URLs.
    """
    position = F.array_position("event_params.key", key).cast("int")
    return F.get(f"event_params.value.{field}", position - 1)


def session_key(session_number: Column | str = "session_number") -> Column:
    """Build the session key ``<user>-<session_number>``, or null if either part is null.

    Sessions are identified by this string rather than by the pair. A negative session number can
    make two users' keys collide, so callers must not assume one user per session.
    """
    return F.concat("user_pseudo_id", F.lit("-"), session_number)


def or_not_set(text: Column | str) -> Column:
    """Replace null with the ``(not set)`` placeholder."""
    return F.coalesce(text, F.lit(NOT_SET))


def source_medium(source: str = "source", medium: str = "medium") -> Column:
    """Build the ``<source> / <medium>`` label."""
    return F.concat(source, F.lit(" / "), medium)


def channel_group(source: str = "source", medium: str = "medium") -> Column:
    """Derive the marketing channel. A known medium takes precedence over direct traffic markers."""
    medium_cases = " ".join(
        f"WHEN {medium} = '{value}' THEN '{channel}'"
        for value, channel in MEDIUM_CHANNELS.items()
    )
    is_direct = f"{source} = '{DIRECT_SOURCE}' OR {medium} = '{DIRECT_MEDIUM}'"
    return F.expr(
        f"CASE {medium_cases} WHEN {is_direct} THEN 'Direct' ELSE 'Other' END"
    )


def user_type(is_first_date: Column) -> Column:
    """Return ``New`` on a user's first date, and ``Returning`` otherwise or if unknown."""
    return F.when(is_first_date, "New").otherwise("Returning")


def is_purchase() -> Column:
    """Check whether ``event_name`` is the purchase event, using null-safe equality."""
    return F.col("event_name").eqNullSafe(PURCHASE)


def step_bit() -> Column:
    """Return the ``steps`` bit flag for ``event_name``, or 0 if untracked. Combine flags with bitwise OR."""
    bit_cases = " ".join(
        f"WHEN '{name}' THEN {bit}" for name, bit in EVENT_BITS.items()
    )
    return F.expr(f"CASE event_name {bit_cases} ELSE 0 END")


def has_steps(*event_names: str, mask: str = "steps") -> Column:
    """Check whether the bitmask column ``mask`` includes all ``event_names``; true if none are given."""
    required_bits = sum(EVENT_BITS[name] for name in event_names)
    return F.expr(f"{mask} & {required_bits} = {required_bits}")


def time_bucket(minutes: int = 10) -> Column:
    """Return the index of the fixed-width time bucket containing ``event_timestamp``.

    Order-dependent session processing runs per bucket to avoid skew: a session that
    never ends, such as a store terminal's, is spread over thousands of tasks.
    """
    bucket_micros = minutes * MICROS_PER_MINUTE
    return F.expr(
        f"event_timestamp div {bucket_micros} - IF(event_timestamp % {bucket_micros} < 0, 1, 0)"
    )
