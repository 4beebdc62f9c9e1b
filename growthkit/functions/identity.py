"""Device platform labels and the contact identity the platform report counts.

The platform report does not count accounts: it counts *contact
identities*, the text ``device_type _ mobile _ email`` with NULL parts taken
as empty text.  Accounts that share both contacts are one person, and all
accounts with no contact at all are one person per platform.  The text is
compared exactly, so ``('a_b', 'c')`` and ``('a', 'b_c')`` collide, as they do
in the original report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device codes counted by the platform report and their display labels.
# Codes 0, 6, 11 and anything else are not counted.
PLATFORM_LABELS: dict[int, str] = {
    1: "Android",
    2: "iOS",
    3: "Website",
    4: "Android TV",
    5: "Fire TV Stick",
    7: "Apple TV",
    8: "LG",
    9: "Samsung",
    10: "Jio TV",
}

COUNTED_DEVICE_TYPES: tuple[int, ...] = tuple(PLATFORM_LABELS)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def decode(code: Column | str, labels: dict, default: str | None = None) -> Column:
    """Map a code to its label through a literal map; ``default`` when absent."""
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    looked_up = F.try_element_at(mapping, _c(code))
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))


def platform_label(device_type: Column | str, default: str | None = None) -> Column:
    """Display label of a device code; NULL (or ``default``) for uncounted codes."""
    return decode(device_type, PLATFORM_LABELS, default)


def contact_key(mobile: Column | str = "mobile", email: Column | str = "email") -> Column:
    """``mobile _ email`` with NULL parts as empty text: one person's contact text."""
    return F.concat_ws("_", F.coalesce(_c(mobile), F.lit("")), F.coalesce(_c(email), F.lit("")))


def identity_key(device_type: Column | str = "device_type", mobile: Column | str = "mobile",
                 email: Column | str = "email") -> Column:
    """``device_type _ mobile _ email``, NULL parts as empty text."""
    return F.concat_ws("_", F.coalesce(_c(device_type).cast("string"), F.lit("")),
                       F.coalesce(_c(mobile), F.lit("")), F.coalesce(_c(email), F.lit("")))
