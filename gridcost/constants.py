"""Domain constants: tariff bands, tariff codes and default parameters."""

# Tariff bands in pricing order: peak/off-peak in winter (H), then in the low season (B).
BANDS = ("HPH", "HCH", "HPB", "HCB")

# Large-supply (four band powers) and small-supply (one power) network tariffs, in the
# order used to rank candidates.
LARGE_TARIFFS = ("BTSUPCU", "BTSUPLU")
SMALL_TARIFFS = ("BTINFCU4", "BTINFMU4", "BTINFLU")
KNOWN_TARIFFS = LARGE_TARIFFS + SMALL_TARIFFS

# Single-power study: CU is the short-use option, LU the long-use option.
CU_TARIFF = "BTSUPCU"
LU_TARIFF = "BTSUPLU"

# Off-peak schedule used when a meter has none on record.
DEFAULT_OFFPEAK = "22h00-06h00"

# Winter months (season H); every other month is the low season (B).
WINTER_MONTHS = (11, 12, 1, 2, 3)

# Apparent power is estimated as active power times this factor, which also covers the part of
# short peaks that readings average out.
PEAK_FACTOR = "1.10"

LARGE_FLOOR_KVA = 36        # smallest large-supply power
SMALL_MAX_KVA = 35          # largest small-supply power
SEED_BUDGET_H = 10          # overrun hours tolerated when seeding band powers
TRAILING_DAYS = 365

# Tariff period stamped on every scenario.
PERIOD_START = "2025-08-01"
PERIOD_END = "2026-07-31"
PERIOD_DAYS = 365


def band_suffix(band: str) -> str:
    """Column suffix of a band: ``HPH`` -> ``hph``."""
    return band.lower()
