"""Parameters shared by the operators, with the defaults the screens use."""

from __future__ import annotations

from dataclasses import dataclass, field

# Horizons, in bars, of the stock returns that are ranked.
RETURN_HORIZONS: tuple[int, ...] = (5, 10, 20, 50, 120, 250)
# Window widths, in bars, of the rolling highest highs.
HIGH_WINDOWS: tuple[int, ...] = (60, 150, 250)
# Row counts over which daily block returns are compounded.
BLOCK_HORIZONS: tuple[int, ...] = (5, 10, 15, 20)
# Largest block, in quoted pool members on a day, that block strength keeps.
DEFAULT_MAX_MEMBERS = 100
# Growth factor floor applied to each daily block return before compounding.
BLOCK_FACTOR_FLOOR = 0.01
# Market days covered by the watch list's presence window, today included.
PRESENCE_WINDOW_DAYS = 60
# Calendar months spanned by the default backfill range.
DEFAULT_BACKFILL_MONTHS = 24
# Most recent list dates offered by the report's date picker.
RECENT_LIST_DATES = 120

# Name marks that exclude a stock from the watch list: special treatment, delisting.
FLAGGED_NAME_MARKS: tuple[str, ...] = ("ST", "退")
# Code prefixes outside the ranking universe: third board, B shares.
POOL_EXCLUDED_PREFIXES: tuple[str, ...] = ("4", "9")
# Code prefixes outside the narrow universe: third board, Beijing exchange, B shares.
CLEAN_POOL_EXCLUDED_PREFIXES: tuple[str, ...] = ("4", "8", "9")

# Block type and level of the research industries used for industry labels.
INDUSTRY_BLOCK_TYPE = "tdx_research"
INDUSTRY_BLOCK_LEVEL = 2
# Block filter value that means "all blocks" in the day report.
ALL_BLOCKS = "全部"


@dataclass(frozen=True)
class StrictScreen:
    """All three ranks high and today's high close to the 150-bar high."""

    rps50_min: float = 90.0
    rps120_min: float = 93.1
    rps250_min: float = 95.1
    hhv_ratio_min: float = 0.85


@dataclass(frozen=True)
class LooseScreen:
    """Any one rank high and today's high within 40% of the 250-bar high."""

    rps_any_min: float = 95.0
    hhv_ratio_min: float = 0.6


@dataclass(frozen=True)
class ScreenConfig:
    """Thresholds per watch-list version; any version but ``strict`` is loose."""

    strict: StrictScreen = field(default_factory=StrictScreen)
    loose: LooseScreen = field(default_factory=LooseScreen)


DEFAULT_SCREENS = ScreenConfig()
DEFAULT_VERSIONS: tuple[str, ...] = ("strict",)
