"""Text normalization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from listenlake.functions.columns import ColumnOrName

# Maps each artist reporting market to its accepted country spellings.
COUNTRY_ALIASES = {
    "India": ("india",),
    "United States": ("united states", "usa", "us"),
    "United Kingdom": ("united kingdom", "uk"),
}
OTHER_COUNTRY = "Other"


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparison against known values."""
    return F.lower(F.trim(text))


def country_to_market(
    country: ColumnOrName,
    aliases: Mapping[str, Sequence[str]] = COUNTRY_ALIASES,
    default: str = OTHER_COUNTRY,
) -> Column:
    """Map a free-text country to its market, or to ``default`` if unknown or null."""
    normalized = normalize_text(country)
    matches = [
        F.when(normalized.isin(*spellings), market)
        for market, spellings in aliases.items()
    ]
    return F.coalesce(*matches, F.lit(default))
