"""Extract countries and regions from the delimited location list of a news record.

The list consists of `;`-separated blocks of `type#name#country#region#lat#lon#feature`. A region
code ends in the state's postal code, as in `USNY`.
"""

from loantide.functions.sql import literal

HOME_COUNTRY = "US"

# When splitting on "#" only, a block's last field and the next block's first field share a token.
_TOKENS_PER_LOCATION = 6
_COUNTRY_TOKEN = 2
_REGION_TOKEN = 3

_HOME_REGION_PATTERN = (
    rf"(?:\A|;)[^#;]*+#[^#;]*+#{HOME_COUNTRY}#[^#;]*?([^#;]?[^#;]?)(?![^#;])"
)


def location_tokens(locations: str, limit: int) -> str:
    """Tokenize the first `limit` locations, leaving the remainder unsplit in the last token."""
    return f"split({locations}, '#', {_TOKENS_PER_LOCATION * (limit - 1) + _REGION_TOKEN + 2})"


def location_country(tokens: str, index: int) -> str:
    """Return the country of the location at zero-based `index`, or null if missing."""
    return f"get({tokens}, {_TOKENS_PER_LOCATION * index + _COUNTRY_TOKEN})"


def location_region(tokens: str, index: int) -> str:
    """Return the last two characters of the region at zero-based `index`, or null if missing."""
    return f"substr(get({tokens}, {_TOKENS_PER_LOCATION * index + _REGION_TOKEN}), -2)"


def home_regions(locations: str) -> str:
    """Return an array with the last two characters of each US location's region code."""
    return f"regexp_extract_all({locations}, {literal(_HOME_REGION_PATTERN)}, 1)"
