"""SQL expression builders for parsing URLs and extracting URL references from HTML."""

import string

from loantide.functions.sql import literal

# Query parameters used only for traffic attribution.
TRACKING_PARAMETERS = r"utm_\w+|fbclid|gclid|msclkid"

# Also match comments, scripts and styles so that tags inside them are skipped.
_LINK_OR_META_TAG_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|((?:link|meta)\s[^<>]*)>)"
_REFRESH_TARGET_PATTERN = r"""(?is)\A[\s\d.]+[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def host(url: str) -> str:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return _lower(_extract(url, "://([^/?#]*)"))


def path(url: str) -> str:
    """Extract the path between the host and any `?` or `#`; empty if there is no `://`."""
    return _extract(url, "://[^/?#]*([^?#]*)")


def address(url: str) -> str:
    """Normalize a URL: drop the fragment and lowercase the scheme and host; null without `://`."""
    return _with_path(url, path(url))


def infer_redirect_target(url: str) -> str:
    """Infer the conventional redirect target of an http or https URL; null for other schemes.

    Upgrades to https and strips `www.` or `m.`, index file, trailing slash and tracking parameters.
    """
    clean_host = _replace(host(url), r"\A(?:www|m)\.(?=.*\.)")
    clean_path = _replace(path(url), r"/(?:index\.(?:html?|php))?\z")
    clean_params = _replace(
        f"concat('&', substr({_extract_query(url)}, 2))",
        rf"&(?:(?:{TRACKING_PARAMETERS})=[^&]*|\z)",
    )
    query = _replace(clean_params, r"\A&", "?")
    target = f"concat('https://', {clean_host}, '/', substr({clean_path}, 2), {query})"
    return f"if({url} RLIKE '^https?://', {target}, NULL)"


def extract_link_and_meta_tags(html: str) -> str:
    """Extract a page's `link` and `meta` tags, without their angle brackets."""
    tags = f"regexp_extract_all({html}, {literal(_LINK_OR_META_TAG_PATTERN)}, 2)"
    return f"filter({tags}, tag -> tag <> '')"


def extract_tag_reference(tag: str) -> str:
    """Extract the URL reference from a canonical link or meta refresh tag; null for other tags."""
    canonical_pattern = literal(r"(?i)(?:\A|\s)canonical(?:\s|\z)")
    reference = f"""CASE
        WHEN {tag} ILIKE 'link%' AND {_extract_attribute(tag, "rel")} RLIKE {canonical_pattern}
            THEN {_extract_attribute(tag, "href")}
        WHEN {tag} ILIKE 'meta%' AND {_extract_attribute(tag, "http-equiv")} ILIKE 'refresh'
            THEN {_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN)}
        END"""
    return f"replace(btrim({reference}, ' \\t\\n\\r'), '&amp;', '&')"


def resolve_reference(reference: str, base_url: str) -> str:
    """Resolve to an absolute URL; null for same-page references or hostless ones like `mailto:`."""
    origin = f"concat({_extract_scheme(base_url)}, '://', {host(base_url)})"
    base_dir = _replace(path(base_url), r"/[^/]*\z")
    return f"""CASE
        WHEN {reference} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*://' THEN {reference}
        WHEN {reference} = '' OR {reference} RLIKE '^(#|[A-Za-z][A-Za-z0-9+.-]*:)' THEN NULL
        WHEN startswith({reference}, '//') THEN concat({_extract_scheme(base_url)}, ':', {reference})
        WHEN startswith({reference}, '/') THEN concat({origin}, {reference})
        WHEN startswith({reference}, '?') THEN concat({origin}, {path(base_url)}, {reference})
        ELSE concat({origin}, {base_dir}, '/', {reference})
        END"""


def remove_dot_segments(url: str) -> str:
    """Normalize a URL as `address` does, and resolve the `.` and `..` segments in its path."""
    terminated_path = _replace(path(url), r"(?<=/\.|/\.\.)\z", "/")
    segments = f"""aggregate(split({terminated_path}, '/'), cast(array() AS array<string>), (kept, part) ->
        CASE part
        WHEN '.' THEN kept
        WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
        ELSE array_append(kept, part)
        END)"""
    return _with_path(url, f"concat_ws('/', {segments})")


def _with_path(url: str, new_path: str) -> str:
    full_url = f"concat({_extract_scheme(url)}, '://', {host(url)}, {new_path}, {_extract_query(url)})"
    return f"if(contains({url}, '://'), {full_url}, NULL)"


def _extract_scheme(url: str) -> str:
    return _lower(f"substring_index({url}, '://', 1)")


def _extract_query(url: str) -> str:
    return _extract(url, "://[^?#]*([^#]*)")


def _extract_attribute(tag: str, name: str) -> str:
    value_pattern = r"""(?<=")[^"]*|(?<=')[^']*|[^\s"']*"""
    return _extract(tag, rf"""(?i)\s{name}\s*=\s*["']?({value_pattern})""")


def _extract(text: str, pattern: str) -> str:
    return f"coalesce(regexp_extract({text}, {literal(pattern)}, 1), '')"


def _replace(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def _lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
