"""Column expressions for parsing URLs. All components are empty if the URL is null or has no ``://``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PATTERN, group_index
    )


def extract_host(url: Column) -> Column:
    """Extract the host: the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def reversed_host_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site and its subdomains together, e.g. ``org,example,blog)/a?x=1&y=2``.

    The key ignores the scheme, credentials, a leading ``www``, default ports, the fragment and query parameter order.
    """
    host = F.regexp_replace(
        F.substring_index(extract_host(url), "@", -1), r"^www[0-9]*\.|:[0-9]*\z", ""
    )
    port = F.regexp_extract(extract_host(url), r":(?!(?:80|443)\z)[0-9]+\z", 0)
    path = F.when(extract_path(url) == "", "/").otherwise(extract_path(url))
    sorted_query = F.array_join(
        F.sort_array(F.split(_extract_url_part(url, 3), "&")), "&"
    )
    base_key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")"), path
    )
    return F.concat_ws(
        "?", base_key, F.when(_extract_url_part(url, 3) != "", sorted_query)
    )
