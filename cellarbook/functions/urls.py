"""URL helpers based on string operations, so malformed URLs never raise an error."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, regexp_extract, when

from cellarbook.functions.text import first_capture

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"


def absolute_url(link: Column, page_url: Column) -> Column:
    """Resolve scheme-relative (``//x``) and root-relative (``/x``) links against the page URL. Others are unchanged."""
    scheme = regexp_extract(page_url, rf"\A({_SCHEME})//[^/?#]", 1)
    origin = regexp_extract(page_url, rf"\A({_SCHEME}//[^/?#]++)", 1)
    return concat(
        when(link.startswith("//"), scheme)
        .when(link.startswith("/"), origin)
        .otherwise(""),
        link,
    )


def query_parameter(url: Column, name: str) -> Column:
    """Return the undecoded value of the first query parameter with exactly this name, or null if absent."""
    return first_capture(url, rf"\A[^?#]*+\?(?:[^#]*?&)??\Q{name}\E=([^&#]*+)")
