"""URL patterns shared by the search grid and the page operators."""

from __future__ import annotations

# An absolute http(s) URL with a host: scheme (any case), "://", then a
# character that is not "/", "?" or "#".
VALID_URL = r"(?i)^https?://[^/?#]"
