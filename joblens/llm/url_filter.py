"""Allow or block pages using glob rules on their URLs. All rules are evaluated in a single pass over each URL."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    struct,
    substring_index,
    translate,
    try_url_decode,
)

from joblens.llm.batches import map_text_batches, to_struct_array
from joblens.llm.tables import row_as_struct, with_fields
from joblens.llm.wildcards import WildcardAutomaton

ALLOW, BLOCK = "allow", "block"

# The automaton's input is a URL's raw host and path, followed by their canonical forms. None of the four fields can
# contain this separator, so a wildcard never matches across fields.
_SEPARATOR = "#"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Matches a URL if ``host`` matches its host or a parent domain, and ``path`` matches a prefix of its path.

    Both are globs. A path ending in ``$`` must match the whole path. Hosts are case-insensitive; paths are not.
    Rules match the canonical URL (see `canonicalize_host_and_path`), so equivalent forms cannot bypass them.
    Set ``as_written`` to match the raw URL instead.
    """

    verdict: str
    host: str
    path: str = ""
    as_written: bool = False

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or _SEPARATOR in self.name:
            raise ValueError(f"Not a valid rule: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        host = self.host.encode().lower().decode()
        globs = [
            f"*.{host}",
            self.path[:-1] if self.path.endswith("$") else self.path + "*",
        ]
        match_any = ["*", "*"]
        return _SEPARATOR.join(
            globs + match_any if self.as_written else match_any + globs
        )


# Host patterns that indicate gambling, adult content, pharmacy spam, link farms and advertising.
_BLOCKED_HOSTS = (
    "*casino*",
    "*poker*",
    "*-bets.*",
    "betting*",
    "*porn*",
    "xxx",
    "adult-*",
    "escort*",
    "*-pills*",
    "*viagra*",
    "spam-*",
    "*link-farm*",
    "ads.*.*",
    "ads-*",
    "adserver*",
    "ad[0-9].*.*",
)
# Path patterns for account pages, cart and checkout pages, and non-prose files.
_BLOCKED_PATHS = (
    "*/wp-admin/",
    "*/wp-login.php",
    "*/cgi-bin/",
    "/login$",
    "/logout$",
    "/cart$",
    "/checkout/",
    "*.exe$",
    "*.apk$",
    "*.zip$",
    "*.torrent$",
    "*.css$",
    "*.min.js$",
    "*.jpg$",
    "*.png$",
    "*.gif$",
    "*.mp[34]$",
)
BLOCKLIST_RULES = (
    *(UrlRule(BLOCK, host) for host in _BLOCKED_HOSTS),
    *(UrlRule(BLOCK, "*", path) for path in _BLOCKED_PATHS),
)


class UrlFilter:
    """Classifies a URL by the longest matching rule in ``rules``, falling back to ``fallbacks`` and then ``default``.

    Ties on length go to block rules, then to the name that sorts first.
    """

    def __init__(
        self,
        rules: Iterable[UrlRule],
        fallbacks: Iterable[UrlRule] = BLOCKLIST_RULES,
        default: str = ALLOW,
    ):
        def sort_by_precedence(url_rules: Iterable[UrlRule]) -> list[UrlRule]:
            return sorted(
                set(url_rules),
                key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name),
            )

        rules, fallbacks = sort_by_precedence(rules), sort_by_precedence(fallbacks)
        self._automaton = WildcardAutomaton(
            [rule.pattern for rule in rules + fallbacks]
        )
        outcomes = [
            *((rule.name, rule.verdict, None) for rule in rules),
            *((None, rule.verdict, rule.name) for rule in fallbacks),
            (None, default, None),
        ]
        rule, verdict, fallback = (
            pa.array(values, pa.string()) for values in zip(*outcomes)
        )
        self._outcomes = to_struct_array(rule=rule, verdict=verdict, fallback=fallback)

    def transform(self, pages: DataFrame) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``fallback`` columns derived from each row's ``url``.

        The host follows the first ``://``, with A-Z lowercased, and the path ends at any query or fragment.
        Neither is truncated, and both are empty if the URL is null, empty or has no ``://``. Duplicate rows get
        the same verdict, empty input gives empty output, and existing columns with these names are replaced.
        """
        parsed = with_fields(pages, parse_host_and_path(col("url")))
        raw_cols = col("host"), col("path")
        match_key = format_string(
            _SEPARATOR.join([".%s", "%s"] * 2),
            *raw_cols,
            *canonicalize_host_and_path(*raw_cols),
        )
        outcome = map_text_batches(
            match_key,
            "rule string, verdict string, fallback string",
            lambda: self._decide,
        )
        return with_fields(parsed, outcome)

    def keep_allowed(self, pages: DataFrame) -> DataFrame:
        """Return the allowed rows with their original columns unchanged."""
        return (
            self.transform(pages.select(row_as_struct(pages), "url"))
            .filter(col("verdict") == ALLOW)
            .select("row.*")
        )

    def _decide(self, match_keys: pa.Array) -> pa.Array:
        resolved = [
            _resolve_parent_segments(key) if "/.." in key else key
            for key in match_keys.to_numpy(zero_copy_only=False)
        ]
        return self._outcomes.take(self._automaton.first_match(resolved))


def parse_host_and_path(url: Column) -> Column:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return struct(
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    )


def canonicalize_host_and_path(host: Column, path: Column) -> tuple[Column, Column]:
    """Strip the host's userinfo, port and trailing dots; percent-decode the path and drop empty and ``.`` segments."""
    hostname = regexp_replace(substring_index(host, "@", -1), r":[0-9]*+\z", "")
    # Escape plus signs first, because try_url_decode uses form decoding and would turn them into spaces.
    decoded_path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    normalized_path = regexp_replace(
        concat(lit("/"), decoded_path), r"/(?:/|\./|\.\z)*+", "/"
    )
    return rtrim(hostname, lit(".")), replace(
        normalized_path, lit(_SEPARATOR), lit("%23")
    )


def _resolve_parent_segments(match_key: str) -> str:
    """Resolve ``..`` segments in the canonical path, which is the last field of ``match_key``."""
    prefix, _, path = match_key.rpartition(_SEPARATOR)
    segments: list[str] = []
    for segment in (path + "/" * path.endswith("/..")).split("/")[1:]:
        if segment == "..":
            del segments[-1:]
        else:
            segments.append(segment)
    return f"{prefix}{_SEPARATOR}/{'/'.join(segments)}"
