"""URL allowlist and blocklist filtering with site rules and glob rules.

Both rule types are compiled into a :class:`~cellsieve.llm.globs.GlobAutomaton`, which matches all
patterns in a single pass over a URL. Rows are evaluated without a shuffle.
"""

import re
import string
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsieve.functions.udfs import batch_udf
from cellsieve.llm.columns import quoted_column_names, text_or_empty, unique_column_name
from cellsieve.llm.globs import GlobAutomaton

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Hosts and paths that rarely contain useful training text.
LOW_VALUE_GLOBS = dict.fromkeys(
    [
        "*casino*/**",
        "*pills*/**",
        "*porn*/**",
        "*spam*/**",
        "*.xxx/**",
        "**/cart",
        "**/checkout/**",
        "**/login",
        "**/wp-admin/**",
        "**.exe",
        "**.zip",
    ],
    BLOCK,
)


def extract_host(url: Column) -> Column:
    """Return the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    host = F.regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Return the lowercase host and path, normalised so that URL variants cannot bypass a rule.

    Both are percent-decoded once; a ``%`` outside a valid escape is preserved. User info, port and
    trailing dots are removed from the host, and empty, ``.`` and ``..`` path segments are resolved
    (RFC 3986). Runtime is linear in the length of the URL.
    """
    hostname = F.regexp_replace(extract_host(url), r"(?s)^.*@|:[0-9]*+\z", "")
    host = F.regexp_replace(_percent_decode(hostname), r"(?<!\.)\.++\z", "")
    absolute_path = F.concat(F.lit("/"), _percent_decode(extract_path(url)))
    path = F.regexp_replace(absolute_path, r"/(?:\.?(?:/|\z))++", "/")
    # Re-encode slashes in the decoded host so they are not mistaken for the start of the path.
    host_and_path = F.concat(F.replace(host, F.lit("/"), F.lit("%2f")), path)
    return batch_udf(_resolve_parent_segments, "string")(F.lower(host_and_path))


def with_verdicts(
    pages: DataFrame,
    sites: Mapping[str, str],
    globs: Mapping[str, str] = LOW_VALUE_GLOBS,
    default: str = ALLOW,
) -> DataFrame:
    """Add or replace the host, path, rule, glob and verdict columns for each row's ``url``.

    ``sites`` maps rules like ``example.net/en/`` to a verdict. A site rule matches its host and all
    subdomains by path prefix. The longest matching ``rule`` sets the verdict, with ties going to
    the first listed. If none matches, the first ``glob`` matching the :func:`canonical_url` is
    used, then ``default``. A null URL or one without ``://`` has an empty host and path.
    """
    match_col = unique_column_name(pages, "judged")
    with_matches = pages.withColumn(
        match_col, _match_url_rules(F.col("url"), sites, globs)
    )
    site = F.col(match_col)["site"]
    glob = F.col(match_col)["glob"]
    return with_matches.withColumns(
        {
            "host": extract_host(F.col("url")),
            "path": extract_path(F.col("url")),
            "rule": site["rule"],
            "glob": glob["rule"],
            "verdict": F.coalesce(site["verdict"], glob["verdict"], F.lit(default)),
        }
    ).drop(match_col)


def drop_blocked(
    pages: DataFrame,
    sites: Mapping[str, str],
    globs: Mapping[str, str] = LOW_VALUE_GLOBS,
    default: str = ALLOW,
) -> DataFrame:
    """Keep the rows that :func:`with_verdicts` allows, leaving all columns unchanged."""
    match_col = unique_column_name(pages, "judged")
    verdict = F.coalesce(
        f"{match_col}.site.verdict", f"{match_col}.glob.verdict", F.lit(default)
    )
    with_matches = pages.withColumn(
        match_col, _match_url_rules(F.col("url"), sites, globs)
    )
    return with_matches.where(verdict == ALLOW).select(quoted_column_names(pages))


def _percent_decode(text: Column) -> Column:
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _resolve_parent_segments(urls: pa.Array) -> pa.Array:
    """Resolve ``..`` path segments, processing only the few URLs that contain them."""

    def resolve(url: str) -> str:
        host, *segments = url.split("/")
        stack = []
        for segment in segments:
            if segment == "..":
                del stack[-1:]
            else:
                stack.append(segment)
        return "/".join([host, *stack]) + ("/" if segments[-1] == ".." else "")

    has_parent_segment = pc.match_substring(urls, "/..")
    resolved = [resolve(url) for url in urls.filter(has_parent_segment).to_pylist()]
    return pc.replace_with_mask(urls, has_parent_segment, pa.array(resolved, urls.type))


def _match_url_rules(
    url: Column, sites: Mapping[str, str], globs: Mapping[str, str]
) -> Column:
    if not {*sites.values(), *globs.values()} <= {ALLOW, BLOCK} or any(
        "/" not in s for s in sites
    ):
        raise ValueError(
            "A site rule is host/path, and every verdict is allow or block"
        )
    site_rules = [
        (
            subdomain_prefix + re.sub(r"[*?\\]", r"\\\g<0>", site) + "**",
            site,
            sites[site],
        )
        for site in sorted(sites, key=len, reverse=True)
        for subdomain_prefix in ("", "*.")
    ]
    glob_rules = [(glob, glob, verdict) for glob, verdict in globs.items()]
    return F.struct(
        _first_matching_rule(
            site_rules, F.concat(extract_host(url), extract_path(url))
        ).alias("site"),
        _first_matching_rule(glob_rules, canonical_url(url)).alias("glob"),
    )


def _first_matching_rule(rules: Sequence[tuple[str, str, str]], text: Column) -> Column:
    """Return the rule and verdict of the first (pattern, rule, verdict) that matches, or null."""
    automaton = GlobAutomaton([pattern for pattern, _, _ in rules])
    result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
    rule_results = pa.array([rule[1:] for rule in rules], result_type)

    def match_batch(texts: pa.Array) -> pa.Array:
        return rule_results.take(automaton.first_match(texts))

    return batch_udf(match_batch, "struct<rule: string, verdict: string>")(text)
