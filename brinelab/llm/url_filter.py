"""URL filtering with allow and block rules, using only built-in Spark functions.

Each rule is indexed by its most selective literal token: the one that appears in the fewest URLs. URLs are joined
to that index on their tokens, and only the few candidate rules have their regular expression evaluated. The cost
therefore scales with the number of URLs, not URLs times rules.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelab.llm.frames import pack_columns, unpack_columns
from brinelab.operators.joins import broadcast_if_small, lookup_join

# Added to every URL's tokens so that rules without a literal token are still evaluated.
_WILDCARD_TOKEN = "*"
_MAX_BROADCAST_RULES = 200_000


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (``verdict``, ``rule``) pairs."""
    rows = [F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules]
    rule_array = F.array(*rows).cast("array<struct<verdict: string, rule: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the best matching ``rule``, and its ``verdict``.

    ``rules`` has a ``verdict`` (allow or block) and a ``rule`` such as ``example.com/shop/``. A rule matches its
    host and all subdomains, ignoring ASCII case, and matches the path by prefix. ``*`` is a wildcard in either
    part. The longest rule takes precedence; ties go to block over allow, then to the rule that sorts last. If no
    rule matches, ``rule`` is null and the verdict is ``default``. Rules with a null field are ignored.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path from there to ``?`` or
    ``#``. Both are empty for a null URL or one without ``://``. Duplicate rows are preserved.
    """
    parts = [
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    ]
    parsed = pack_columns(pages, host=_ascii_lower(parts[0]), path=parts[1]).withColumn(
        "address", F.concat("host", "path")
    )
    tokens = F.array_distinct(F.regexp_extract_all("address", F.lit("[A-Za-z0-9]+"), 0))
    url_tokens = (
        parsed.select("address")
        .distinct()
        .withColumn("token", F.explode(F.array_append(tokens, _WILDCARD_TOKEN)))
    )

    candidates = url_tokens.join(
        broadcast_if_small(build_rule_index(rules, url_tokens), _MAX_BROADCAST_RULES),
        "token",
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    best_matches = (
        candidates.filter(F.rlike("address", "pattern"))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
    )
    with_verdicts = lookup_join(
        parsed, best_matches.select("address", "best.rule", "best.verdict"), "address"
    )
    return unpack_columns(
        with_verdicts.fillna({"verdict": default}), "host", "path", "rule", "verdict"
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its regex ``pattern`` and its least frequent ``token`` in ``url_tokens``."""
    host = _ascii_lower(F.substring_index("rule", "/", 1))
    path = F.substr("rule", F.length(host) + 1)
    # Skip tokens next to a wildcard or at the end of the path prefix, as they may match only part of a URL token.
    literals = F.regexp_extract_all(
        F.concat(host, F.lit("/"), path, F.lit("*")),
        F.lit("(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"),
        0,
    )
    rule_tokens = (
        rules.select("rule", "verdict")
        .dropna()
        .withColumn("token", F.explode_outer(literals))
    )
    rule_tokens = rule_tokens.fillna({"token": _WILDCARD_TOKEN})

    distinct_tokens = broadcast_if_small(rule_tokens.select("token").distinct())
    frequencies = (
        url_tokens.join(distinct_tokens, "token", "left_semi").groupBy("token").count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        lookup_join(rule_tokens, frequencies, "token")
        .groupBy("rule", "verdict")
        .agg(F.min(sort_key)["token"].alias("token"))
        .withColumn("pattern", _build_rule_regex(host, path))
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build the regex for a rule. Atomic groups prevent backtracking on paths with many wildcards."""
    host, path = (
        F.regexp_replace(part, r"[\\.^$|?+()\[\]{}]", r"\\$0") for part in (host, path)
    )
    return F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        F.replace(host, F.lit("*"), F.lit("[^/]*")),
        F.lit(r"(?=/|\z)"),
        F.regexp_replace(path, r"\*([^*]*)", "(?>.*?$1)"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
