"""Pattern-based URL allow and block rules, implemented with built-in Spark functions only.

A rule is a host followed by a path prefix, such as ``example.com/de/``. It matches that host and all its
subdomains. ``*`` matches any characters, an omitted host matches any host, and a trailing ``$`` anchors
the rule to the end of the address. The path may include a query string, as in ``/*?*session=``.

To avoid a cross join of rules and URLs, rules are stored in an inverted index. Each rule is keyed by the
required token that appears in the fewest URLs. URLs are joined to the index on their tokens, and regular
expressions are evaluated only for the resulting candidates.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from blockweir.errors import ConfigurationError
from blockweir.functions.basics import unique_column_name
from blockweir.llm.frames import text_or_empty
from blockweir.operators.joins import lookup_join
from blockweir.session import get_shuffle_partitions
from blockweir.sources.scratch import materialized

VERDICTS = ("allow", "block")

# Broadcast the rules if their regexes total at most this many bytes; otherwise use a shuffle join.
MAX_BROADCAST_BYTES = 16 << 20

_TILES_PER_PARTITION = 8
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN = "[A-Za-z0-9]+"
# Skip rule tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Index key for rules with no tokens. It is added to every URL if any such rules exist.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has the columns ``rule`` and ``verdict`` (``allow`` or ``block``). The longest matching rule takes
    precedence. Ties go to ``block``, then to the lexicographically last rule. If nothing matches, ``rule`` is null
    and the verdict is ``default``. The host extends from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII
    letters lowercased. The path extends to ``?`` or ``#`` and preserves case.

    A URL that is null, empty or missing ``://`` gets an empty host and path. Long URLs are not truncated. Null and
    empty rules are ignored, duplicate rules count once, and an unknown verdict raises ``ConfigurationError``.
    Duplicate pages are preserved, and empty input returns no rows. Other columns pass through unchanged, including
    nulls, unless an output column of the same name overwrites them.
    """
    if default not in VERDICTS:
        raise ConfigurationError(
            f"the default verdict must be one of {', '.join(VERDICTS)}"
        )
    host, path, query = (
        regexp_extract(text_or_empty(url_column), _URL_PARTS, group)
        for group in (1, 2, 3)
    )
    host = _ascii_lower(host)
    address_column = unique_column_name("_address", pages)
    match_column = unique_column_name("_best", pages)
    pages = pages.withColumns(
        {"host": host, "path": path, address_column: concat(host, path, query)}
    )

    precedence = struct(length("rule"), col("verdict") == "block", "rule", "verdict")
    best_matches = (
        candidate_rules(pages.select(col(address_column).alias("address")), rules)
        .filter(regexp_like("address", "pattern"))
        .groupBy(col("address").alias(address_column))
        .agg(F.max(precedence).alias(match_column))
    )
    result_columns = {
        "rule": col(match_column)["rule"],
        "verdict": coalesce(col(match_column)["verdict"], lit(default)),
    }
    return (
        lookup_join(pages, best_matches, address_column)
        .withColumns(result_columns)
        .drop(address_column, match_column)
    )


def candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` (host, path and query) to its candidate rules.

    Adds the ``token``, ``rule``, ``verdict`` and ``pattern`` columns.
    """
    compiled = _compile_rules(rules)
    pattern_bytes, invalid_count, tokenless_count = compiled.agg(
        coalesce(F.sum(octet_length("pattern")), lit(0)),
        count("*") - count_if(col("verdict").isin(*VERDICTS)),
        count_if(size("tokens") == 0),
    ).first()
    if invalid_count:
        raise ConfigurationError(
            f"{invalid_count} rules have a verdict other than {' or '.join(VERDICTS)}"
        )

    token_array = array_distinct(regexp_extract_all("address", lit(_TOKEN), 0))
    token = explode(
        array_append(token_array, _CATCH_ALL_TOKEN) if tokenless_count else token_array
    ).alias("token")
    rule_tokens = compiled.withColumn("token", explode_outer("tokens")).fillna(
        _CATCH_ALL_TOKEN, "token"
    )
    if pattern_bytes <= MAX_BROADCAST_BYTES:
        tokens = addresses.select("address", token)
        token_usage = tokens.join(
            broadcast(rule_tokens.select("token").distinct()), "token", "left_semi"
        ).groupBy("token")
        return tokens.join(
            broadcast(_index_by_rarest_token(rule_tokens, token_usage.count())), "token"
        )
    tokens = addresses.select("address").distinct().select("address", token)
    token_usage = materialized(tokens.groupBy("token").count())
    return _salted_join(
        tokens,
        materialized(_index_by_rarest_token(rule_tokens, token_usage)),
        token_usage,
    )


def _index_by_rarest_token(
    rule_tokens: DataFrame, token_counts: DataFrame
) -> DataFrame:
    """Key each rule by its token with the lowest ``count``."""
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    rules = rule_tokens.join(token_counts, "token", "left").groupBy(
        "rule", "verdict", "pattern"
    )
    return rules.agg(min_by("token", sort_key).alias("token"))


def _salted_join(
    tokens: DataFrame, index: DataFrame, token_counts: DataFrame
) -> DataFrame:
    """Join addresses to rules, salting skewed tokens such as ``www`` and replicating their rules to each bucket.

    There are fewer than ``_TILES_PER_PARTITION`` times the shuffle partition count of these tokens, so they are
    safe to broadcast.
    """
    num_buckets = _TILES_PER_PARTITION * get_shuffle_partitions(tokens.sparkSession)
    rows_per_bucket = (
        1 + (token_counts.agg(F.sum("count")).first()[0] or 0) // num_buckets
    )
    hot_tokens = token_counts.select(
        "token", ceil(col("count") / rows_per_bucket).alias("tiles")
    ).filter("tiles > 1")
    num_salts = coalesce("tiles", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_tokens), "token", "left")
            .withColumn("tile", salt)
            .drop("tiles")
        )

    salted = add_salt(tokens, pmod(xxhash64("address"), num_salts))
    return salted.join(
        add_salt(index, explode(sequence(lit(0), num_salts - 1))), ["token", "tile"]
    ).drop("tile")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules and add each rule's regex and the tokens that a matching address must contain."""
    is_end_anchored = col("rule").endswith("$")
    body = regexp_replace("rule", r"\$\z", "")
    raw_host = regexp_extract(body, "^[^/?]*", 0)
    host = coalesce(nullif(_ascii_lower(raw_host), lit("")), lit("*"))
    path_and_query = substr(body, length(raw_host) + 1)
    pattern = concat(
        lit(r"(?s)^(?>(?:[^/?]*\.)?"),
        _wildcard_to_regex(host, any_character="[^/?]"),
        lit("(?![^/?]))"),
        _wildcard_to_regex(path_and_query, any_character="."),
        when(is_end_anchored, r"\z").otherwise(""),
    )
    normalized_rule = concat(
        host, lit("/"), path_and_query, when(is_end_anchored, "").otherwise("*")
    )
    tokens = array_distinct(regexp_extract_all(normalized_rule, lit(_WHOLE_TOKEN), 0))
    distinct_rules = (
        rules.select("rule", "verdict").filter(col("rule") != "").distinct()
    )
    return distinct_rules.withColumns({"pattern": pattern, "tokens": tokens})


def _wildcard_to_regex(text: Column, any_character: str) -> Column:
    """Convert a wildcard pattern to a regex, using atomic groups to avoid catastrophic backtracking.

    A literal between two wildcards matches only its first occurrence. Later occurrences cannot produce a better
    match, and trying them all would multiply the runtime by the URL length for each wildcard.
    """
    escaped = regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
    atomic_pattern = regexp_replace(
        escaped, r"\*++([^*]++)(?=\*)", f"(?>{any_character}{{0,}}?$1)"
    )
    return regexp_replace(atomic_pattern, r"\*+", f"{any_character}*")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
