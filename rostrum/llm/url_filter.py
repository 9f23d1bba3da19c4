"""Allowing and blocking URLs by pattern rules. Built-in functions only.

Each rule is filed under one token that every URL it fits must have: of its literal tokens, the one that is rarest
among the URLs. A URL's tokens fetch its few candidate rules by a join, and only those run their regular expression.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.llm.skew import salted_join
from rostrum.operators.joins import fits_broadcast
from rostrum.workspace import materialize_as_table

_TOKEN = "[A-Za-z0-9]+"
# A token beside a wildcard may be only a part of the URL's token.
_LITERAL_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Every URL has this token. It fetches the rules that have no literal one.
_MATCH_ALL_TOKEN = ""
_URL_COLUMNS = ["id", "host", "path"]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    *,
    id_column: str = "page_id",
    url_column: str = "url"
) -> DataFrame:
    """Give each row's id, ``host`` and ``path``, the ``rule`` that decides, if any, and its ``verdict``.

    The host follows the first ``://`` and has A to Z lower-cased. The path follows it up to ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. Repeated rows are each returned.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``, in which ``*`` stands for any characters. A rule
    fits its host and all subdomains, if the path starts with its own. The longest rule wins; of equally long ones
    the last by verdict, so "block" before "allow", then by text. A null host or path fits any, and a rule without
    a verdict is ignored. A URL that no rule fits gets ``default``.
    """
    identity = pages[id_column]
    url = F.coalesce(pages[url_column].cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", part) for part in (1, 2)
    )
    urls = pages.filter(identity.isNotNull()).select(
        identity.alias("id"),
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    tokens = F.array_union(
        F.regexp_extract_all(F.concat("host", "path"), F.lit(_TOKEN), 0),
        F.array(F.lit(_MATCH_ALL_TOKEN)),
    )
    probes = urls.withColumn("token", F.explode_outer(tokens))

    index = materialize_as_table(
        index_rules(rules, probes.select("token")), "rule-index"
    )
    if fits_broadcast(index):
        candidates = probes.join(F.broadcast(index), "token")
    else:
        candidates = salted_join(probes, index, "token", "uses", F.col("id"))
    winners = (
        candidates.filter(F.regexp_like(F.concat("host", "path"), "regex"))
        .groupBy(_URL_COLUMNS)
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return urls.join(winners, _URL_COLUMNS, "left").select(
        F.col("id").alias(id_column), "host", "path", "winner.rule", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Each distinct ``rule`` with its ``verdict`` and ``regex``, its rarest ``token``, and that token's ``uses``."""
    host = F.translate(
        F.coalesce(rules["host"], F.lit("*")), ascii_uppercase, ascii_lowercase
    )
    path = F.coalesce(rules["path"], F.lit(""))
    literals = F.regexp_extract_all(
        F.concat(host, F.lit("/"), path, F.lit("*")), F.lit(_LITERAL_TOKEN), 0
    )
    choices = rules.filter(rules["verdict"].isNotNull()).select(
        F.concat(host, path).alias("rule"),
        rules["verdict"],
        _build_rule_regex(host, path).alias("regex"),
        F.explode(
            F.when(F.size(literals) > 0, literals).otherwise(
                F.array(F.lit(_MATCH_ALL_TOKEN))
            )
        ).alias("token"),
    )
    wanted = choices.select("token").distinct()
    if fits_broadcast(wanted):
        url_tokens = url_tokens.join(F.broadcast(wanted), "token", "left_semi")
    uses = materialize_as_table(
        url_tokens.groupBy("token").agg(F.count("*").alias("uses")), "token-uses"
    )
    return (
        choices.join(uses, "token", "left")
        .fillna(0, ["uses"])
        .groupBy("rule", "verdict", "regex")
        .agg(F.min(F.struct("uses", "token")).alias("rarest"))
        .select("rule", "verdict", "regex", "rarest.*")
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    """A rule's expression for host and path. Atomic groups keep wildcards in the path from backtracking."""

    def translated(pattern: Column, wildcard: str) -> Column:
        return F.replace(
            F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"),
            F.lit("*"),
            F.lit(wildcard),
        )

    return F.format_string(
        r"(?s)^(?:[^/]*\.)?%s(?=/|\z)(?>%s)",
        translated(host, "[^/]*"),
        translated(path, ")(?>.*?"),
    )
