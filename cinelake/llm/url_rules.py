"""Allow and block rules over urls.

A rule names a host with its subdomains and the start of a path. Each rule is
filed under one word that every url it fits must hold: of all such words, the
one the fewest urls have. A url's words fetch the rules filed under them, and
only those run their regular expression. All of it is plain DataFrame work.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import sized_broadcast

DEFAULT_VERDICT = "allow"


def _rule_row(rule: str, verdict: str) -> tuple[str, str, str, list[str]]:
    host, slash, path = rule.partition("/")
    if not host or not slash:
        raise ValueError(f"a rule is a host, a slash and the start of a path: {rule!r}")
    # The last part of the path may go on in the url, so it is no whole word of it.
    words = [w for w in [*host.lower().split("."), *path.split("/")[:-1]] if w and "." not in w]
    return rule, verdict, f"^([^/]*\\.)?{_literal(host.lower())}/{_literal(path)}", words


def _literal(text: str) -> str:
    return re.sub(r"([^\w/-])", r"\\\1", text)


def host_and_path(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z folded) and path of a url column; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substr({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """``<key>, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` maps rules such as ``example.org/docs/`` to ``allow`` or ``block``. The
    longest rule that fits gives the verdict; of equally long ones, the last in
    alphabetical order. Urls that no rule fits are allowed, null ones and those without a host
    among them, with a null rule. Repeated rows are each judged; an empty table
    gives no rows.
    """
    spark = pages.sparkSession
    host, path = host_and_path("url")
    urls = pages.select(F.col(key), F.col(url).cast("string").alias("url")).select(F.col(key), host.alias("host"), path.alias("path"))
    rows = [_rule_row(rule, verdict) for rule, verdict in rules.items()]
    listed = spark.createDataFrame(rows, "rule string, verdict string, pattern string, words array<string>")
    subject = F.concat("host", "path")
    words = urls.where("path <> ''").select(key, "host", "path", F.explode(F.array_distinct(F.split(subject, r"[./]"))).alias("word"))

    literals = listed.select("rule", F.explode("words").alias("word"))
    seen = words.join(sized_broadcast(literals.select("word").distinct()), "word").groupBy("word").count()
    rarest = literals.join(seen, "word", "left").groupBy("rule").agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    filed = listed.drop("words").join(rarest, "rule")

    fits = words.join(sized_broadcast(filed), "word").where(F.regexp_like(subject, F.col("pattern")))
    order = F.struct(F.length("rule").alias("size"), F.col("rule"), F.col("verdict"))
    # Equal urls of one key are one group; a common url alone is spread by its keys.
    best = fits.groupBy(key, "host", "path").agg(F.max(order).alias("best"))
    joined = urls.alias("u").join(best.alias("b"), F.col(f"u.{key}").eqNullSafe(F.col(f"b.{key}")) & (F.col("u.host") == F.col("b.host")) & (F.col("u.path") == F.col("b.path")), "left")
    return joined.select(f"u.{key}", "u.host", "u.path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
