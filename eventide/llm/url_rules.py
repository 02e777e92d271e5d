"""Decide by their urls which pages to block: by stated rules first, then by rules learned from labels.

A url is taken apart into tokens: its scheme, the words of its host and path
and the names of its query's fields.  FP-growth finds the combinations of
tokens that occur often in labelled urls, and those that nearly always come
with the label "block" become rules.  As one fitting rule is enough, a rule
that contains a shorter one is dropped.

To find the rules that fit a url, each rule is filed under its rarest token;
a url looks up its tokens there and compares only the rules it finds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import settle

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLOCK = "label=block"


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """The url's host, port and user name included, lower-cased in ASCII; empty for null or without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _CAPITALS, _CAPITALS.lower())


def path_of(url: Column) -> Column:
    """The url's path up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def stated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest of the rules ``(verdict, host, path)`` that fits, else null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = None
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(rule_path))
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if found is None else found


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a url, such as ``host=net``, ``path=en`` or ``query=page``; numbers are left out."""

    def words(kind: str, text: Column) -> Column:
        found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]*\p{L}[\p{L}\p{N}_]*"), F.lit(0))
        return F.transform(found, lambda word: F.concat(F.lit(f"{kind}="), word))

    rest = F.regexp_extract(url, r"\?([^#]*)", 1)
    names = F.transform(F.split(rest, "&"), lambda field: F.substring_index(field, "=", 1))
    scheme = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1)).otherwise("")
    parts = [words("scheme", scheme), words("host", host_of(url)), words("path", path_of(url)), words("query", F.array_join(names, " "))]
    return F.coalesce(F.array_distinct(F.concat(*parts)), F.array().cast("array<string>"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (with ``tokens``) joined with each of the ``rules`` whose tokens they all have."""
    found = urls.withColumn("token", F.explode("tokens")).join(rules.withColumnRenamed("filed_under", "token"), "token")
    return found.where(F.size(F.array_except("needs", "tokens")) == 0).drop("token")


def learn_rules(labelled: DataFrame, url: str, blocked: str, min_rows: int = 20, min_support: float = 0.001, min_confidence: float = 0.8) -> DataFrame:
    """``needs`` (tokens), ``filed_under``, ``confidence`` and ``support`` of each rule for blocking.

    ``blocked`` is true for urls to block; rows without url or label are left
    out, and repeated rows count each.  A rule's tokens occur together with the label in ``min_rows``
    rows and in ``min_support`` of all, and ``min_confidence`` of the urls that
    have them are to be blocked.  Without labelled rows there are no rules.
    """
    label = F.when(F.col(f"`{blocked}`"), F.array(F.lit(_BLOCK))).otherwise(F.array().cast("array<string>"))
    rows = labelled.where(F.col(f"`{url}`").isNotNull() & F.col(f"`{blocked}`").isNotNull())
    rows = settle(rows.select(F.concat(url_tokens(F.col(f"`{url}`")), label).alias("tokens")), "labelled-urls")
    n = rows.count()
    if not n:
        return labelled.sparkSession.createDataFrame([], "needs array<string>, filed_under string, confidence double, support double")
    mined = FPGrowth(itemsCol="tokens", minSupport=min(1.0, max(min_support, min_rows / n)), minConfidence=min_confidence).fit(rows)
    rules = mined.associationRules.where(F.col("consequent")[0] == _BLOCK).select(F.sort_array("antecedent").alias("needs"), "confidence", "support")
    rules = rules.withColumn("rule", F.xxhash64("needs"))
    tokens = mined.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = rules.select("rule", F.explode("needs").alias("token")).join(tokens, "token").groupBy("rule").agg(F.min(F.struct("freq", "token"))["token"].alias("filed_under"))
    rules = settle(rules.join(rarest, "rule").select("needs", "filed_under", "confidence", "support"), "url-rules")
    shorter = rules.select(F.col("needs"), "filed_under")
    longer = fitting_rules(rules.select(F.col("needs").alias("tokens")), shorter).where(F.size("needs") < F.size("tokens"))
    return settle(rules.join(longer.select(F.col("tokens").alias("needs")).distinct(), "needs", "left_anti"), "shortest-url-rules")


def judge_urls(pages: DataFrame, learned: DataFrame, stated: Sequence[tuple[str, str, str]] = (), url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``learned_rule``.

    A page that a stated rule fits gets its verdict.  Any other is blocked if
    a learned rule fits, of which ``learned_rule`` names the surest (of equal ones the first), and
    allowed if none does.  Null urls and those without ``://`` have an empty host and path and
    are allowed.  Columns of these names are replaced; repeated rows stay.
    """
    new = ["host", "path", "rule", "verdict", "learned_rule"]
    own = [F.col(f"p.`{c}`") for c in pages.columns if c.lower() not in new]
    urls = pages.select(F.col(f"`{url}`").alias("url")).where("url is not null").distinct()
    urls = urls.where(stated_rule(host_of(F.col("url")), path_of(F.col("url")), stated).isNull())
    found = fitting_rules(urls.select("url", url_tokens(F.col("url")).alias("tokens")), learned)
    surest = F.min(F.struct((-F.col("confidence")).alias("less"), F.array_join("needs", " ").alias("name")))["name"]
    found = found.groupBy("url").agg(surest.alias("learned_rule"))
    link = F.col(f"p.`{url}`")
    judged = pages.alias("p").join(found.alias("f"), link == F.col("f.url"), "left")
    rule = stated_rule(host_of(link), path_of(link), stated)
    verdict = F.coalesce(rule["verdict"], F.when(F.col("f.learned_rule").isNotNull(), "block").otherwise("allow"))
    return judged.select(*own, host_of(F.coalesce(link, F.lit(""))).alias("host"), path_of(F.coalesce(link, F.lit(""))).alias("path"), rule["rule"].alias("rule"), verdict.alias("verdict"), "f.learned_rule")
