"""Allow or block pages by url rules, also under their other addresses.

A page's redirects and canonical links say that several addresses are one page. Rules
are applied to every address; connected components over those links then carry a
decision to the aliases that no rule fits. Allowing takes precedence over blocking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators.graph import connected_components, materialize

ALLOW, BLOCK = "allow", "block"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.

    Empty for a null url and for one without ``://``.
    """
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for the host."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """The url without scheme and fragment, which names one page."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)
    return F.concat(url_host(url), url_path(url), query)


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of each page's canonical link and redirect in its markup.

    Targets that begin with ``/`` are completed from the page's own url; other
    relative targets, and urls without a host, are left out.
    """
    tag = r"(?is)<{}\b(?=[^>]*\b{}\s*=\s*[\"']?{}\b)[^>]*\b{}\s*=\s*[\"']?{}([^\"'>\s]+)"
    canonical = tag.format("link", "rel", "canonical", "href", "")
    refresh = tag.format("meta", "http-equiv", "refresh", "content", r"[^\"'>]*?url\s*=\s*")
    html = F.col("html")
    marked = pages.where(F.lower(html).rlike("canonical|http-equiv"))
    links = marked.select("url", F.explode(F.array(
        F.regexp_extract(html, canonical, 1), F.regexp_extract(html, refresh, 1))).alias("to"))
    scheme = F.regexp_extract("url", r"^[^/?#]*:", 0)
    target = (F.when(F.col("to").contains("://"), F.col("to"))
              .when(F.col("to").startswith("//"), F.concat(scheme, "to"))
              .when(F.col("to").startswith("/"),
                    F.concat(scheme, F.lit("//"), url_host(F.col("url")), "to")))
    return links.select("url", target.alias("target")).where("target is not null")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of each url that a rule fits.

    ``urls`` has distinct ``host`` and ``path``. ``rules`` has ``rule_host``,
    ``rule_path`` and ``verdict``. A rule fits its host and all subdomains where the
    path begins with the rule's; the longest wins, and allowing wins between equals.
    """
    # Only endings with as many labels as some rule has can fit, however long the host.
    longest = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    labels = F.slice(F.reverse(F.split("host", r"\.")), 1, longest)
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.reverse(F.slice(labels, 1, i)), "."))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"))
    return (urls.withColumn("ending", F.explode(endings))
            .join(rules, F.col("ending") == F.col("rule_host"))
            .where(F.col("path").startswith(F.col("rule_path")))
            .groupBy("host", "path").agg(best.alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Every page's ``host``, ``path``, ``rule`` and ``verdict``.

    Reads ``page_id``, ``url`` and ``html``; ``links`` (``url``, ``target``) adds redirects
    known from elsewhere, such as a crawler's log. Where a rule fits, its verdict holds.
    Otherwise the page is allowed if a rule allows one of its aliases, blocked if one
    blocks an alias, and else allowed; its ``rule`` is null. A null url, or one
    without a host, has empty host and path. Returns one row per row of ``pages``.
    """
    known = page_links(pages)
    if links is not None:
        known = known.unionByName(links.select("url", "target"))
    ends = materialize(known.select(
        _address(F.col("url")).alias("u"), _address(F.col("target")).alias("v"),
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        url_host(F.col("target")).alias("to_host"), url_path(F.col("target")).alias("to_path"))
        .where("host != '' and to_host != '' and u != v").distinct())

    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"), _address(F.col("url")).alias("at"))
    aliases = (ends.select(F.col("u").alias("node"), "host", "path")
               .unionByName(ends.select(F.col("v").alias("node"), F.col("to_host").alias("host"),
                                        F.col("to_path").alias("path"))))
    urls = parsed.select("host", "path").unionByName(aliases.select("host", "path")).distinct()
    decided = materialize(fitting_rules(urls, rules))
    judged = parsed.join(decided, ["host", "path"], "left")
    if ends.isEmpty():
        alias_verdict = F.lit(None).cast("string")
    else:
        groups = materialize(connected_components(ends.select("u", "v")))
        verdicts = (groups.join(aliases.distinct(), "node").join(decided, ["host", "path"])
                    .groupBy("component").agg(F.min("verdict").alias("alias_verdict")))
        named = groups.join(verdicts, "component").select(F.col("node").alias("at"),
                                                          "alias_verdict")
        judged = judged.join(named, "at", "left")
        alias_verdict = F.col("alias_verdict")
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("verdict", alias_verdict, F.lit(ALLOW)).alias("verdict"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict)."""
    each = [F.struct(F.lit(host).alias("rule_host"), F.lit(path).alias("rule_path"),
                     F.lit(verdict).alias("verdict")) for host, path, verdict in rules]
    return spark.range(1).select(F.explode(F.array(*each)).alias("rule")).select("rule.*")
