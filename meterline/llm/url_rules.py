"""Allow and block rules for URLs.

Each URL is expanded into the suffixes of its host and the leading folders of
its path. Every combination is looked up among the rules by the first eight
hex digits of its SHA-256 digest, an equi-join on short keys; the full digest
and the rest of the rule's path then confirm the match. The longest rule wins.

Only as many labels and folders are expanded as the rules themselves have, so
a URL with thousands of dots costs no more than others.

Defined results: a null URL or one without ``://`` has an empty host and path.
URLs that no rule fits get the default verdict and a null rule. Of two equal
rules with different verdicts, ``block`` wins. Each input row gives one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.shared import lower_ascii


def rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """Rules written like ``example.com/en/``, with their verdicts."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules.items()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (``page_id``, ``url``)."""
    rules = rules.select("rule", "verdict", lower_ascii(F.substring_index("rule", "/", 1)).alias("rule_host"))
    rules = rules.withColumn("rule_path", F.expr("substring(rule, length(rule_host) + 1)"))
    rules = rules.withColumn("folder", F.regexp_extract("rule_path", "(?s)^(.*/)?", 0))
    slashes = lambda c: F.length(c) - F.length(F.replace(c, F.lit("/"), F.lit("")))
    most = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(slashes(F.col("folder")))).first()
    labels, folders = most[0] or 1, most[1] or 0
    rules = rules.withColumn("digest", _digest(F.col("rule_host"), F.col("folder")))
    rules = rules.groupBy(F.left("digest", F.lit(8)).alias("short")).agg(F.collect_set(F.struct(
        F.length("rule").alias("size"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict", "rule_path", "digest")).alias("rules"))

    place = F.locate("://", F.col("url"))
    rest = F.when(place > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    parts = pages.select("page_id", rest.alias("rest")).select(
        "page_id", lower_ascii(F.regexp_extract("rest", "^[^/?#]*", 0)).alias("host"), F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))
    hosts = F.expr(f"transform(sequence(1, {labels}), i -> substring_index(host, '.', -i))")
    paths = F.expr(f"transform(sequence(0, {folders}), i -> if(i = 0, '', if(length(path) - length(replace(path, '/', '')) >= i, concat(substring_index(path, '/', i), '/'), null)))")
    suffixes = parts.select("page_id", "host", "path", F.posexplode(F.array_distinct(hosts)).alias("h", "suffix"), paths.alias("folders"))
    keys = suffixes.select("page_id", "host", "path", "h", "suffix", F.posexplode("folders").alias("f", "prefix")).where("prefix is not null")
    keys = keys.select("page_id", "host", "path", (F.col("h") + F.col("f") == 0).alias("first"), _digest(F.col("suffix"), F.col("prefix")).alias("own"))

    matched = keys.join(rules, F.left("own", F.lit(8)) == F.col("short"), "left")
    fitting = F.array_max(F.filter("rules", lambda rule: (rule["digest"] == F.col("own")) & F.startswith(F.col("path"), rule["rule_path"])))
    judged = matched.groupBy("page_id", "host", "path").agg(F.max(fitting).alias("best"), F.count_if("first").alias("copies"))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
