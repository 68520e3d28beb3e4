"""URL filtering by a policy list and by association rules mined from labelled URLs.

A policy names hosts and paths to block or allow. For URLs that no policy covers,
FP-growth finds combinations of URL tokens that nearly always go with one verdict
among the labelled URLs; such a rule applies where all its tokens occur. Rules are
looked up by one of their tokens, so no URL is compared with every rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
Policy = list[tuple[str, str, str]]  # verdict, host, path


def split_urls(rows: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower case) and ``path``; both are empty without a ``://``."""
    after = F.when(F.instr(F.col(url), "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    return rows.withColumn("host", F.translate(F.regexp_extract(after, "^[^/?#]*", 0), UPPER, LOWER)).withColumn(
        "path", F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1))


def apply_policy(rows: DataFrame, policy: Policy) -> DataFrame:
    """Add ``rule`` and ``ruled``, the policy that fits ``host`` and ``path`` and its verdict, else null.

    A policy fits its host and all subdomains where the path starts with its path;
    of several, the longest wins.
    """
    fits = [F.when((F.endswith(F.concat(F.lit("."), F.col("host")), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(path)),
                   F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("ruled")))
            for verdict, host, path in sorted(policy, key=lambda p: -len(p[1] + p[2]))]
    best = F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,ruled:string>")
    return rows.withColumn("best", best).withColumn("rule", F.col("best.rule")).withColumn("ruled", F.col("best.ruled")).drop("best")


def url_tokens() -> F.Column:
    """Distinct words of ``host`` and ``path``; a word of the host differs from the same one in the path."""
    words = "filter(split({}, '[^\\\\p{{L}}\\\\p{{N}}]+'), w -> w <> '')"
    return F.expr(f"array_distinct(concat(transform({words.format('host')}, w -> concat('.', w)),"
                  f" transform({words.format('path')}, w -> concat('/', w))))")


def telling_tokens(pages: DataFrame, support: float) -> DataFrame:
    """The ``tokens`` worth mining, as ``token``: frequent, and found with a policy and without one.

    No rule with another token could be both mined and used. Of tokens that occur in
    exactly the same rows one is enough; else a popular URL with a long path would have
    FP-growth list every subset of its words. Rows are told apart by their tokens'
    hashes: two sums and a count. There are at most (tokens per row) / ``support``.
    """
    places = F.xxhash64("tokens")
    found = (pages.select(F.explode("tokens").alias("token"), F.col("ruled").isNotNull().alias("labelled"),
                          F.shiftrightunsigned(places, 33).alias("high"), places.bitwiseAND((1 << 31) - 1).alias("low"))
             .groupBy("token").agg(F.count("*").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low"),
                                   F.max("labelled").alias("with"), F.min("labelled").alias("always")))
    least = pages.agg((F.count("*") * support).alias("least"))
    frequent = found.join(F.broadcast(least), F.col("n") >= F.col("least")).where("with AND NOT always")
    return frequent.groupBy("n", "high", "low").agg(F.min("token").alias("token")).select("token")


def mine_rules(pages: DataFrame, support: float = 0.002, confidence: float = 0.9, known: float = 1 / 3) -> DataFrame:
    """Rules (tokens, verdict, confidence) from rows with ``tokens`` and, where a policy fits, its ``rule`` and ``ruled``.

    ``support`` is the least share of all rows that hold a rule's tokens and verdict,
    ``confidence`` the least share with that verdict among the labelled rows that hold
    its tokens. Two conditions keep out broad tokens, such as a top-level domain: of
    all rows with the tokens, a share of ``known`` is labelled, and the verdict comes
    from more than one policy. What a single policy says ends where that policy ends.
    """
    labels = F.array(F.lit("=0"), F.concat(F.lit("=1"), "ruled"), F.concat(F.lit("=2"), "rule"))
    labels = F.when(F.col("ruled").isNull(), F.array().cast("array<string>")).otherwise(labels)
    telling = F.broadcast(telling_tokens(pages, support).withColumn("item", F.col("token")))
    items = (pages.select(F.monotonically_increasing_id().alias("row"), labels.alias("labels"), "tokens")
             .select("row", "labels", F.explode_outer("tokens").alias("token")).join(telling, "token", "left").groupBy("row").agg(F.collect_list("item").alias("told"), F.first("labels").alias("labels"))
             .select(F.concat("told", "labels").alias("items")))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(items).freqItemsets.selectExpr(
        "array_sort(filter(items, i -> i NOT LIKE '=%')) AS tokens", "array_contains(items, '=0') AS labelled",
        "substring(get(filter(items, i -> i LIKE '=1%'), 0), 3) AS verdict", "exists(items, i -> i LIKE '=2%') AS single", "freq")
    sets = sets.where("size(tokens) > 0")
    totals = sets.where("verdict IS NULL AND NOT single").groupBy("tokens").agg(
        F.max("freq").alias("n_rows"), F.expr("max(freq) FILTER (WHERE labelled)").alias("n_labelled"))
    # a policy that alone gives the verdict is as frequent as the verdict, so it is always found
    said = sets.where("verdict IS NOT NULL").groupBy("tokens", "verdict").agg(
        F.max("freq").alias("n"), F.expr("coalesce(max(freq) FILTER (WHERE single), 0)").alias("n_single"))
    return (said.where("n_single < n").join(totals, "tokens").withColumn("confidence", F.expr("n / n_labelled"))
            .where((F.col("confidence") >= confidence) & (F.expr("n_labelled / n_rows") >= known))
            .select("tokens", "verdict", "confidence"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, verdict) for the token sets that some rule fits; the most confident rule decides.

    Every rule is filed under its rarest token among the rules, and tried only on sets with it.
    """
    uses = rules.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("uses"))
    filed = (rules.withColumn("key", F.xxhash64("tokens", "verdict")).withColumn("token", F.explode("tokens")).join(uses, "token")
             .groupBy("key").agg(F.min_by("token", F.struct("uses", "token")).alias("token"), F.first("tokens").alias("needed"),
                                 F.first("verdict").alias("verdict"), F.first("confidence").alias("confidence")))
    sets = urls.select("tokens").distinct()
    return (sets.withColumn("token", F.explode("tokens")).join(filed, "token").where("size(array_except(needed, tokens)) = 0")
            .groupBy("tokens").agg(F.max_by("verdict", F.struct("confidence", F.size("needed"), "verdict")).alias("mined")))


def judge(pages: DataFrame, policy: Policy, url: str = "url", support: float = 0.002, confidence: float = 0.9) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (block or allow) to every row.

    The policy's verdicts are the labels that rules for the other URLs are mined
    from. URLs that neither covers are allowed, null and malformed ones too. Input
    columns of these names are replaced.
    """
    ruled = apply_policy(split_urls(pages, url), policy).withColumn("tokens", url_tokens())
    rules = mine_rules(ruled, support, confidence)
    mined = match_rules(ruled.where("ruled IS NULL"), rules)
    return (ruled.join(mined, "tokens", "left").withColumn("verdict", F.coalesce("ruled", "mined", F.lit("allow")))
            .drop("tokens", "ruled", "mined"))
