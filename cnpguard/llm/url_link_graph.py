"""URL filter: fixed host and path rules, and link-graph trust for everything they leave open.

Links in the pages give a graph of hosts. Trust starts at hosts whose pages the rules
allow and flows along links, as in personalised PageRank. Distrust starts at hosts whose
pages the rules block. Every other host has it by the share of its own links that lead to
distrusted hosts, however many others link there. A host that no rule decides is blocked when its distrust outweighs its trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpguard.sources.tables import read_table, write_and_reload

# (host, path prefix, verdict): a rule holds for the host and its subdomains; the longest one wins.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

DAMPING = 0.85
ROUNDS = 12
# A host is a seed when this share of its pages is under rules of one verdict.
SEED_SHARE = 0.5
# A fully blocked host has a distrust of 1; less than this share of it is ignored.
MIN_DISTRUST = 0.1

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host and path of a URL; both are empty where it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def rule_match(host: F.Column, path: F.Column, rules=RULES) -> tuple[F.Column, F.Column]:
    """Text and verdict of the longest rule that covers a URL, null where none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, prefix, decision in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        covers = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(prefix))
        text = F.when(covers, F.lit(rule_host + prefix)).otherwise(text)
        verdict = F.when(covers, F.lit(decision)).otherwise(verdict)
    return text, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links between different hosts: columns (src, dst, weight, evidence).

    The weights of a source add up to 1. ``evidence`` counts one more link that leads
    nowhere, so that a host with a single link is judged less surely than one with many.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    links = pages.where("host != ''").select(F.col("host").alias("src"), target.alias("dst")).select(
        "src", F.translate("dst", _UPPER, _LOWER).alias("dst")).where("src != dst").groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n"))
    total = links.groupBy("src").agg(F.sum("n").alias("total"))
    return links.join(total, "src").select(
        "src", "dst", (F.col("n") / F.col("total")).alias("weight"), (F.col("n") / (F.col("total") + 1)).alias("evidence"))


def propagate(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """Trust and distrust of every host that has any: columns (host, trust, distrust).

    ``seeds`` has the columns host, trust and distrust with starting mass. Trust moves
    from a linking host to the linked one by the weight of the link. A host's distrust is
    the mean distrust of the hosts it links to, so it doesn't depend on who else links to
    them. A seed keeps at least its starting mass, and each further step along links counts
    ``damping`` times as much.
    """
    both = links.select(F.col("src").alias("host"), F.col("dst").alias("to"), "weight", F.lit(0.0).alias("back")).unionByName(
        links.select(F.col("dst").alias("host"), F.col("src").alias("to"), F.lit(0.0).alias("weight"), F.col("evidence").alias("back")))
    moves = write_and_reload(both, "host_links")
    scores = seeds
    if not moves.take(1):
        return scores
    for step in range(1, rounds + 1):
        moved = scores.where("trust + distrust > 0").join(moves, "host").select(
            F.col("to").alias("host"), (F.col("trust") * F.col("weight") * damping).alias("trust"),
            (F.col("distrust") * F.col("back") * damping).alias("distrust"))
        scores = seeds.withColumn("least", F.col("distrust")).withColumn("distrust", F.lit(0.0)).unionByName(
            moved.withColumn("least", F.lit(0.0))).groupBy("host").agg(
            F.sum("trust").alias("trust"), F.greatest(F.sum("distrust"), F.max("least")).alias("distrust"))
        if step % 4 == 0 or step == rounds:  # keep the plan short
            scores = write_and_reload(scores, "host_scores")
    return scores


def judge_urls(pages: DataFrame, rules=RULES, id_column: str = "page_id") -> DataFrame:
    """Verdict of every page: (id, host, path, rule, verdict, trust, distrust).

    Pages with a null URL or one without ``://`` have an empty host, which no rule and no
    link reaches, so they are allowed. Hosts in no link keep only their own seed mass.
    Repeated rows are judged alike and count each for their host. Null html has no links.
    """
    host, path = url_parts(F.col("url"))
    rule, verdict = rule_match(F.col("host"), F.col("path"), rules)
    named = pages.select(F.col(id_column), "html", host.alias("host"), path.alias("path")).withColumn(
        "rule", rule).withColumn("ruled", verdict)
    shares = named.where("host != ''").groupBy("host").agg(
        F.avg((F.coalesce("ruled", F.lit("")) == "allow").cast("double")).alias("allowed"),
        F.avg((F.coalesce("ruled", F.lit("")) == "block").cast("double")).alias("blocked"))
    seeds = write_and_reload(shares.select(
        "host", F.when(F.col("allowed") >= SEED_SHARE, F.col("allowed")).otherwise(0.0).alias("trust"),
        F.when(F.col("blocked") > SEED_SHARE, F.col("blocked")).otherwise(0.0).alias("distrust")), "host_seeds")
    scores = propagate(seeds, host_links(named)).select(F.col("host").alias("scored"), "trust", "distrust")
    bad = (F.col("distrust") >= MIN_DISTRUST) & (F.col("distrust") > F.col("trust"))
    return named.drop("html").join(scores, F.col("host") == F.col("scored"), "left").select(
        id_column, "host", "path", "rule",
        F.coalesce("ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of every crawled page's URL."""
    return judge_urls(read_table(spark, source_dir, "pages"))
