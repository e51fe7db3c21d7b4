"""URL filter: fixed rules first, then a tree of path templates learned per host.

A path is a row of segments. Digits become a wildcard at once. Going down the
tree of a host, a segment stays literal only if enough pages share it and its
labelled pages differ clearly from those of its siblings; all others, variable or
statistically alike, merge into one wildcard branch. A template is rejected when
the smoothed share of its clean labelled pages is too low.

A null url, or one without ``://``, has an empty host and path. Pages without
labels count as unlabelled; repeated labels of an id count once and the worst
holds. Repeated rows are judged alike; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources.tables import read_table

#: (host, start of the path, verdict); the longest rule that fits a url wins.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Segments of a path that templates tell apart; deeper ones belong to their branch.
DEPTH = 3
#: A literal segment needs this many pages and this share of its parent's pages.
MIN_PAGES, MIN_SHARE = 20, 0.02
#: Standard deviations between the labels of a branch and its siblings, or they merge.
MIN_DIFFERENCE = 3.0
#: Purity starts at the corpus's own, weighted like this many labelled pages.
PRIOR_PAGES = 10
MIN_PURITY = 0.5

WILDCARD = "*"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def fixed_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as a string, and its verdict; both null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for rule_host, start, what in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        rule, verdict = F.when(fits, rule_host + start).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def _sums(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "bad")])


def path_templates(paths: DataFrame) -> DataFrame:
    """Adds ``template`` and ``purity`` to distinct paths (host, s1 ... sDEPTH, pages, labelled, bad)."""
    total = paths.agg(*[F.sum(c) for c in ("labelled", "bad")]).first()
    clean = 1 - (total[1] or 0) / (total[0] or 1)
    paths = paths.withColumn("template", F.lit(""))
    for depth in range(1, DEPTH + 1):
        seg, node = f"s{depth}", ["host", "template"]
        children = _sums(paths, *node, seg).checkpoint()
        parents = _sums(children, *node).select(*node, *[F.col(c).alias(f"all_{c}") for c in ("pages", "labelled", "bad")])
        others = F.col("all_labelled") - F.col("labelled")
        rate = F.col("all_bad") / F.nullif("all_labelled", F.lit(0))
        difference = F.abs(F.col("bad") / F.nullif("labelled", F.lit(0)) - (F.col("all_bad") - F.col("bad")) / F.nullif(others, F.lit(0)))
        spread = F.sqrt(rate * (1 - rate) * (F.lit(1) / F.nullif("labelled", F.lit(0)) + F.lit(1) / F.nullif(others, F.lit(0))))
        literal = (
            (F.col("pages") >= F.greatest(F.lit(MIN_PAGES), F.col("all_pages") * MIN_SHARE)) & (difference > MIN_DIFFERENCE * spread)
        )
        kept = children.join(parents, node).where(literal).select(*node, seg, F.lit(True).alias("literal"))
        step = F.when(F.col(seg) == "", "").otherwise(F.concat(F.lit("/"), F.when(F.col("literal"), F.col(seg)).otherwise(WILDCARD)))
        paths = paths.join(kept, [*node, seg], "left").withColumn("template", F.concat("template", step)).drop("literal").checkpoint()
    purity = (F.col("labelled") - F.col("bad") + PRIOR_PAGES * clean) / (F.col("labelled") + PRIOR_PAGES)
    stats = _sums(paths, "host", "template").select("host", "template", purity.alias("purity"))
    return paths.drop("pages", "labelled", "bad").join(stats, ["host", "template"])


def judge_urls(pages: DataFrame, labels: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Every page's host, path, fixed rule (or null), verdict, template and the template's purity.

    ``labels`` (id, bad) marks some pages, by their id, as bad (1) or clean (0).
    """
    url = F.coalesce(pages[url_col], F.lit(""))
    rows = pages.select(pages[id_col].alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    segments = F.filter(F.split(F.regexp_replace("path", "[0-9]+", "#"), "/"), lambda s: s != "")
    names = [f"s{k}" for k in range(1, DEPTH + 1)]
    rows = rows.withColumn("segments", segments).select(
        "page_id", "host", "path", *[F.coalesce(F.get("segments", F.lit(k)), F.lit("")).alias(s) for k, s in enumerate(names)]
    )
    marks = labels.where("id is not null").groupBy("id").agg(F.max("bad").alias("bad"))
    counted = rows.join(marks, rows["page_id"] == marks["id"], "left").groupBy("host", *names).agg(
        F.count(F.lit(1)).alias("pages"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )
    judged = path_templates(counted.checkpoint())
    rule, verdict = fixed_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")
    return rows.join(judged, ["host", *names]).select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "template", "purity"
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judges every page's url. Labels carry the id of the page that a text came from."""
    labels = read_table(spark, sf_dir, "labels").select(
        F.col("doc_id").alias("id"), F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0).alias("bad")
    )
    return judge_urls(read_table(spark, sf_dir, "pages"), labels)
