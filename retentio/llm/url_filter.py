"""URL verdicts from hand-written rules and from the reputation of hosts.

Each page with a known outcome (poor or fine) is evidence on its host.  A host with few pages says
little by itself, so its share of poor pages is shrunk towards that of its registered domain, the
domain's towards that of its suffix, and the suffix's towards that of all pages.  Each step is a
beta-binomial prior whose strength follows from how much the groups of that level really differ.
A group's own pages take no part in its prior, so none counts twice.
A host is blocked when its share is above the limit even at the lower bound of its posterior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions.columns import digamma_int
from retentio.llm.stored import stored
from retentio.operators.skew import frequent_keys, join_unique

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: (verdict, host, path): fits the host and its subdomains where the url's path starts so.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Second-level names that belong to the suffix below a country code, as in ``co.uk``.
SHARED_NAMES = "ac|co|com|edu|gov|net|org"
#: Marks that running text hardly uses; a page is poor above this share of them.
JUNK_MARKS = "#*$%|"
JUNK_SHARE = 0.01
#: A host is blocked when its share of poor pages surely exceeds this.
MOST_POOR = 0.25
#: Standard deviations between the posterior's mean and its lower bound (95 % one-sided).
BOUND = 1.645
#: The least and largest correlation of outcomes within a group; a prior then weighs 1 to 999 pages.
CORRELATION = (0.001, 0.5)


def url_host(url: Column | str = "url") -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), LETTERS, LETTERS.lower())


def url_path(url: Column | str = "url") -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """struct(rule, verdict) of the longest rule that fits the columns ``host`` and ``path``, else null.

    Of rules of equal length the first listed counts.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_outcomes(pages: DataFrame) -> DataFrame:
    """(url, poor): 1 where over a hundredth of the page's characters are junk marks, else 0; null without html."""
    marks = F.length("html") - F.length(F.translate("html", JUNK_MARKS, ""))
    return pages.select("url", (marks > JUNK_SHARE * F.length("html")).cast("int").alias("poor"))


def _with_domain(hosts: DataFrame) -> DataFrame:
    """Add the registered domain and its suffix; an address of digits is its own domain and suffix."""
    name = F.regexp_replace("host", r"^.*@|:[0-9]*$", "")
    suffix = F.regexp_extract("name", rf"(?<![^.])((?:{SHARED_NAMES})\.[a-z]{{2}}|[^.]*)$", 1)
    rest = F.expr("left(name, length(name) - length(suffix) - 1)")
    return (
        hosts.withColumn("name", name)
        .withColumn("suffix", F.when(F.col("name").rlike(r"^[0-9.]*$"), F.col("name")).otherwise(suffix))
        .withColumn("domain", F.when(F.col("name") == F.col("suffix"), F.col("name")).otherwise(F.concat_ws(".", F.substring_index(rest, ".", -1), "suffix")))
        .drop("name")
    )


def _shrunk(groups: DataFrame) -> DataFrame:
    """Posterior of each group's poor share, Beta(a, b), from its counts and that of its ``parent``.

    The correlation of outcomes within groups comes from how far the groups' counts spread beyond
    those of one common share.
    """
    others = F.col("parent.a") + F.col("parent.b") - F.col("n")
    groups = groups.withColumn("prior", (F.col("parent.a") - F.col("poor")) / others).drop("parent")
    spread = F.when(F.col("n") > 0, F.pow(F.col("poor") - F.col("n") * F.col("prior"), 2) / (F.col("n") * F.col("prior") * (1 - F.col("prior"))) - 1)
    level = groups.agg(F.try_divide(F.sum(spread), F.sum(F.greatest(F.col("n") - 1, F.lit(0)))).alias("correlation"))
    least, most = (F.lit(c) for c in CORRELATION)
    level = level.select(F.greatest(least, F.least(most, F.coalesce("correlation", least))).alias("correlation"))
    weight = 1 / F.col("correlation") - 1
    found = groups.crossJoin(F.broadcast(level)).withColumn("a", F.col("poor") + weight * F.col("prior"))
    found = found.withColumn("b", F.col("n") - F.col("poor") + weight * (1 - F.col("prior"))).drop("correlation", "prior")
    return found.withColumn("share", F.col("a") / (F.col("a") + F.col("b")))


def _trigamma(x: str) -> Column:
    """Derivative of the digamma function: six steps of its recurrence, then the asymptotic series."""
    z = F.col(x) + 6
    inv, inv2 = 1 / z, 1 / (z * z)
    series = inv + inv2 / 2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 / 30)))
    return sum((1 / F.pow(F.col(x) + j, 2) for j in range(6)), series)


def host_reputation(urls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(host, n, poor, share, least_share) for every host of ``urls(url)`` and ``outcomes(url, poor)``.

    ``share`` is the posterior mean of its share of poor pages and ``least_share`` the lower bound,
    taken on the log-odds scale.  Hosts without outcomes get what their domain suggests.
    """
    seen = urls.select(url_host().alias("host"), F.lit(None).cast("int").alias("poor")).unionAll(outcomes.select(url_host().alias("host"), F.col("poor").cast("int")))
    counts = seen.where("host <> ''").groupBy("host").agg(F.count("poor").alias("n"), F.coalesce(F.sum("poor"), F.lit(0)).alias("poor"))
    hosts = stored(_with_domain(counts), "hosts")
    total = [F.sum("n").alias("n"), F.sum("poor").alias("poor")]
    domains = stored(hosts.groupBy("suffix", "domain").agg(*total), "domains")
    suffixes = domains.groupBy("suffix").agg(*total)
    # Half a page of each kind keeps the first share off 0 and 1; one page of that mix is its prior.
    overall = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all"), F.coalesce(F.sum("poor"), F.lit(0)).alias("all_poor"))
    share = (F.col("all_poor") + 0.5) / (F.col("all") + 1)
    overall = overall.select(F.struct((F.col("all_poor") + share).alias("a"), (F.col("all") - F.col("all_poor") + 1 - share).alias("b")).alias("parent"))
    parent = F.struct("a", "b").alias("parent")
    suffixes = _shrunk(stored(suffixes.crossJoin(F.broadcast(overall)), "suffixes"))
    domains = _shrunk(stored(domains.join(suffixes.select("suffix", parent), "suffix"), "domain-priors"))
    hosts = _shrunk(stored(hosts.join(domains.select("suffix", "domain", parent), ["suffix", "domain"]), "host-priors"))
    low = digamma_int("a") - digamma_int("b") - BOUND * F.sqrt(_trigamma("a") + _trigamma("b"))
    return hosts.select("host", "n", "poor", "share", (1 / (1 + F.exp(-low))).alias("least_share"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, most_poor: float = MOST_POOR) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages(page_id, url)``.

    The longest fitting rule decides, else the host's reputation.  A url that is null or has no
    ``://`` has an empty host, which nothing speaks against: it is allowed.  Repeated rows each get
    their verdict.
    """
    blocked = stored(host_reputation(pages, outcomes).where(F.col("least_share") > most_poor).select("host", F.lit(True).alias("poor_host")), "blocked-hosts")
    rows = pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    rows = join_unique(rows, blocked, "host", frequent_keys(rows, "host")).withColumn("found", matching_rule(rules))
    verdict = F.coalesce("found.verdict", F.when(F.col("poor_host"), "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every page; the pages' own content gives the outcomes."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, page_outcomes(pages))
