"""URL filtering by host reputation with empirical-Bayes shrinkage.

A host with few judged pages says little about itself, so its rate of good
pages is shrunk towards that of its registered domain, which is shrunk
towards its suffix, which is shrunk towards the whole table.  At each level
the strength of the prior is estimated from how much the rates of the
level's members differ beyond chance (beta-binomial method of moments).
A page is blocked when even the upper bound of its host's rate is low.

Outcomes are labels where the pages have them, else a check of the page's
content.  The host's name never counts, so its verdict comes from its pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.storage import stored

MIN_GOOD_RATE = 0.5
BOUND_DEVIATIONS = 1.96
MIN_PAGE_WORDS = 50
MAX_SYMBOL_SHARE = 0.1
# A page is unwanted if more than this share of its visible words is among the words below.
MAX_UNWANTED_SHARE = 0.02
UNWANTED_WORDS = ["betting", "casino", "jackpot", "pills", "poker", "porn", "viagra", "xxx"]
# Second labels under which a country's domains are registered, as in example.co.uk.
SHARED_LABELS = {
    "ae": "ac co gov mil net org sch", "ar": "com edu gob gov int mil net org tur", "at": "ac co gv or",
    "au": "asn com edu gov id net org", "bd": "ac com edu gov mil net org", "bo": "com edu gob net org",
    "br": "adv art blog com eco edu eng gov ind inf jus leg mil net org tv", "cn": "ac com edu gov mil net org",
    "co": "com edu gov mil net nom org", "cr": "ac co ed fi go or sa", "cy": "ac com gov net org",
    "do": "com edu gob gov net org", "ec": "com edu fin gob gov info med net org", "eg": "com edu gov net org sci",
    "es": "com edu gob nom org", "fr": "asso com gouv nom prd tm", "gh": "com edu gov org",
    "gr": "com edu gov net org", "gt": "com edu gob ind net org", "hk": "com edu gov idv net org",
    "hu": "co info org", "id": "ac biz co desa go mil my net or sch web", "il": "ac co gov idf k12 muni net org",
    "in": "ac co edu firm gen gov ind mil net nic org res", "jp": "ac ad co ed go gr lg ne or",
    "ke": "ac co go info me mobi ne or sc", "kr": "ac co es go hs kg mil ms ne or pe re sc",
    "lk": "ac com edu gov net org", "ma": "ac co gov net org", "mx": "com edu gob net org",
    "my": "com edu gov mil name net org", "ng": "com edu gov mil net org sch", "np": "com edu gov net org",
    "nz": "ac co cri geek gen govt health iwi kiwi maori mil net org parliament school",
    "pe": "com edu gob mil net nom org", "ph": "com edu gov mil net ngo org", "pk": "com edu gov net org",
    "pl": "com edu gov info net org waw", "pt": "com edu gov org", "py": "com edu gov net org", "ro": "com org",
    "sa": "com edu gov med net org sch", "sg": "com edu gov net org per", "sv": "com edu gob org",
    "th": "ac co go in mi net or", "tr": "av bel biz com edu gen gov info k12 mil name net org pol tv web",
    "tw": "club com edu gov idv mil net org", "tz": "ac co go ne or sc", "ua": "com edu gov in kiev net org",
    "ug": "ac co com go ne or org sc", "uk": "ac co gov ltd me net nhs org plc police sch",
    "uy": "com edu gub mil net org", "ve": "co com edu gob net org web", "vn": "ac com edu gov info net org",
    "za": "ac co edu gov law mil net nom org school web", "zm": "ac co com edu gov net org", "zw": "ac co gov org",
}
SHARED_SUFFIXES = [f"{label}.{country}" for country, labels in SHARED_LABELS.items() for label in labels.split()]


@dataclass(frozen=True)
class UrlRule:
    """Applies to a host, all its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    allow: bool


URL_RULES = [
    UrlRule("com", "/", True),
    UrlRule("example.com", "/en/", False),
    UrlRule("www.example.com", "/en/", True),
    UrlRule("net", "/es/", False),
    UrlRule("net", "/fr/", False),
]


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def is_address(host: str) -> Column:
    """Whether a host is an IP address, which has no domain above it."""
    return F.col(host).rlike(r"^(\d{1,3}(\.\d{1,3}){3}(:\d*)?$|\[)")


def registered_domain(host: str) -> Column:
    """The last two labels of a host name, three below a shared suffix such as co.uk; the host if it has fewer.

    An IP address is its own domain.
    """
    last = F.substring_index(host, ".", -2)
    shared = F.regexp_replace(last, r":\d*$", "").isin(SHARED_SUFFIXES)
    return F.when(is_address(host), F.col(host)).when(shared, F.substring_index(host, ".", -3)).otherwise(last)


def domain_suffix(host: str) -> Column:
    """What domains are registered under, such as com or co.uk; ``ip`` for IP addresses."""
    name = F.regexp_replace(host, r":\d*$", "")
    last = F.substring_index(name, ".", -2)
    return F.when(is_address(host), "ip").when(last.isin(SHARED_SUFFIXES), last) \
        .otherwise(F.substring_index(name, ".", -1))


def matching_rule(rules: list[UrlRule], host: str = "host", path: str = "path") -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col(host) == rule.host) | F.col(host).endswith("." + rule.host)) & F.col(path).startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"),
                         F.lit("allow" if rule.allow else "block").alias("verdict"))
        out = F.when(fits, named).otherwise(out)
    return out


def page_outcome(html: str) -> Column:
    """1 if a page has enough visible words, and few symbols and unwanted words among them, else 0; null pages get 0."""
    visible = F.regexp_replace(F.coalesce(F.col(html), F.lit("")),
                               r"(?is)<(script|style|head|nav|footer)\b.*?</\1\s*>|<[^>]*>|&\w+;", " ")
    words = F.size(F.array_remove(F.split(visible, r"\s+"), ""))
    symbols = F.length(F.regexp_replace(visible, r"[^#*$%|!]+", ""))
    unwanted = F.regexp_count(visible, F.lit(rf"(?i)\b({'|'.join(UNWANTED_WORDS)})\b"))
    return ((words >= MIN_PAGE_WORDS) & (symbols <= MAX_SYMBOL_SHARE * F.length(visible))
            & (unwanted <= MAX_UNWANTED_SHARE * words)).cast("int")


def _prior_strength(level: DataFrame) -> float:
    """How many pages the parent's rate is worth, from members with ``n``, ``good`` and parent rate ``prior``.

    Strong if the members differ from it no more than chance explains.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    sums = level.where("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2)).alias("seen"),
        F.sum(spread).alias("chance"), F.sum((F.col("n") - 1) * spread).alias("room")).first()
    if not sums.room:
        return 1.0
    correlation = min(0.99, max(0.001, ((sums.seen or 0) - sums.chance) / sums.room))
    return 1 / correlation - 1


def host_reputations(pages: DataFrame, host: str = "host", good: str = "good") -> DataFrame:
    """``host``, ``n_pages``, posterior ``good_rate`` and its ``upper`` bound, from judged pages.

    Rows whose ``good`` (0 or 1) is null count as not judged: their host is
    still listed, with the rate of its domain.
    """
    hosts = stored(pages.groupBy(F.col(host).alias("host"))
                   .agg(F.count(good).alias("n"), F.coalesce(F.sum(good), F.lit(0)).alias("good"))
                   .withColumn("domain", registered_domain("host"))
                   .withColumn("suffix", domain_suffix("host")), "host-outcomes")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    prior = ((total.good or 0) + 1) / ((total.n or 0) + 2)
    parents = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level] + ([parent] if parent else [])
        members = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        members = members.withColumn("prior", F.lit(prior)) if parents is None else \
            members.join(parents.select(F.col(parent), F.col("rate").alias("prior")), parent)
        members = stored(members, f"{level}-outcomes")
        strength = _prior_strength(members)
        a = F.col("good") + F.col("prior") * strength
        b = F.col("n") - F.col("good") + (1 - F.col("prior")) * strength
        parents = members.withColumn("rate", a / (a + b)) \
            .withColumn("upper", F.col("rate") + BOUND_DEVIATIONS * F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1))))
    return parents.select("host", F.col("n").alias("n_pages"), F.col("rate").alias("good_rate"),
                          F.least("upper", F.lit(1.0)).alias("upper"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], page_id: str = "page_id", url: str = "url",
               html: str = "html", min_good_rate: float = MIN_GOOD_RATE, good: str | None = None) -> DataFrame:
    """Verdict on every page's address.

    ``good`` names a column with labels (1 good, 0 bad); pages whose label is
    null, and all pages without such a column, are judged by their content.

    Columns: the id, ``host``, ``path``, ``rule`` (the longest that fits, else
    null), ``verdict`` (``allow`` or ``block``), ``good_rate`` and ``upper``
    (the host's rate of good pages and its bound).  Without a rule a page is
    blocked if ``upper`` is under ``min_good_rate``.  An address that is null
    or has no ``://`` has an empty host, which is judged like any other.
    """
    parts = pages.select(page_id, url_host(url).alias("host"), url_path(url).alias("path"))
    label = F.col(good) if good else F.lit(None)
    judged = pages.select(url_host(url).alias("host"), F.coalesce(label.cast("int"), page_outcome(html)).alias("good"))
    reputations = stored(host_reputations(judged), "host-reputations")
    found = parts.join(reputations, "host").withColumn("match", matching_rule(rules))
    own = F.when(F.col("upper") < min_good_rate, "block").otherwise("allow")
    return found.select(page_id, "host", "path", F.col("match.rule").alias("rule"),
                        F.coalesce("match.verdict", own).alias("verdict"), "good_rate", "upper")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-or-block verdict on the address of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)
