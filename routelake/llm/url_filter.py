"""URL filtering based on allow/block rules and the link graph, using only built-in Spark functions.

Rules classify the pages they match, and those pages' hosts become seeds. Trust then propagates
along links from the hosts of allowed pages, as in TrustRank (Gyongyi et al., 2004). Distrust
propagates backwards from the hosts of blocked pages, since good hosts rarely link to bad ones.

A host's distrust is divided among all hosts that link to it, so each gets little when its in-degree
is high. Exposure measures how much a host's own outbound links lead to blocked hosts, regardless of
their in-degree.
"""

import itertools
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.llm.workspace import TempWorkspace, store

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Maximum number of labels in a DNS name, and therefore in a rule's host.
_MAX_RULE_LABELS = 127

_SIGNALS = ("trust", "distrust", "exposure")


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation, and thresholds for blocking a host.

    A host's seed score is the fraction of its pages that rules allow (or block), so scores do not
    depend on graph size. Each iteration propagates a ``damping`` fraction of a host's score to its
    neighbours. Propagation stops once at most a ``tolerance`` fraction of all trust and distrust
    remains to propagate and no host receives more than ``tolerance``, or after ``iterations`` if
    that is sooner. A host is blocked if its distrust or exposure is at least ``min_distrust`` and
    its distrust exceeds ``ratio`` times its trust.
    """

    damping: float = 0.85
    iterations: int | None = None
    tolerance: float = 1e-4
    min_distrust: float = 0.01
    ratio: float = 2.0

    def __post_init__(self) -> None:
        if self.iterations is None and not (
            0 <= self.damping < 1 and self.tolerance > 0
        ):
            raise ValueError(
                "scores settle only with a damping in [0, 1) and a positive tolerance"
            )


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (``verdict``, ``host``, ``path``) rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).select(F.inline(rows.cast(schema)))


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as ``allow`` or ``block``.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest match wins, and ``block`` wins ties. A page with no
    matching rule is classified by its host's scores from ``compute_host_scores``.

    Each input row, including duplicates, produces one row with ``page_id``, ``host``, ``path``,
    ``rule`` (the matched rule's host and path, or null), ``verdict``, ``trust`` and ``distrust``. A
    URL that is null or has no ``://`` gets an empty host and path, and is allowed. Null HTML has no
    links. Rules containing a null are ignored, as are other columns. Empty input returns no rows.
    Raises ``ValueError`` if a rule's host has more labels than DNS allows.
    """
    if not rules.filter(
        F.regexp_count("host", F.lit(r"\.")) >= _MAX_RULE_LABELS
    ).isEmpty():
        raise ValueError(
            f"the host of a rule may have at most {_MAX_RULE_LABELS} labels"
        )
    urls_df = pages.select(
        F.col("page_id").alias("page_id"),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    matched_rule = F.get(
        F.filter("rules", lambda rule: F.col("path").startswith(rule.path)), 0
    )
    with TempWorkspace(pages.sparkSession) as workspace:
        host_rules_df = workspace.store(
            _match_rules_by_host(urls_df.select("host").distinct(), rules)
        )
        seeds_df = (
            urls_df.join(host_rules_df, "host")
            .groupBy("host")
            .agg(
                F.avg(matched_rule.verdict.eqNullSafe(ALLOW).cast("int")).alias(
                    "trust"
                ),
                F.avg(matched_rule.verdict.eqNullSafe(BLOCK).cast("int")).alias(
                    "distrust"
                ),
            )
            .withColumn("exposure", F.col("distrust"))
        )
        scores_df = compute_host_scores(
            build_host_edges(pages), seeds_df, workspace, config
        )
        hosts_df = store(scores_df.join(host_rules_df, "host", "full"))

    trust, distrust, exposure = (F.coalesce(name, F.lit(0.0)) for name in _SIGNALS)
    is_suspect = F.greatest(distrust, exposure) >= config.min_distrust
    is_distrusted = is_suspect & (distrust > config.ratio * trust)
    return urls_df.join(hosts_df, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.concat(matched_rule.host, matched_rule.path).alias("rule"),
        F.coalesce(
            matched_rule.verdict, F.when(is_distrusted, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges of the host graph, without self-loops.

    In addition to the links in the HTML, each page's host is linked in both directions with its
    parent domain, unless the parent is a top-level domain or the host is an IPv4 address.
    """
    host = url_host(F.col("url"))
    linked_hosts = F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(_LINKED_HOST_PATTERN), 1
    )
    links_df = pages.select(
        host.alias("source"), F.explode(F.array_distinct(linked_hosts)).alias("target")
    )
    parent_domain = F.regexp_extract("source", r"^[^.]*\.(?![0-9.:]*$)([^.]+\..+)$", 1)
    parent_edges_df = (
        pages.select(host.alias("source"))
        .distinct()
        .withColumn("target", parent_domain)
    )
    return (
        links_df.withColumn("target", _ascii_lower(F.col("target")))
        .union(parent_edges_df)
        .union(parent_edges_df.select("target", "source"))
        .filter("source <> target AND source <> '' AND target <> ''")
        .distinct()
    )


def compute_host_scores(
    edges: DataFrame,
    seeds: DataFrame,
    workspace: TempWorkspace,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute personalised PageRank per ``host`` from seeds (``host``, ``trust``, ``distrust``).

    ``trust`` propagates along the edges and ``distrust`` along the reversed edges. A score sums the
    mass a host receives in each iteration, so each frontier holds only hosts still receiving mass.

    Seeds may also have an ``exposure`` column. It propagates along the reversed edges too, but each
    host takes the mean over the hosts it links to, instead of a share from each.
    """
    signals = [signal for signal in _SIGNALS if signal in seeds.columns]
    edges = workspace.store(edges)
    signal_edges_df = edges.select(
        F.lit("trust").alias("signal"), F.col("source").alias("host"), "target"
    )
    signal_edges_df = signal_edges_df.union(
        edges.select(F.lit("distrust"), "target", "source")
    )
    degrees_df = signal_edges_df.groupBy("signal", "host").agg(
        F.count("*").alias("degree")
    )
    signal_edges_df = workspace.store(
        signal_edges_df.join(workspace.store(degrees_df), ["signal", "host"])
    )
    forward_edges_df = signal_edges_df.filter("signal = 'trust'")
    signal_edges_df = signal_edges_df.union(
        forward_edges_df.select(F.lit("exposure"), "target", "host", "degree")
    )

    seed_mass_df = seeds.unpivot("host", signals, "signal", "mass").filter("mass > 0")
    frontiers = [workspace.store(seed_mass_df.select("signal", "host", "mass"))]
    propagated_mass = F.sum(config.damping * F.col("mass") / F.col("degree")).alias(
        "mass"
    )
    for iteration in itertools.islice(itertools.count(), config.iterations):
        # Small masses can accumulate again, so ignore none until damping has shrunk their total.
        threshold = (
            config.tolerance if config.damping**iteration <= config.tolerance else 0
        )
        if frontiers[-1].filter(F.col("mass") > threshold).isEmpty():
            break
        messages_df = frontiers[-1].join(signal_edges_df, ["signal", "host"])
        frontiers.append(
            workspace.store(
                messages_df.groupBy("signal", F.col("target").alias("host")).agg(
                    propagated_mass
                )
            )
        )

    def aggregate_score(signal: str) -> Column:
        mass = F.when(F.col("signal") == signal, F.col("mass")).otherwise(0.0)
        return ((1 - config.damping) * F.sum(mass)).alias(signal)

    return (
        reduce(DataFrame.union, frontiers)
        .groupBy("host")
        .agg(*map(aggregate_score, signals))
    )


def _match_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, highest precedence first."""
    rules = rules.select(
        "verdict", _ascii_lower(F.col("host")).alias("domain"), "path"
    ).dropna()
    n_labels = F.least(
        F.regexp_count("host", F.lit(r"\.")) + 1, F.lit(_MAX_RULE_LABELS)
    )
    domains_df = hosts.select(
        "host", F.explode(F.sequence(F.lit(1), n_labels)).alias("labels")
    )
    domains_df = domains_df.withColumn(
        "domain", F.expr("substring_index(host, '.', -labels)")
    )
    rule = F.struct(
        (F.length("domain") + F.length("path")).alias("length"),
        "verdict",
        F.col("domain").alias("host"),
        "path",
    )
    sorted_rules = F.sort_array(F.collect_set(rule), asc=False)
    return (
        domains_df.join(rules, "domain")
        .groupBy("host")
        .agg(sorted_rules.alias("rules"))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
