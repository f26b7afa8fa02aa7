"""Rule-based URL filtering that falls back to link graph propagation when no rule matches.

Trust propagates along links from trusted hosts, as in TrustRank (Gyöngyi et al., 2004). Distrust propagates
backwards from blocked hosts, since a host that links to a bad host is suspect (Krishnan and Raj, 2006). Both are
personalised PageRank over the distinct edges between hosts, computed together in Spark SQL.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import stored
from tillworks.llm.urls import extract_host, extract_linked_hosts, extract_path
from tillworks.operators.columns import named_struct
from tillworks.operators.joins import GrowingLookup

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Assigns ``verdict`` to URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    min_distrust: float = 0.01,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host ``trust`` and ``distrust`` per input row.

    The longest matching rule applies, with block rules taking precedence on ties. If no rule matches, a URL is
    blocked when its host's distrust is at least ``min_distrust`` and exceeds its trust. Seeds are the hosts in
    ``seeds`` (``host``, ``verdict``), plus hosts where the rules give more than half the pages the same verdict.

    A URL that is null or lacks ``://`` gets an empty host and path, and is allowed. Null HTML has no links, and long
    HTML is scanned in full. Duplicate rows are preserved but add no edges. Empty input produces empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")
    url = F.col("url")
    rule_matches = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    rule_matches = rule_matches.withColumn("fitting", _match_longest_rule(rules))
    hosts = stored(_aggregate_hosts(rule_matches), "hosts")
    all_seeds = hosts.select("host", "verdict").dropna()
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("host", "verdict").dropna()).distinct()
    scores = propagate_trust(
        build_host_edges(pages), all_seeds.filter(F.col("host") != "")
    )
    scores = GrowingLookup.of(
        scores.join(hosts.drop("verdict"), "host"), matches="pages"
    )
    trust = F.coalesce("trust", F.lit(0.0))
    distrust = F.coalesce("distrust", F.lit(0.0))
    link_verdict = F.when(
        (distrust >= min_distrust) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    return scores.join_to(rule_matches, ["host"], "left").select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", link_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges between hosts, excluding self-loops."""
    links = pages.select(
        extract_host(F.col("url")).alias("source"),
        F.explode(extract_linked_hosts(F.col("html"))).alias("target"),
    )
    return links.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    ).distinct()


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    max_iterations: int = 20,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from ``seeds``.

    Every seed starts with a mass of 1, so scores do not shrink as the graph grows. In each iteration a host
    retains ``1 - damping`` of its incoming mass and distributes the rest across its edges; dangling hosts drop
    the rest. Propagation stops after ``max_iterations``, or when no host has more than ``tolerance`` to distribute.
    Residual mass stays on its current host, as in power iteration, so stopping loses no mass.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    source, target = F.col("source"), F.col("target")
    bidirectional_edges = F.array(
        named_struct(verdict=F.lit(ALLOW), host=source, receiver=target),
        named_struct(verdict=F.lit(BLOCK), host=target, receiver=source),
    )
    routes = stored(edges.select(F.inline(bidirectional_edges)), "host_routes")
    join_keys = ["verdict", "host"]
    degrees = stored(
        routes.groupBy(*join_keys).agg(F.count("*").alias("degree")), "host_degrees"
    )

    def build_frontier(masses: DataFrame) -> GrowingLookup:
        max_residual = F.max(F.when(F.col("degree") > 0, F.col("mass")))
        return GrowingLookup.of(
            masses.join(degrees, join_keys, "left"),
            matches="degree",
            moving=max_residual,
        )

    frontiers = [build_frontier(seeds.select(*join_keys, F.lit(1.0).alias("mass")))]
    while (
        len(frontiers) <= max_iterations
        and (frontiers[-1].measures["moving"] or 0) > tolerance
    ):
        contributions = (
            frontiers[-1]
            .join_to(routes, join_keys)
            .groupBy("verdict", F.col("receiver").alias("host"))
        )
        frontiers.append(
            build_frontier(
                contributions.agg(
                    F.sum(damping * F.col("mass") / F.col("degree")).alias("mass")
                )
            )
        )

    def compute_score(verdict: str) -> Column:
        # Round so that floating-point summation order cannot break a tie.
        return F.round(
            (1 - damping)
            * F.sum(F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0)),
            12,
        )

    rescaled_mass = F.when(
        F.col("degree") > 0, F.col("mass") / (1 - damping)
    ).otherwise(F.col("mass"))
    final_masses = frontiers.pop().rows.withColumn("mass", rescaled_mass)
    all_masses = reduce(
        DataFrame.unionByName, (frontier.rows for frontier in frontiers), final_masses
    )
    return all_masses.groupBy("host").agg(
        compute_score(ALLOW).alias("trust"), compute_score(BLOCK).alias("distrust")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            -len(rule.host),
        ),
    )
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            named_struct(
                rule=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _aggregate_hosts(rule_matches: DataFrame) -> DataFrame:
    """Return each ``host`` with its number of ``pages`` and their majority rule ``verdict``, if any."""

    def verdict_if_majority(verdict: str) -> Column:
        return F.when(
            2 * F.count_if(F.col("fitting.verdict") == verdict) > F.count("*"), verdict
        )

    verdict = F.coalesce(verdict_if_majority(ALLOW), verdict_if_majority(BLOCK))
    return rule_matches.groupBy("host").agg(
        F.count("*").alias("pages"), verdict.alias("verdict")
    )
