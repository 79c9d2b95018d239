"""Document scoring that combines a text classifier with host and path rates using hierarchical empirical Bayes.

Each host rate has a Beta prior centred on the global rate, and each path rate has one centred on its host rate. Prior
strengths are estimated from the between-group variance, so sparse sites shrink towards the global rate while large
sites stay close to their observed rate. That rate is then updated with the classifier's likelihood ratio.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    tanh,
    try_parse_url,
)

from recfunnel.llm.corpus import null_to_empty
from recfunnel.llm.quality_classifier import DocumentClassifier, average_labels
from recfunnel.operators.joins import lookup_join
from recfunnel.workspace import pin

# Lower and upper bounds on prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's lowercase host without ``www.`` and its top-level directory. Both are null if it is malformed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_documents(
    docs: DataFrame,
    classifier: DocumentClassifier,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) for each classifier target.

    Returns ``doc_id``, ``host``, ``path`` and, per target, a struct of the classifier's ``text_score``, the posterior
    ``host_rate`` and ``path_rate``, and the combined ``score``. Each document contributes its label to the rates, or
    its text score if unlabelled. The rates reported for a document are leave-one-out estimates.

    Null hosts, paths and texts are treated as empty strings, and long texts are not truncated. All rows are scored
    and counted, including duplicates and rows with a null id. Other columns are ignored.
    """
    targets = classifier.targets
    site_cols = [null_to_empty(host).alias("host"), null_to_empty(path).alias("path")]
    scored = docs.select(
        "doc_id", *site_cols, classifier.log_odds("text").alias("log_odds")
    )
    soft_labels = {
        target: coalesce(target, _sigmoid(col("log_odds")[target]))
        for target in targets
    }
    scored = pin(
        lookup_join(scored, average_labels(labels, targets), "doc_id").withColumns(
            soft_labels
        )
    )

    path_totals = pin(
        _aggregate_totals(scored.withColumn("n", lit(1.0)), ["host", "path"], targets)
    )
    host_totals = _aggregate_totals(path_totals, ["host"], targets)
    global_totals = _aggregate_totals(path_totals, [], targets).first()
    global_struct = struct(
        *[
            lit(global_totals[name]).cast("double").alias(name)
            for name in ("n", *targets)
        ]
    )
    totals_struct = struct("n", *targets)
    host_totals = host_totals.select("host", totals_struct.alias("at_host"))
    site_totals = pin(
        lookup_join(
            path_totals.select("host", "path", totals_struct.alias("at_path")),
            host_totals,
            "host",
        )
    )

    global_rates = {
        target: ((global_totals[target] or 0) + 1) / ((global_totals["n"] or 0) + 2)
        for target in targets
    }
    host_priors = estimate_prior_strengths(
        host_totals, col("at_host"), global_struct, global_rates
    )
    path_priors = estimate_prior_strengths(
        site_totals, col("at_path"), col("at_host"), global_rates
    )

    def build_score_struct(target: str, base_rate: float) -> Column:
        host_rate, path_rate = _site_posterior_means(
            target, global_rates[target], host_priors[target], path_priors[target]
        )
        text_log_odds = col("log_odds")[target]
        combined = (
            text_log_odds
            - math.log(base_rate / (1 - base_rate))
            + log((path_rate + 1e-9) / (1 - path_rate + 1e-9))
        )
        fields = {
            "text_score": _sigmoid(text_log_odds),
            "host_rate": host_rate,
            "path_rate": path_rate,
        }
        return struct(
            *[field.alias(name) for name, field in fields.items()],
            _sigmoid(combined).alias("score")
        )

    score_cols = [
        build_score_struct(target, rate).alias(target)
        for target, rate in zip(targets, classifier.base_rates)
    ]
    return lookup_join(scored, site_totals, ["host", "path"], "inner").select(
        "doc_id", "host", "path", *score_cols
    )


def estimate_prior_strengths(
    groups: DataFrame, child: Column, parent: Column, rates: dict[str, float]
) -> dict[str, float]:
    """Estimate each target's prior strength, as a pseudo-count of documents, by the method of moments.

    ``child`` and ``parent`` are structs of a count ``n`` and a sum per target. The prior variance is the variance of
    the group rates around their parent rates in excess of binomial sampling noise.
    """
    fraction = child["n"] / parent["n"]
    sum_sq_cols = [
        F.sum(child["n"] * (child[name] / child["n"] - parent[name] / parent["n"]) ** 2)
        for name in rates
    ]
    moments = groups.agg(
        F.sum(1 - fraction), F.sum(child["n"] * (1 - fraction)), *sum_sq_cols
    ).first()
    degrees_of_freedom, weight, *sums_of_squares = (value or 0.0 for value in moments)

    def estimate_strength(rate: float, sum_of_squares: float) -> float:
        bernoulli_variance = rate * (1 - rate)
        excess = sum_of_squares - degrees_of_freedom * bernoulli_variance
        return (
            bernoulli_variance * weight / excess - 1
            if excess > 1e-9
            else STRONGEST_PRIOR
        )

    strengths = map(estimate_strength, rates.values(), sums_of_squares)
    return {
        name: min(max(value, WEAKEST_PRIOR), STRONGEST_PRIOR)
        for name, value in zip(rates, strengths)
    }


def _aggregate_totals(
    df: DataFrame, keys: list[str], targets: Sequence[str]
) -> DataFrame:
    return df.groupBy(keys).agg(*[F.sum(name).alias(name) for name in ("n", *targets)])


def _site_posterior_means(
    target: str, global_rate: float, host_prior: float, path_prior: float
) -> tuple[Column, Column]:
    """Return the leave-one-out posterior mean rates for a row's host and path.

    The path prior is estimated from the host's other paths to avoid double-counting documents. The less data those
    paths have, the weaker the prior.
    """
    host_totals = col("at_host")
    path_totals = col("at_path")
    host_rate = (host_totals[target] - col(target) + host_prior * global_rate) / (
        host_totals["n"] - 1 + host_prior
    )
    other_paths_weight = host_totals["n"] - path_totals["n"] + host_prior
    prior_mean = (
        host_totals[target] - path_totals[target] + host_prior * global_rate
    ) / other_paths_weight
    strength = 1 / (1 / path_prior + 1 / other_paths_weight)
    return host_rate, (path_totals[target] - col(target) + strength * prior_mean) / (
        path_totals["n"] - 1 + strength
    )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(0.5 * log_odds)
