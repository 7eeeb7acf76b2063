"""URL filter: explicit rules first, a classifier for what they leave open.

The classifier is a logistic regression on hashed character n-grams of host
and path. It learns from a small table of labelled URLs and judges every URL
that no rule fits. Everything runs on built-in column functions and MLlib.
"""

from __future__ import annotations

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ALLOW, BLOCK = "allow", "block"
LABELLED_ROWS = 10_000
GRAM, BUCKETS = 4, 1 << 14


def host(url: str) -> Column:
    """What stands between the first ``://`` and the path, A-Z as a-z; empty if there is none."""
    part = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), URL, 1)
    return F.translate(part, string.ascii_uppercase, string.ascii_lowercase)


def path(url: str) -> Column:
    """The path of a url without query and fragment; empty if there is none."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), URL, 2)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule (``host/path`` prefix) that fits columns ``host`` and ``path``, else null.

    A rule fits its host and every subdomain, where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = (
            ((F.col("host") == rule_host) | F.col("host").endswith("." + rule_host))
            & F.col("path").startswith(slash + rest)
        )
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _verdict(rules: dict[str, str]) -> Column:
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    return verdict


def _letters(urls: DataFrame) -> DataFrame:
    """Characters of host and path, with marks at the ends so that n-grams know their place."""
    return urls.withColumns({
        f"{part}_letters": F.split(F.concat(F.lit("^"), F.col(part), F.lit("$")), "") for part in ("host", "path")
    })


def train_url_classifier(labelled: DataFrame, rows: int = LABELLED_ROWS) -> PipelineModel | None:
    """A classifier of urls from a table of ``url`` and ``verdict``.

    At most ``rows`` labelled urls are used, those of the smallest hashes, so
    the same ones on every run. Rows with a null in either column are skipped.
    Returns None if no row is left.
    """
    sample = (
        labelled.where(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .select(host("url").alias("host"), path("url").alias("path"),
                (F.col("verdict") == BLOCK).cast("double").alias("label"), F.xxhash64("url").alias("draw"))
        .orderBy("draw", "host", "path", "label").limit(rows)
    )
    sample = _letters(sample).repartition(4, "draw").persist()
    try:
        if sample.isEmpty():
            return None
        stages = []
        for part in ("host", "path"):
            stages += [
                NGram(n=GRAM, inputCol=f"{part}_letters", outputCol=f"{part}_grams"),
                HashingTF(numFeatures=BUCKETS, binary=True, inputCol=f"{part}_grams", outputCol=f"{part}_features"),
            ]
        stages += [
            VectorAssembler(inputCols=["host_features", "path_features"], outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=50, standardization=False),
        ]
        return Pipeline(stages=stages).fit(sample)
    finally:
        sample.unpersist()


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """A verdict on the url of every page.

    Returns ``page_id, host, path, rule, verdict`` and ``block_score`` (the
    classifier's probability that the url should be blocked), one row for each
    input row. A rule's verdict stands; without one the classifier decides,
    and with no labelled urls to learn from the page is allowed. A null url or
    one without ``://`` has an empty host and path. Other columns are ignored.
    """
    urls = _letters(pages.select("page_id", host("url").alias("host"), path("url").alias("path")))
    urls = urls.withColumn("rule", matching_rule(rules))
    model = train_url_classifier(labelled, rows)
    if model is None:
        scored = urls.withColumn("block_score", F.lit(None).cast("double"))
    else:
        scored = model.transform(urls).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") > 0.5, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return scored.select(
        "page_id", "host", "path", "rule", F.coalesce(_verdict(rules), learned).alias("verdict"), "block_score"
    )


def urls_labelled_by_rules(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The urls that some rule fits, with its verdict: labels for the classifier."""
    urls = pages.select("url", host("url").alias("host"), path("url").alias("path"))
    return urls.withColumn("rule", matching_rule(rules)).where("rule is not null").select(
        "url", _verdict(rules).alias("verdict")
    )
