"""URL filtering by rules, and by boosted trees where no rule fits.

Gradient-boosted trees judge lexical features of a URL: length, depth, share
of digits, entropy, number of parameters and how often labelled URLs of the
same host suffix are blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm.storage import stored

#: Labelled URLs that the trees are trained on, about.
SAMPLE = 20_000
TREES = 10
DEPTH = 4
FEATURES = ["url_length", "host_length", "depth", "digits", "entropy", "parameters", "dashes", "labels", "suffix_rate"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: F.Column) -> F.Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, with A-Z as a-z; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: F.Column) -> F.Column:
    """What follows the host up to a question mark, hash or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: F.Column, path: F.Column, rules: dict[str, str]) -> F.Column:
    """The longest of the rules (``host/path``) that fits, else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _count(text: F.Column, pattern: str) -> F.Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds numbers that describe the text of ``url``, given its ``host`` and ``path``."""
    url = F.translate(F.coalesce("url", F.lit("")), _UPPER, _LOWER)
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    signs = F.array(*[F.lit(c) for c in "abcdefghijklmnopqrstuvwxyz0123456789-._/?=&%"])

    def information(total: F.Column, sign: F.Column) -> F.Column:
        share = (F.length(url) - F.length(F.replace(url, sign, F.lit("")))) / size
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    return urls.withColumns(
        {
            "url_length": size,
            "host_length": F.length("host").cast("double"),
            "depth": _count(F.col("path"), "/[^/]"),
            "digits": _count(url, "[0-9]") / size,
            "entropy": F.aggregate(signs, F.lit(0.0), information),
            "parameters": _count(url, "[?&][^&#]"),
            "dashes": _count(url, "[-_%]"),
            "labels": _count(F.col("host"), r"[^.]+"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def block_chance(urls: DataFrame, sample: int = SAMPLE, seed: int = 0) -> DataFrame:
    """Adds ``chance`` to block to rows of ``url``, ``host``, ``path``, ``rule`` and ``label`` (1 block, 0 allow, null unknown).

    The labels of each rule weigh the same in all. A host suffix speaks for or
    against a URL only if it has labels of both kinds.
    The rows with a label train the model; about ``sample`` of them, drawn by a
    hash of the URL, grow the trees. If all labels are equal, that is the chance
    for all, and 0 if there are none.
    """
    rows = stored(lexical_features(urls), "urls")
    counts = rows.where("label IS NOT NULL").agg(F.count("*"), F.sum("label")).first()
    if not counts[0] or counts[1] in (0, counts[0]):
        return rows.withColumn("chance", F.lit(1.0 if counts[0] and counts[1] else 0.0))
    mean = counts[1] / counts[0]
    rates = stored(
        rows.where("label IS NOT NULL")
        .groupBy("suffix")
        .agg(((F.sum("label") + 10 * mean) / (F.count("*") + 10)).alias("suffix_rate"), F.avg("label").alias("blocked"))
        .where("blocked > 0 AND blocked < 1")
        .drop("blocked"),
        "suffixes",
    )
    described = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows.join(rates, "suffix", "left").fillna({"suffix_rate": mean})
    )
    drawn = F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1 << 20)) < int(min(1.0, sample / counts[0]) * (1 << 20))
    drawn = stored(described.where(F.col("label").isNotNull() & drawn).select("features", "label", "rule").coalesce(4), "examples")
    weights = drawn.groupBy("rule").agg((1000 / F.count("*")).alias("weight")).withColumnRenamed("rule", "name")
    examples = drawn.join(weights, F.col("rule").eqNullSafe(F.col("name"))).select("features", "label", "weight")
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed)
    return trees.fit(examples).transform(described).withColumn("chance", vector_to_array("probability")[1])


def judge_urls(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of each page.

    ``rules`` maps ``host/path`` to a verdict. Where one fits, it decides; those
    URLs also train the trees that decide the others. Null URLs and URLs
    without ``://`` have an empty host and path and are judged by the trees.
    """
    urls = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    urls = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    urls = urls.withColumn("label", F.col("rule").isin(blocking).cast("double"))
    return block_chance(urls).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.coalesce("label", "chance") > 0.5, "block").otherwise("allow").alias("verdict"),
    )
