"""URL filtering with allow/block rules, falling back to gradient-boosted trees."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    log10,
    log2,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    startswith,
    struct,
    xxhash64,
)

from tillstream.llm.frames import (
    sample_by_hash,
    prepare_skew_join_side,
    stage,
    sanitize_text,
)
from tillstream.llm.urls import url_host, url_path

# Maximum training sample size for the trees. Suffix statistics use all labelled URLs.
SAMPLE_URLS = 20_000

_FOLDS = 5
_NO_FOLD = -1
_PRIOR_WEIGHT = 10
_LEXICAL_FEATURE_EXPRS = (
    "length(url)",
    "length(host)",
    "length(path)",
    "regexp_count(path, '/[^/]')",
    "regexp_count(host, '[.]')",
    "regexp_count(host, '-')",
    "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
)
# Target encoding keys: top-level domain, last two host labels, file extension, top-level directory.
_SUFFIX_EXPRS = (
    "substring_index(host, '.', -1)",
    "substring_index(host, '.', -2)",
    "regexp_extract(path, '[.]([^./]*)$')",
    "regexp_extract(path, '^/([^/]*)/')",
)


def _with_url_parts(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    url_cols = sanitize_text("url").alias("url"), url_host("url").alias("host")
    return df.select(*passthrough_cols, *url_cols, url_path("url").alias("path"))


def _entropy(text_col: str) -> Column:
    """Compute the character-level Shannon entropy of a text column, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text_col, character)) / length(text_col)
        return acc - probability * log2(probability)

    alphabet = array_distinct(regexp_extract_all(text_col, lit("(?s)."), 0))
    return aggregate(alphabet, lit(0.0), add_entropy_term)


def _compute_suffix_statistics(labelled: DataFrame) -> DataFrame:
    """Count total (`seen`) and blocked (`bad`) URLs per `kind`, `suffix` and `fold`.

    Counts are out-of-fold: each fold excludes its own URLs to prevent target leakage.
    """
    suffixes = posexplode(array(*map(expr, _SUFFIX_EXPRS))).alias("kind", "suffix")
    return (
        labelled.select("label", col("fold").alias("own"), suffixes)
        .withColumn("fold", explode(sequence(lit(_NO_FOLD), lit(_FOLDS - 1))))
        .filter("fold != own")
        .groupBy("kind", "suffix", "fold")
        .agg(count("*").alias("seen"), F.sum("label").alias("bad"))
    )


def _with_features(urls: DataFrame, statistics: DataFrame, prior: float) -> DataFrame:
    features = [*map(expr, _LEXICAL_FEATURE_EXPRS), _entropy("url")]
    for kind, suffix_expr in enumerate(_SUFFIX_EXPRS):
        suffix_counts = statistics.filter(col("kind") == kind).selectExpr(
            "suffix", "fold", f"seen AS seen_{kind}", f"bad AS bad_{kind}"
        )
        urls = urls.withColumn("suffix", expr(suffix_expr)).join(
            suffix_counts, ["suffix", "fold"], "left"
        )
        total_count, blocked_count = (
            coalesce(f"{name}_{kind}", lit(0)) for name in ("seen", "bad")
        )
        smoothed_rate = (blocked_count + _PRIOR_WEIGHT * prior) / (
            total_count + _PRIOR_WEIGHT
        )
        features += [floor(log10(total_count + 1)), smoothed_rate]
    return urls.withColumn(
        "features", array_to_vector(array(*features).cast("array<double>"))
    )


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted tree classifier with its suffix statistics and prior block rate."""

    trees: GBTClassificationModel | None
    statistics: DataFrame
    prior: float

    def with_scores(self, urls: DataFrame) -> DataFrame:
        """Add the probability `block_score` to a DataFrame with `url`, `host` and `path`."""
        if self.trees is None:
            return urls.withColumn("block_score", lit(self.prior))
        features_df = _with_features(
            urls.withColumn("fold", lit(_NO_FOLD)), self.statistics, self.prior
        )
        score = vector_to_array(col("probability"))[1].alias("block_score")
        return self.trees.transform(features_df).select(*urls.columns, score)


def fit_url_model(
    labelled: DataFrame,
    sample_urls: int = SAMPLE_URLS,
    num_trees: int = 15,
    depth: int = 4,
) -> UrlModel:
    """Fit gradient-boosted trees that predict `blocked` from the `url` alone.

    Features include length, path depth, digit ratio, entropy, query parameter count and per-suffix
    block rates. Training uses a hash-based sample of at most `sample_urls` rows. Unlabelled and
    duplicate rows are dropped. If only one class is present, it is predicted for every URL. If
    the input is empty, every URL is allowed.
    """
    label = col("blocked").cast("boolean").cast("int").alias("label")
    urls = _with_url_parts(
        labelled.select("url", label).dropna(subset="label").distinct(), "label"
    )
    fold = pmod(F.hash("url"), lit(_FOLDS))
    staged_urls = stage(urls.withColumn("fold", fold), prior=avg("label"))
    statistics = prepare_skew_join_side(_compute_suffix_statistics(staged_urls.rows))
    prior = staged_urls.figures["prior"] or 0.0
    if prior in (0, 1):
        return UrlModel(None, statistics, prior)
    row_hash = xxhash64("url", "label")
    sampled_urls = sample_by_hash(
        staged_urls.rows, staged_urls.count, row_hash, sample_urls
    )
    staged_features = stage(_with_features(sampled_urls, statistics, prior))
    # The sample is small, so sort it in one partition to make training deterministic on any cluster.
    training_df = staged_features.rows.coalesce(1).sortWithinPartitions(row_hash)
    classifier = GBTClassifier(maxIter=num_trees, maxDepth=depth, stepSize=0.3, seed=0)
    return UrlModel(classifier.fit(training_df), statistics, prior)


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `host` and `path` with the best matching `rule` and its `verdict`.

    A rule has a `host`, a `path` prefix and a `verdict`. It matches URLs with that prefix on the
    host or any of its subdomains. The longest match wins, and ties go to blocking rules.
    """
    valid_rules = rules.selectExpr(
        "host AS domain", "path AS prefix", "verdict"
    ).dropna()
    staged_rules = stage(
        valid_rules, depth=F.max(regexp_count("domain", lit("[.]")) + 1)
    )
    depth = staged_rules.figures["depth"] or 1
    domains = expr(
        f"transform(sequence(1, {depth}), n -> substring_index(host, '.', -n))"
    )
    rule = concat("domain", "prefix").alias("rule")
    urls = _with_url_parts(pages, "page_id")
    best_matches = (
        urls.select("host", "path", explode(array_distinct(domains)).alias("domain"))
        .join(prepare_skew_join_side(staged_rules), "domain")
        .filter(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(struct(length(rule), "verdict", rule)).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return urls.join(prepare_skew_join_side(best_matches), ["host", "path"], "left")


def classify_urls(rule_results: DataFrame, model: UrlModel) -> DataFrame:
    """Fill in missing verdicts from `apply_rules`, blocking unmatched URLs that score at least 0.5.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and `block_score`. URLs of any length are
    classified, including null or empty ones, which have an empty host and path. The output has
    exactly one row per input row, including null or duplicate ids. Other columns are ignored.
    """
    scored = model.with_scores(
        rule_results.select("page_id", "url", "host", "path", "rule", "verdict")
    )
    verdict = "coalesce(verdict, if(block_score >= 0.5, 'block', 'allow')) AS verdict"
    return scored.selectExpr("page_id", "host", "path", "rule", verdict, "block_score")
