"""Cluster the judge's reasons for low fine-tuned scores into themes that show why answers lose."""

from functools import cache
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_sort,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    get,
    lit,
    min_by,
    size,
    sort_array,
    split,
    struct,
)

from judgeworks.functions.scores import percent, valid_score
from judgeworks.functions.text import distinct_words
from judgeworks.operators.ordering import place
from judgeworks.operators.rubric import CRITERIA
from judgeworks.runtime.scratch import materialize
from judgeworks.vocabulary import FINE_TUNED, REASONING_COLUMNS

_NUM_HASH_FEATURES = 2**13
_CLUSTERS_PER_THEME = 8
_EMPTY_TEXT_CLUSTER = -1


def cluster_reasoning(
    verdicts: DataFrame,
    max_score: float = 0.6,
    n_themes: int = len(CRITERIA),
    n_terms: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster verdicts with a fine-tuned score of at most ``max_score`` by their reasoning text.

    Returns one row per ``theme``, ranked by size, with its verdict count, share, mean score, most
    frequent terms and most common reason. The default is one theme per rubric criterion.
    Verdicts without a reason form one additional theme with no terms.
    """
    word_sets = materialize(_count_word_sets(verdicts, max_score), "wordings")
    clustered = _assign_clusters(word_sets, n_themes, seed)
    themes = clustered.groupBy("cluster").agg(
        F.sum("n").alias("n_verdicts"),
        (F.sum("total_score") / F.sum("n")).alias("mean_score"),
        min_by("reason", struct(-col("n"), "reason")).alias("typical_reason"),
    )
    top_terms = (
        clustered.select("cluster", "n", explode("terms").alias("term"))
        .groupBy("cluster", "term")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", place(["cluster"], desc("n"), "term"))
        .filter(col("place") <= n_terms)
        .groupBy("cluster")
        .agg(sort_array(collect_list(struct("place", "term"))).alias("ranked"))
    )
    return themes.join(top_terms, "cluster", "left").select(
        place([], desc("n_verdicts"), "typical_reason").alias("theme"),
        "n_verdicts",
        percent(
            col("n_verdicts"), F.sum("n_verdicts").over(Window.partitionBy())
        ).alias("pct"),
        "mean_score",
        concat_ws(", ", "ranked.term").alias("top_terms"),
        "typical_reason",
    )


def _count_word_sets(verdicts: DataFrame, max_score: float) -> DataFrame:
    """Count verdicts per set of non-stop words. Reasons are repetitive, so cardinality is low."""
    reason = col(REASONING_COLUMNS[FINE_TUNED])
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    terms = array_sort(array_except(distinct_words(col("reason")), stop_words))
    return (
        verdicts.filter(valid_score(FINE_TUNED) <= max_score)
        .groupBy(reason.alias("reason"))
        .agg(count("*").alias("n"), F.sum(valid_score(FINE_TUNED)).alias("total_score"))
        .groupBy(terms.alias("terms"))
        .agg(
            F.sum("n").alias("n"),
            F.sum("total_score").alias("total_score"),
            min_by("reason", struct(-col("n"), "reason")).alias("reason"),
        )
        .sortWithinPartitions("terms")
    )


def _assign_clusters(word_sets: DataFrame, n_themes: int, seed: int) -> DataFrame:
    """Over-cluster with k-means, then merge the clusters into at most ``n_themes`` themes.

    With a small k, k-means often converges to a local optimum that mixes two themes.
    """
    has_words = size("terms") > 0
    empty_word_sets = word_sets.filter(~has_words).withColumn(
        "cluster", lit(_EMPTY_TEXT_CLUSTER)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=_NUM_HASH_FEATURES
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    vectors = normalizer.transform(hashing_tf.transform(word_sets.filter(has_words)))
    if vectors.isEmpty():
        return empty_word_sets
    # The block solver fails when there are fewer distinct word sets than clusters.
    k_means = KMeans(
        k=n_themes * _CLUSTERS_PER_THEME, weightCol="n", solver="row", seed=seed
    )
    model = k_means.fit(vectors)
    predictions = model.transform(vectors)
    centroids = model.clusterCenters()
    cluster_sizes = predictions.groupBy("prediction").sum("n").collect()
    cluster_to_theme = _merge_clusters(
        {i: n * centroids[i] for i, n in sorted(cluster_sizes)}, n_themes
    )
    theme_lookup = lit(
        [cluster_to_theme.get(i, _EMPTY_TEXT_CLUSTER) for i in range(len(centroids))]
    )
    clustered = predictions.withColumn("cluster", get(theme_lookup, "prediction"))
    return clustered.select(empty_word_sets.columns).union(empty_word_sets)


def _merge_clusters(
    vector_sums: dict[int, np.ndarray], n_themes: int
) -> dict[int, int]:
    """Map clusters, given as sums of unit vectors, to themes by agglomerative clustering.

    The norm of each sum is the members' total cosine similarity to their centroid. Each step
    merges the two groups whose union reduces that total the least.
    """
    groups = {(cluster,): vector_sum for cluster, vector_sum in vector_sums.items()}

    @cache
    def merge_cost(pair: tuple) -> float:
        a, b = (groups[members] for members in pair)
        return np.linalg.norm(a) + np.linalg.norm(b) - np.linalg.norm(a + b)

    while len(groups) > n_themes:
        first, second = min(combinations(groups, 2), key=merge_cost)
        groups[first + second] = groups.pop(first) + groups.pop(second)
    return {
        cluster: theme for theme, members in enumerate(groups) for cluster in members
    }
