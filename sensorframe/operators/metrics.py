"""Classification and clustering metrics, each one aggregate over predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n and the share of rows with prediction equal to label."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def f1_per_class(df: DataFrame, label: str, prediction: str, classes: list[int]) -> DataFrame:
    """Per class: n_true, tp, fp, fn and F1 = 2tp / (2tp + fp + fn)."""
    aggs = []
    for c in classes:
        t, p = F.col(label) == c, F.col(prediction) == c
        aggs += [F.count_if(t).alias(f"n_true_{c}"), F.count_if(t & p).alias(f"tp_{c}"),
                 F.count_if(~t & p).alias(f"fp_{c}"), F.count_if(t & ~p).alias(f"fn_{c}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).cast("int").alias("class"),
                        F.col(f"n_true_{c}").alias("n_true"), F.col(f"tp_{c}").alias("tp"),
                        F.col(f"fp_{c}").alias("fp"), F.col(f"fn_{c}").alias("fn"))
               for c in classes]
    out = wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return out.withColumn("f1", F.when(den > 0, 2 * F.col("tp") / den))


def binary_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Confusion counts c_ij (true i, predicted j) with accuracy, macro precision
    and recall, macro F1 and the F1 of class 1, from one aggregate."""
    t, p = F.col(label), F.col(prediction)
    counts = df.agg(*[F.count_if((t == i) & (p == j)).alias(f"c{i}{j}")
                      for i in (0, 1) for j in (0, 1)])
    c00, c01, c10, c11 = (F.col(x).cast("double") for x in ("c00", "c01", "c10", "c11"))
    n = c00 + c01 + c10 + c11

    def ratio(a, b):
        return F.when(b > 0, a / b)

    p0, p1 = ratio(c00, c00 + c10), ratio(c11, c11 + c01)
    r0, r1 = ratio(c00, c00 + c01), ratio(c11, c11 + c10)
    f0 = ratio(2 * c00, 2 * c00 + c01 + c10)
    f1 = ratio(2 * c11, 2 * c11 + c01 + c10)
    return counts.select(
        "c00", "c01", "c10", "c11", ratio(c00 + c11, n).alias("accuracy"),
        ((p0 + p1) / 2).alias("precision_macro"), ((r0 + r1) / 2).alias("recall_macro"),
        ((f0 + f1) / 2).alias("f1_macro"), f1.alias("f1_positive"))


def cluster_agreement(df: DataFrame, label: str, cluster: str) -> DataFrame:
    """n, non-empty clusters, max(matches, n - matches) / n, and purity.

    Purity counts, per cluster, the most common label: a grouped count per
    (cluster, label) - a table of at most clusters x labels rows - then a
    max per cluster.
    """
    match = F.count_if(F.col(label) == F.col(cluster))
    head = df.agg(F.count(F.lit(1)).alias("n"), match.alias("m"))
    per_pair = df.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("c"))
    per_cluster = per_pair.groupBy(cluster).agg(F.max("c").alias("top"))
    pur = per_cluster.agg(F.sum("top").alias("top"),
                          F.count(F.lit(1)).cast("int").alias("n_clusters"))
    joined = head.withColumn("_g", F.lit(0)).join(pur.withColumn("_g", F.lit(0)), "_g")
    n = F.col("n").cast("double")
    return joined.select("n", "n_clusters",
                         F.when(n > 0, F.greatest(F.col("m"), F.col("n") - F.col("m")) / n)
                         .alias("agreement"),
                         F.when(n > 0, F.col("top") / n).alias("purity"))
