"""Feature preparation: range scaling, standardising, label numbering,
one-hot vectors, vocabularies and bags of words.

Fitting reads one aggregate (a few numbers per feature reach the driver);
applying is a projection, so scoring never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.columns import is_valid

LOOKUP_GROUPS = 512  # small maps that a vocabulary is dealt out to


class _RangeParams(HasInputCols, HasOutputCols):
    mins = Param(Params._dummy(), "mins", "fitted minimum per input",
                 typeConverter=TypeConverters.toListFloat)
    maxs = Param(Params._dummy(), "maxs", "fitted maximum per input",
                 typeConverter=TypeConverters.toListFloat)


class RangeScalerModel(Model, _RangeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies (x - min) / (max - min); a constant feature maps to 0, null stays null."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, mins=None, maxs=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outs = []
        for c, o, lo, hi in zip(self.getInputCols(), self.getOutputCols(),
                                self.getOrDefault(self.mins), self.getOrDefault(self.maxs)):
            x = F.col(c).cast("double")
            if lo is None or hi is None or hi == lo:
                v = F.when(x.isNotNull(), F.lit(0.0))
            else:
                v = (x - F.lit(lo)) / F.lit(hi - lo)
            outs.append((o, v))
        return dataset.withColumns(dict(outs))


class RangeScaler(Estimator, _RangeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Min-max scaler fitted with one aggregate over valid values."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> RangeScalerModel:
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            x = F.when(is_valid(F.col(c).cast("double")), F.col(c).cast("double"))
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        row = dataset.agg(*aggs).first()
        mins = [row[f"lo{i}"] for i in range(len(cols))]
        maxs = [row[f"hi{i}"] for i in range(len(cols))]
        return RangeScalerModel(inputCols=cols, outputCols=self.getOutputCols(),
                                mins=[float("nan") if v is None else v for v in mins],
                                maxs=[float("nan") if v is None else v for v in maxs])


def standard_scale_array(df: DataFrame, array_col: str, width: int, out: str) -> DataFrame:
    """Standardise each position of a fixed-width array: (e - mean) / population
    deviation, 0 where the deviation is 0. Means and deviations come from one
    aggregate; the array is rebuilt with ``transform``, no explode."""
    aggs = []
    for i in range(width):
        e = F.col(array_col)[i]
        aggs += [F.avg(e).alias(f"m{i}"), F.stddev_pop(e).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    means = [row[f"m{i}"] or 0.0 for i in range(width)]
    devs = [row[f"s{i}"] or 0.0 for i in range(width)]
    m_arr = F.array(*[F.lit(float(v)) for v in means])
    s_arr = F.array(*[F.lit(float(v)) for v in devs])
    scaled = F.transform(F.col(array_col), lambda e, i: F.when(
        s_arr[i] > 0, (e - m_arr[i]) / s_arr[i]).otherwise(F.lit(0.0)))
    return df.withColumn(out, scaled)


BROADCAST_LABELS = 100_000


def clean_label(c: str) -> Column:
    """Label trimmed of blanks and upper-cased; empty becomes null."""
    t = F.upper(F.trim(F.col(c)))
    return F.when(t != "", t)


def _numbered(df: DataFrame, numbers: DataFrame, label: str) -> DataFrame:
    """Join a table of label numbers. Few labels are sent to every task, so
    that rows are not shuffled on a handful of values."""
    few = numbers.limit(BROADCAST_LABELS + 1).count() <= BROADCAST_LABELS
    return df.join(F.broadcast(numbers) if few else numbers, label, "inner")


def sorted_index(df: DataFrame, label: str, out: str) -> DataFrame:
    """Number the distinct non-null labels 0..K-1 in ascending order.

    The label dictionary is small (distinct labels); it is ranked once and
    joined back, so the big side is never sorted.
    """
    labels = df.select(label).where(F.col(label).isNotNull()).distinct()
    ranked = labels.withColumn(out, (F.row_number().over(Window.orderBy(label)) - 1).cast("int"))
    return _numbered(df, ranked, label)


def frequency_index(df: DataFrame, label: str, out: str) -> DataFrame:
    """Number labels 0, 1, ... by descending count, ties by ascending label."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    ranked = counts.select(label, (F.row_number().over(
        Window.orderBy(F.col("_n").desc(), F.col(label).asc())) - 1).cast("int").alias(out))
    return _numbered(df, ranked, label)


def one_hot(index: Column, size: Column) -> Column:
    """Array of ``size`` doubles: 1.0 at ``index`` (0-based), 0.0 elsewhere."""
    return F.transform(F.sequence(F.lit(0), size - 1),
                       lambda k: F.when(k == index, F.lit(1.0)).otherwise(F.lit(0.0)))


def vocabulary(df: DataFrame, tokens: str, size: int, min_token: int = 3) -> DataFrame:
    """The ``size`` most frequent tokens (ties to the smaller token) with
    ``token``, ``count`` and 0-based ``rank``.

    Counting uses partial aggregation; the top-``size`` pick is a distributed
    top-k, so only ``size`` rows per task reach the final merge.
    """
    counts = (df.select(F.explode(F.col(tokens)).alias("token"))
              .where(F.col("token") >= min_token)
              .groupBy("token").agg(F.count(F.lit(1)).alias("count")))
    order = [F.col("count").desc(), F.col("token").asc()]
    top = counts.orderBy(*order).limit(size)
    return top.select("token", "count",
                      (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("rank"))


def vocabulary_ranks(vocab: DataFrame, token: str = "token", rank: str = "rank") -> Column:
    """Ranks of a bounded vocabulary (at most a few thousand entries) as a literal for ``present_ranks``.

    Spark searches a map's keys one by one, so tokens are dealt out to many small maps.
    """
    groups: list[dict[int, int]] = [{} for _ in range(LOOKUP_GROUPS)]
    for r in vocab.select(token, rank).collect():
        groups[r[0] % LOOKUP_GROUPS][r[0]] = r[1]
    return F.array(*[F.create_map(*[F.lit(int(x)) for pair in g.items() for x in pair]).cast("map<int,int>")
                     for g in groups])


def present_ranks(tokens: Column, ranks: Column) -> Column:
    """Ascending, distinct vocabulary ranks of the tokens in an array."""
    looked = F.transform(F.coalesce(tokens, F.array().cast("array<int>")),
                         lambda t: F.try_element_at(F.get(ranks, F.pmod(t, F.lit(LOOKUP_GROUPS))), t))
    return F.array_sort(F.array_distinct(F.filter(looked, lambda r: r.isNotNull())))
