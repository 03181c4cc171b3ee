"""Next-day demand forecasts, their accuracy, the champion model and longer-range forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, Params
from shelfcast.plans.materialize import materialize

SERIES = ("item_id", "store_id")
BASELINE = "BASELINE_7D_AVG"
BLENDED = "WEIGHTED_7D_30D"


def model_predictions(p: Params = DEFAULT) -> dict[str, Column]:
    """Each model's next-day prediction as an expression over a training row."""
    return {
        BASELINE: F.col("rolling_7d_avg"),
        BLENDED: F.lit(p.blend_weight_7d) * F.col("rolling_7d_avg")
        + F.lit(p.blend_weight_30d) * F.col("rolling_30d_avg"),
    }


def forecast_run(training: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Two predictions per training row, one per model, dated by the target day.

    Both models are emitted in one pass (``inline`` of an array of structs), and each
    row keeps its ``actual`` (the training target) so accuracy needs no join back to
    the sales.
    """
    models = model_predictions(p)
    rows = F.array(*[F.struct(F.lit(name).alias("model_name"), expr.cast("double").alias("predicted_demand"))
                     for name, expr in models.items()])
    return (training.select(*SERIES, F.date_add("date", 1).alias("forecast_date"),
                            F.col("target").cast("double").alias("actual"), F.inline(rows))
            .withColumn("forecast_horizon_days", F.lit(1)))


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Absolute, squared and relative error of each prediction against its target day's sales."""
    e = F.col("actual") - F.col("predicted_demand")
    return (predictions.withColumn("abs_error", F.abs(e))
            .withColumn("squared_error", e * e)
            .withColumn("relative_error", F.when(F.col("actual") != 0, F.col("abs_error") / F.abs(F.col("actual")))))


def accuracy(predictions: DataFrame, *keys: str) -> DataFrame:
    """MAE, RMSE, MAPE and WMAPE (fractions) of ``actual`` and ``predicted_demand`` per group.

    MAPE covers rows with sales only; WMAPE is NULL where nothing was sold.
    """
    e = F.col("actual") - F.col("predicted_demand")
    return predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.when(F.col("actual") != 0, F.abs(e / F.col("actual")))).alias("mape"),
        F.try_divide(F.sum(F.abs(e)), F.sum(F.abs(F.col("actual")))).alias("wmape"))


def champion_name(metrics: DataFrame) -> Column:
    """Scalar subquery: the active (rank 1) model's name."""
    return metrics.filter(F.col("rank") == 1).select(F.max("model_name")).scalar()


def accuracy_by(predictions: DataFrame, key: str) -> DataFrame:
    """MAE and prediction count per ``key`` and model."""
    e = F.abs(F.col("actual") - F.col("predicted_demand"))
    return predictions.groupBy(key, "model_name").agg(F.count(F.lit(1)).alias("n"), F.avg(e).alias("mae"))


def latest_actuals(training: DataFrame) -> DataFrame:
    """The newest training target of each series, dated by its target day."""
    latest = training.groupBy(*SERIES).agg(F.max_by(F.struct("date", "target"), "date").alias("_l"))
    return latest.select(*SERIES, F.date_add("_l.date", 1).alias("target_date"), F.col("_l.target").alias("actual"))


def _weekday_sums(known: Column | None = None) -> dict[str, Column]:
    """Sums per weekday that a seasonal fit needs, over the rows where ``known`` holds (default: all)."""
    q = F.coalesce(F.col("sales_qty"), F.lit(0)).cast("long")
    t = F.col("day_num").cast("long")
    values = {"nk": F.lit(1).cast("long"), "sq": q, "sqq": q * q, "st": t, "stt": t * t, "stq": t * q}
    seen = (lambda c: c) if known is None else (lambda c: F.when(known, c))
    return {name: F.sum(seen(c)) for name, c in values.items()} | {"tmax": F.max(seen(t)), "dmax": F.max(seen(F.col("date")))}


def seasonal_fit(daily: DataFrame) -> DataFrame:
    """Per series: OLS trend ``a + b t`` on the day index t, weekday effects and residual sigma."""
    return fit_weekday_sums(daily.groupBy(*SERIES, F.dayofweek("date").alias("dow")).agg(
        *[c.alias(name) for name, c in _weekday_sums().items()]))


def fit_weekday_sums(per_day: DataFrame, keys: tuple[str, ...] = SERIES) -> DataFrame:
    """Seasonal fits per ``keys`` from sums per weekday, with no join back to the daily rows.

    Sums of q, q^2, t, t^2 and t*q are exact integers.  For weekday k with residual
    r = q - a - b t: w_k = mean r, and sum over k of (r - w_k)^2 = sum r^2 - n_k w_k^2.
    """
    tot = per_day.groupBy(*keys).agg(
        F.sum("nk").alias("n"), F.sum("sq").alias("sq"), F.sum("st").alias("st"), F.sum("stt").alias("stt"),
        F.sum("stq").alias("stq"), F.max("tmax").alias("T"), F.max("dmax").alias("last_date"),
        F.collect_list(F.struct("dow", "nk", "sq", "sqq", "st", "stt", "stq")).alias("k"))
    n = F.col("n").cast("double")
    den = n * F.col("stt").cast("double") - F.col("st").cast("double") ** 2
    b = F.when(den != 0, (n * F.col("stq").cast("double") - F.col("st").cast("double") * F.col("sq").cast("double")) / den).otherwise(0.0)
    fit = tot.withColumn("b", b).withColumn("a", (F.col("sq") - F.col("b") * F.col("st")) / n)

    def resid_sum(x):
        return x.sq - F.col("a") * x.nk - F.col("b") * x.st

    def resid_sq(x):
        a, bb = F.col("a"), F.col("b")
        return (x.sqq + a * a * x.nk + bb * bb * x.stt - 2 * a * x.sq - 2 * bb * x.stq + 2 * a * bb * x.st)

    fit = fit.withColumn("effects", F.transform("k", lambda x: F.struct(
        x.dow.alias("dow"), (resid_sum(x) / x.nk).alias("w"),
        (resid_sq(x) - resid_sum(x) * resid_sum(x) / x.nk).alias("ss"))))
    sse = F.aggregate("effects", F.lit(0.0), lambda acc, x: acc + x.ss)
    fit = fit.withColumn("sigma", F.when(F.col("n") > 1, F.sqrt(F.greatest(sse / (n - 1), F.lit(0.0)))))
    return fit.select(*keys, "a", "b", "T", "last_date", "sigma",
                      F.map_from_entries(F.transform("effects", lambda x: F.struct(x.dow, x.w))).alias("weekday_effect"))


def seasonal_forecast(fit: DataFrame, p: Params = DEFAULT, horizon: int | None = None, keys: tuple[str, ...] = SERIES) -> DataFrame:
    """Forecast 1..H days after each fit's last day with 80% and 95% bounds."""
    h_max = horizon or p.seasonal_horizon_days
    out = fit.withColumn("horizon_days", F.explode(F.sequence(F.lit(1), F.lit(h_max))))
    out = out.withColumn("forecast_date", F.date_add("last_date", F.col("horizon_days")))
    w = F.coalesce(F.element_at("weekday_effect", F.dayofweek("forecast_date")), F.lit(0.0))
    raw = F.col("a") + F.col("b") * (F.col("T") + F.col("horizon_days")) + w
    out = out.withColumn("predicted_demand", F.greatest(raw, F.lit(0.0)))
    s = F.col("sigma")
    pred = F.col("predicted_demand")
    return out.select(
        *keys, "forecast_date", F.col("horizon_days").cast("int").alias("horizon_days"), "predicted_demand",
        F.greatest(pred - p.z_80 * s, F.lit(0.0)).alias("lower_80"), (pred + p.z_80 * s).alias("upper_80"),
        F.greatest(pred - p.z_95 * s, F.lit(0.0)).alias("lower_95"), (pred + p.z_95 * s).alias("upper_95"))


MODEL_TAGS = {BASELINE: "base", BLENDED: "blend"}


def forecast_summary(training: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per series: each model's mean prediction and the error sums its accuracy needs.

    One aggregation over the training rows yields everything the champion choice and
    the demand outlook read, so the per-day window pass runs once; the result has one
    row per series and is small enough to materialise.
    """
    actual = F.col("target").cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(actual != 0).alias("n_nonzero"),
            F.sum(F.abs(actual)).alias("sum_abs_actual")]
    for name, expr in model_predictions(p).items():
        tag = MODEL_TAGS[name]
        pred = expr.cast("double")
        e = actual - pred
        aggs += [F.avg(pred).alias(f"{tag}_mean_prediction"), F.sum(F.abs(e)).alias(f"{tag}_sum_abs_error"),
                 F.sum(e * e).alias(f"{tag}_sum_sq_error"),
                 F.sum(F.when(actual != 0, F.abs(e / actual))).alias(f"{tag}_sum_ape")]
    return training.groupBy(*SERIES).agg(*aggs)


def metrics_from_summary(summary: DataFrame) -> DataFrame:
    """Per-model MAE, RMSE, MAPE, WMAPE, rank and champion flag from a forecast summary."""
    parts = []
    for name, tag in MODEL_TAGS.items():
        parts.append(summary.agg(
            F.sum("n").alias("n"), F.sum(f"{tag}_sum_abs_error").alias("sae"), F.sum(f"{tag}_sum_sq_error").alias("sse"),
            F.sum(f"{tag}_sum_ape").alias("sape"), F.sum("n_nonzero").alias("nnz"),
            F.sum("sum_abs_actual").alias("sa")).withColumn("model_name", F.lit(name)))
    m = parts[0]
    for part in parts[1:]:
        m = m.unionByName(part)
    m = m.select("model_name", F.coalesce(F.col("n"), F.lit(0)).alias("n"),
                 F.try_divide("sae", "n").alias("mae"), F.sqrt(F.try_divide("sse", "n")).alias("rmse"),
                 F.try_divide("sape", "nnz").alias("mape"),
                 F.when(F.col("sa") != 0, F.col("sae") / F.col("sa")).alias("wmape"))
    w = Window.orderBy(F.col("wmape").asc_nulls_last(), F.col("model_name").asc())
    return (m.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("is_active", F.col("rank") == 1))


def outlook_from_summary(summary: DataFrame, champion: Column) -> DataFrame:
    """Daily demand per series from the champion's mean prediction; 7, 14 and 30-day totals."""
    d = F.lit(None).cast("double")
    for name, tag in MODEL_TAGS.items():
        d = F.when(champion == name, F.col(f"{tag}_mean_prediction")).otherwise(d)
    out = summary.select(*SERIES, d.alias("forecast_daily_demand")).filter(
        F.col("forecast_daily_demand").isNotNull())
    return (out.withColumn("forecast_7d", F.col("forecast_daily_demand") * 7)
            .withColumn("forecast_14d", F.col("forecast_daily_demand") * 14)
            .withColumn("forecast_30d", F.col("forecast_daily_demand") * 30))


ENSEMBLE_FEATURES = ["rolling_7d_avg", "rolling_7d_stddev", "rolling_30d_avg", "rolling_30d_stddev", "sales_velocity",
                     "expanding_avg", "expanding_stddev", "expanding_cv", "weekday"]


def holdout_split(training: DataFrame, holdout_start: Column) -> tuple[DataFrame, DataFrame]:
    """Time-ordered split: rows train whose target, the next day, lies before ``holdout_start``.

    Rows from that day on are held out; the day before it belongs to neither.
    """
    rows = training.withColumn("weekday", F.dayofweek("date").cast("double"))
    return rows.filter(F.date_add("date", 1) < holdout_start), rows.filter(F.col("date") >= holdout_start)


def fit_boosted(train: DataFrame, p: Params = DEFAULT, seed: int = 42):
    """Fit a gradient-boosted regression of next-day sales on the training features.

    Trees split on value ranges, so each feature is cut into as many ranges as the trees
    may tell apart, and rows in the same ranges are merged to one with their mean label
    and their number as weight.  For squared loss every split gains the same on these as on
    the single rows, which are then read only to find and merge the ranges, not once a tree level.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import Imputer, QuantileDiscretizer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    filled, ranges = [f"{c}_f" for c in ENSEMBLE_FEATURES], [f"{c}_r" for c in ENSEMBLE_FEATURES]
    data = train.withColumn("label", F.col("target").cast("double"))
    for c in ENSEMBLE_FEATURES:
        data = data.withColumn(c, F.col(c).cast("double"))
    to_ranges = Pipeline(stages=[
        Imputer(inputCols=ENSEMBLE_FEATURES, outputCols=filled, strategy="mean"),
        QuantileDiscretizer(inputCols=filled, outputCols=ranges, numBuckets=p.gbt_max_bins, relativeError=0.002),
    ]).fit(data)
    merged = materialize(to_ranges.transform(data).groupBy(*ranges).agg(F.avg("label").alias("label"), F.count("label").cast("double").alias("n_rows")),
                         "ensemble_ranges")
    boosted = Pipeline(stages=[
        VectorAssembler(inputCols=ranges, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", weightCol="n_rows", maxIter=p.gbt_max_iter, maxDepth=p.gbt_max_depth,
                     maxBins=p.gbt_max_bins, seed=seed, checkpointInterval=10, lossType="squared"),
    ]).fit(merged)
    return PipelineModel(to_ranges.stages + boosted.stages)


def ensemble_predictions(model, holdout: DataFrame, seasonal: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Holdout rows with the boosted prediction and the seasonal/boosted blend for the target day."""
    rows = holdout
    for c in ENSEMBLE_FEATURES:
        rows = rows.withColumn(c, F.col(c).cast("double"))
    scored = model.transform(rows).withColumn("boosted_demand", F.greatest(F.col("prediction"), F.lit(0.0)))
    seas = seasonal.select(*SERIES, F.col("forecast_date").alias("_target_date"),
                           F.col("predicted_demand").alias("seasonal_demand"))
    out = scored.withColumn("_target_date", F.date_add("date", 1)).join(seas, [*SERIES, "_target_date"], "left")
    ens = (F.lit(p.ensemble_seasonal_weight) * F.coalesce(F.col("seasonal_demand"), F.col("boosted_demand"))
           + F.lit(p.ensemble_boosted_weight) * F.col("boosted_demand"))
    return out.select(*SERIES, "date", "target", "boosted_demand", ens.alias("ensemble_demand"), "rolling_7d_avg")


def holdout_wmape(scored: DataFrame) -> DataFrame:
    """WMAPE of the ensemble and of the 7-day average on the same holdout rows."""
    a = F.col("target").cast("double")
    return scored.agg(
        F.try_divide(F.sum(F.abs(a - F.col("ensemble_demand"))), F.sum(F.abs(a))).alias("ensemble_wmape"),
        F.try_divide(F.sum(F.abs(a - F.col("rolling_7d_avg"))), F.sum(F.abs(a))).alias("baseline_wmape"),
        F.count(F.lit(1)).alias("holdout_rows"))


SEASONAL = "SEASONAL"
BACKTEST_ORIGINS = (30, 60, 90)
BACKTEST_HORIZONS = (7, 14, 30)


def backtest_forecasts(daily: DataFrame, last_date: Column, origins: tuple[int, ...] = BACKTEST_ORIGINS,
                       horizons: tuple[int, ...] = BACKTEST_HORIZONS, p: Params = DEFAULT) -> DataFrame:
    """Forecast every series from several past days, next to what was then sold.

    ``origins`` are days before ``last_date``; an origin with fewer than 30 sales days up to
    it is left out.  One row per series, ``origin_date``, ``model_name`` and ``horizon_days``
    with the ``predicted_demand`` of that many days and their ``actual`` sales.

    One pass over the daily rows sums, per series and weekday, what each origin may know and
    what followed it; fits and forecasts then work on a few rows per series, in the series'
    own partition.
    """
    q = F.coalesce(F.col("sales_qty"), F.lit(0)).cast("long")
    sums, parts = [], []
    for k in origins:
        origin = F.date_sub(last_date, k)
        ahead = F.datediff("date", origin)
        values = _weekday_sums(ahead <= 0)
        values |= {f"recent_{n}": F.sum(F.when((ahead <= 0) & (ahead > -n), q)) for n in (7, 30)}
        values |= {f"actual_{h}": F.sum(F.when((ahead > 0) & (ahead <= h), q)) for h in horizons}
        sums += [c.alias(f"{name}_{k}") for name, c in values.items()]
        parts.append(F.struct(origin.alias("origin_date"), *[F.col(f"{name}_{k}").alias(name) for name in values]))
    keys = (*SERIES, "origin_date")
    per_day = (daily.groupBy(*SERIES, F.dayofweek("date").alias("dow")).agg(*sums)
               .select(*SERIES, "dow", F.inline(F.array(*parts))))
    known = per_day.groupBy(*keys).agg(
        F.sum("nk").alias("n"), *[F.coalesce(F.sum(f"recent_{n}"), F.lit(0)).alias(f"recent_{n}") for n in (7, 30)],
        *[F.coalesce(F.sum(f"actual_{h}"), F.lit(0)).alias(f"actual_{h}") for h in horizons]).filter("n >= 30")
    seasonal = (seasonal_forecast(fit_weekday_sums(per_day.filter("nk > 0"), keys), p, max(horizons), keys)
                .groupBy(*keys).agg(*[F.sum(F.when(F.col("horizon_days") <= h, F.col("predicted_demand"))).alias(f"seasonal_{h}") for h in horizons]))
    averages = {"rolling_7d_avg": F.col("recent_7") / 7.0, "rolling_30d_avg": F.col("recent_30") / 30.0}
    rows = known.join(seasonal, list(keys)).withColumns(averages)
    return rows.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(name).alias("model_name"), F.lit(h).alias("horizon_days"), predicted.cast("double").alias("predicted_demand"),
                 F.col(f"actual_{h}").cast("double").alias("actual"))
        for h in horizons for name, predicted in [(SEASONAL, F.col(f"seasonal_{h}"))] + [(m, c * h) for m, c in model_predictions(p).items()]])))
