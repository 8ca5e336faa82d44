"""Revenue forecasting over daily series ``(keys…, ds, y)``.

Relational steps (calendars, splits, scaling, windows, bounds, blending)
are built-in expressions.  Model fits run per series in ``applyInPandas``:
a series is already aggregated to one row per day, so a group holds at most
a few thousand rows however many sale lines produced it, and many series
(one per product) fit in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.session import ship_package


def _w(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def _ordered(keys: Sequence[str]) -> Window:
    return _w(keys).orderBy("ds")


def _check_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError("horizon must be at least 1 day")


def series_extent(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return daily.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_days"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")
    )


def future_dates(daily: DataFrame, horizon: int = 30, keys: Sequence[str] = ()) -> DataFrame:
    """The ``horizon`` calendar days after each series' last date."""
    _check_horizon(horizon)
    last = daily.groupBy(*keys).agg(F.max("ds").alias("_last"))
    days = F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))
    return last.select(*keys, F.explode(days).alias("ds"))


def future_calendar(daily: DataFrame, horizon: int = 30, keys: Sequence[str] = ()) -> DataFrame:
    """History dates with their y, then the future days with y null."""
    hist = daily.select(*keys, "ds", "y", F.lit(False).alias("is_future"))
    fut = future_dates(daily, horizon, keys).select(
        *keys, "ds", F.lit(None).cast("double").alias("y"), F.lit(True).alias("is_future")
    )
    return hist.unionByName(fut)


def holdout_split(daily: DataFrame, horizon: int = 30, keys: Sequence[str] = ()) -> DataFrame:
    """Validation rows are those after the last date minus ``horizon`` days."""
    last = F.max("ds").over(_w(keys))
    return daily.select(*keys, "ds", "y", (F.col("ds") > F.date_sub(last, horizon)).alias("is_validation"))


def minmax_scale(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """y scaled to [0, 1] by the series' own minimum and maximum; a constant
    series scales to 0.  ``_lo`` and ``_hi`` are kept for unscaling."""
    lo, hi = F.min("y").over(_w(keys)), F.max("y").over(_w(keys))
    scaled = daily.select(*keys, "ds", "y", lo.alias("_lo"), hi.alias("_hi"))
    y_scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        (F.col("y") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    )
    return scaled.withColumn("y_scaled", y_scaled)


def chronological_split(daily: DataFrame, frac: float = 0.8, keys: Sequence[str] = ()) -> DataFrame:
    """The first floor(frac*n) rows of each series train, the rest validate."""
    n = F.count(F.lit(1)).over(_w(keys))
    rn = F.row_number().over(_ordered(keys))
    cut = F.floor(n.cast("double") * F.lit(frac))
    return daily.withColumn("split", F.when(rn <= cut, "train").otherwise("validation"))


def sliding_sequences(scaled_split: DataFrame, seq_len: int = 30, keys: Sequence[str] = ()) -> DataFrame:
    """Within each split, each row preceded by ``seq_len`` rows of the same
    split yields (window of those values, oldest first; target)."""
    w = Window.partitionBy(*keys, "split").orderBy("ds").rowsBetween(-seq_len, -1)
    seq = scaled_split.withColumn("window", F.collect_list("y_scaled").over(w))
    return seq.filter(F.size("window") == seq_len).select(
        *keys, "split", "ds", "window", F.col("y_scaled").alias("target"), "y", "_lo", "_hi"
    )


def unscale(x: Column) -> Column:
    return F.col("_lo") + x * (F.col("_hi") - F.col("_lo"))


def dot(window: Column, coefs: Column) -> Column:
    return F.aggregate(F.zip_with(window, coefs, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)


def recursive_forecast(
    last_window: DataFrame, horizon: int = 30, keys: Sequence[str] = ()
) -> DataFrame:
    """Roll a linear one-step model forward ``horizon`` days.

    ``last_window`` has per series: ``last_ds``, ``window`` (the latest
    values, oldest first), ``coefs`` (same length) and ``intercept``.  Each
    prediction is appended to the window and the oldest value dropped; the
    whole roll-out is one ``aggregate`` expression per series.
    """
    _check_horizon(horizon)
    n = F.size("window")

    def step(acc, _k):
        nxt = dot(acc["w"], F.col("coefs")) + F.col("intercept")
        return F.struct(
            F.slice(F.concat(acc["w"], F.array(nxt)), 2, n).alias("w"),
            F.concat(acc["p"], F.array(nxt)).alias("p"),
        )

    start = F.struct(F.col("window").alias("w"), F.array().cast("array<double>").alias("p"))
    preds = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, step, lambda acc: acc["p"])
    out = last_window.select(*keys, "last_ds", F.posexplode(preds).alias("_k", "yhat"), *_scale_cols(last_window))
    out = out.withColumn("ds", F.date_add("last_ds", F.col("_k") + 1))
    if "_lo" in last_window.columns:
        out = out.withColumn("yhat", unscale(F.col("yhat")))
    return out.select(*keys, "ds", "yhat")


def _scale_cols(df: DataFrame) -> list[str]:
    return [c for c in ("_lo", "_hi") if c in df.columns]


def forecast_interval(
    fc: DataFrame, level: float = 0.8, keys: Sequence[str] = (), clamp: bool = False
) -> DataFrame:
    """Bounds from the residual quantiles on history rows (those with y):
    yhat + q((1-level)/2) and yhat + q((1+level)/2), interpolated.  With
    ``clamp`` the bounds never cross yhat."""
    lo_p, hi_p = (1.0 - level) / 2.0, (1.0 + level) / 2.0
    resid = fc.filter(F.col("y").isNotNull()).select(*keys, (F.col("y") - F.col("yhat")).alias("_r"))
    q = resid.groupBy(*keys).agg(
        F.percentile("_r", F.lit(lo_p)).alias("_qlo"), F.percentile("_r", F.lit(hi_p)).alias("_qhi")
    )
    joined = join_series(fc, q, keys)
    qlo, qhi = F.col("_qlo"), F.col("_qhi")
    if clamp:
        qlo, qhi = F.least(qlo, F.lit(0.0)), F.greatest(qhi, F.lit(0.0))
    return joined.withColumns(
        {"yhat_lower": F.col("yhat") + qlo, "yhat_upper": F.col("yhat") + qhi}
    ).drop("_qlo", "_qhi")


def mape(actual: DataFrame, fc: DataFrame, target: float = 12.0, keys: Sequence[str] = ()) -> DataFrame:
    """100 * mean |(y - yhat)/(y + 1e-8)| over the dates both tables share;
    null (never a sentinel) when there are none."""
    j = actual.select(*keys, "ds", "y").join(fc.select(*keys, "ds", "yhat"), [*keys, "ds"])
    err = F.abs((F.col("y") - F.col("yhat")) / (F.col("y") + F.lit(1e-8)))
    out = j.groupBy(*keys).agg((F.avg(err) * 100.0).alias("mape"), F.count(F.lit(1)).cast("long").alias("n_days"))
    if not keys:
        out = j.agg((F.avg(err) * 100.0).alias("mape"), F.count(F.lit(1)).cast("long").alias("n_days"))
    return out.withColumn("meets_target", F.col("mape") <= F.lit(target))


def ensemble_forecast(a: DataFrame, b: DataFrame, alpha: float = 0.6, keys: Sequence[str] = ()) -> DataFrame:
    """alpha * a + (1 - alpha) * b on the dates both have; a's bounds kept."""
    j = a.select(*keys, "ds", "yhat", "yhat_lower", "yhat_upper").join(
        b.select(*keys, "ds", F.col("yhat").alias("yhat_second")), [*keys, "ds"]
    )
    return j.withColumn("yhat_ensemble", F.lit(alpha) * F.col("yhat") + F.lit(1.0 - alpha) * F.col("yhat_second"))


def forecast_fallback(a: DataFrame, horizon: int = 30, keys: Sequence[str] = ()) -> DataFrame:
    """Without a second model: the ``horizon`` latest rows of the first."""
    rn = F.row_number().over(_w(keys).orderBy(F.col("ds").desc()))
    return a.withColumn("_rn", rn).filter(F.col("_rn") <= horizon).drop("_rn")


# ------------------------------------------------------------ models


def _design(days: np.ndarray, t: np.ndarray, changepoints: np.ndarray, yearly: int, weekly: int) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(0.0, t - c) for c in changepoints]
    for k in range(1, yearly + 1):
        ang = 2.0 * math.pi * k * days / 365.25
        cols += [np.sin(ang), np.cos(ang)]
    for k in range(1, weekly + 1):
        ang = 2.0 * math.pi * k * days / 7.0
        cols += [np.sin(ang), np.cos(ang)]
    return np.column_stack(cols)


def fit_seasonal(
    ds: pd.Series,
    y: np.ndarray,
    horizon: int,
    n_changepoints: int = 25,
    changepoint_range: float = 0.8,
    changepoint_prior: float = 0.05,
    seasonality_prior: float = 10.0,
    yearly: int = 10,
    weekly: int = 3,
) -> pd.DataFrame:
    """Piecewise-linear trend plus yearly and weekly Fourier terms, fitted by
    penalised least squares (the penalties play the role of the priors).

    Returns history and ``horizon`` future rows with trend, yearly, weekly
    and yhat, following Taylor and Letham (2018)."""
    ds = pd.to_datetime(ds).reset_index(drop=True)
    future = pd.date_range(ds.iloc[-1] + pd.Timedelta(days=1), periods=horizon, freq="D")
    all_ds = pd.DatetimeIndex(list(ds) + list(future))
    origin = ds.iloc[0]
    span = max((ds.iloc[-1] - origin).days, 1)
    days = np.asarray((all_ds - origin).days, dtype=float)
    t = days / span
    n_hist = len(ds)
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    hist_t = t[:n_hist]
    k = min(n_changepoints, max(0, int(np.floor(changepoint_range * n_hist)) - 1))
    if k > 0:
        idx = np.linspace(0, np.floor(changepoint_range * (n_hist - 1)), k + 1).round().astype(int)[1:]
        changepoints = np.unique(hist_t[idx])
    else:
        changepoints = np.array([])
    x = _design(days, t, changepoints, yearly, weekly)
    xh = x[:n_hist]
    nc = len(changepoints)
    base, _, _, _ = np.linalg.lstsq(xh, ys, rcond=None)
    sigma2 = float(np.mean((ys - xh @ base) ** 2)) or 1e-6
    pen = np.zeros(x.shape[1])
    pen[2 : 2 + nc] = sigma2 / changepoint_prior**2
    pen[2 + nc :] = sigma2 / seasonality_prior**2
    beta = np.linalg.solve(xh.T @ xh + np.diag(pen) + 1e-10 * np.eye(x.shape[1]), xh.T @ ys)
    trend = x[:, : 2 + nc] @ beta[: 2 + nc]
    ny = 2 * yearly
    yearly_part = x[:, 2 + nc : 2 + nc + ny] @ beta[2 + nc : 2 + nc + ny]
    weekly_part = x[:, 2 + nc + ny :] @ beta[2 + nc + ny :]
    out = pd.DataFrame(
        {
            "ds": all_ds.date,
            "y": np.concatenate([y, np.full(horizon, np.nan)]),
            "trend": trend * scale,
            "yearly": yearly_part * scale,
            "weekly": weekly_part * scale,
        }
    )
    out["yhat"] = out["trend"] + out["yearly"] + out["weekly"]
    return out


def _group_frame(pdf: pd.DataFrame, keys: Sequence[str], out: pd.DataFrame) -> pd.DataFrame:
    for k in keys:
        out.insert(0, k, pdf[k].iloc[0])
    return out


def seasonal_forecast(daily: DataFrame, horizon: int = 30, keys: Sequence[str] = (), **params) -> DataFrame:
    """History and ``horizon`` future rows: ds, y, trend, yearly, weekly,
    yhat per series (y null on future rows)."""
    _check_horizon(horizon)
    ship_package(daily.sparkSession)
    key_fields = [daily.schema[k] for k in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("ds", T.DateType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("trend", T.DoubleType()),
            T.StructField("yearly", T.DoubleType()),
            T.StructField("weekly", T.DoubleType()),
            T.StructField("yhat", T.DoubleType()),
        ]
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        out = fit_seasonal(pdf["ds"], pdf["y"].to_numpy(float), horizon, **params)
        return _group_frame(pdf, keys, out)

    grouped = by_series(daily.select(*keys, "ds", "y"), keys)
    return grouped.applyInPandas(fit, schema)


def fit_trend_weekly(ds: pd.Series, y: np.ndarray, horizon: int) -> pd.DataFrame:
    """Linear trend plus weekday effects for short series (per product)."""
    ds = pd.to_datetime(ds).reset_index(drop=True)
    future = pd.date_range(ds.iloc[-1] + pd.Timedelta(days=1), periods=horizon, freq="D")
    origin = ds.iloc[0]
    span = max((ds.iloc[-1] - origin).days, 1)

    def design(d: pd.DatetimeIndex) -> np.ndarray:
        days = np.asarray((d - origin).days, dtype=float)
        cols = [np.ones(len(d)), days / span]
        for k in range(1, 4):
            ang = 2.0 * math.pi * k * days / 7.0
            cols += [np.sin(ang), np.cos(ang)]
        return np.column_stack(cols)

    xh = design(pd.DatetimeIndex(ds))
    lam = np.full(xh.shape[1], 1.0)
    lam[0] = 1e-8
    beta = np.linalg.solve(xh.T @ xh + np.diag(lam), xh.T @ y)
    return pd.DataFrame({"ds": future.date, "yhat": design(future) @ beta})


def per_series_forecast(daily: DataFrame, keys: Sequence[str], horizon: int = 30, min_days: int = 2) -> DataFrame:
    """A trend-and-weekday forecast for every series with at least
    ``min_days`` days, each fitted on its own rows only."""
    _check_horizon(horizon)
    ship_package(daily.sparkSession)
    schema = T.StructType(
        [daily.schema[k] for k in keys] + [T.StructField("ds", T.DateType()), T.StructField("yhat", T.DoubleType())]
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        if len(pdf) < min_days:
            return pd.DataFrame({**{k: [] for k in keys}, "ds": [], "yhat": []})
        return _group_frame(pdf, keys, fit_trend_weekly(pdf["ds"], pdf["y"].to_numpy(float), horizon))

    return daily.select(*keys, "ds", "y").groupBy(*keys).applyInPandas(fit, schema)


# MacKinnon (1994) response-surface coefficients for the ADF tau statistic
# with a constant and one variable: bounds, switch point, and polynomial
# coefficients for small and large p-values (lowest order first).
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALLP = [2.1659, 1.4412, 0.038269]
ADF_LARGEP = [1.7339, 0.93202, -0.12745, -0.010368]


def adf_pvalue(stat: float) -> float:
    """Approximate p-value of the ADF statistic (constant, no trend)."""
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALLP if stat <= ADF_TAU_STAR else ADF_LARGEP
    z = sum(c * stat**i for i, c in enumerate(coef))
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def _adf_regression(y: np.ndarray, lag: int, start: int) -> tuple[float, float]:
    """OLS of dy_t on (1, y_{t-1}, dy_{t-1..t-lag}) for t >= start; returns
    (AIC, t statistic of y_{t-1})."""
    dy = np.diff(y)
    rows = range(start, len(dy))
    x = np.array([[1.0, y[t]] + [dy[t - i] for i in range(1, lag + 1)] for t in rows])
    target = np.array([dy[t] for t in rows])
    beta, _, _, _ = np.linalg.lstsq(x, target, rcond=None)
    resid = target - x @ beta
    nobs, k = x.shape
    ssr = float(resid @ resid)
    sigma2 = ssr / max(nobs - k, 1)
    cov = sigma2 * np.linalg.pinv(x.T @ x)
    stat = beta[1] / math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    aic = nobs * (math.log(2 * math.pi * ssr / nobs) + 1) + 2 * k if ssr > 0 else -float("inf")
    return aic, stat


def adf_statistic(y: np.ndarray, max_lag: int | None = None) -> tuple[float, float, int, int]:
    """ADF test with a constant; the lag is chosen by AIC on a common sample
    and the chosen lag is refitted on all usable rows.  Returns (statistic,
    p-value, lag, observations)."""
    y = y[~np.isnan(y)]
    n = len(y)
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(max_lag, n // 2 - 2))
    best = min(range(max_lag + 1), key=lambda p: _adf_regression(y, p, max_lag)[0])
    _, stat = _adf_regression(y, best, best)
    return stat, adf_pvalue(stat), best, n - 1 - best


def adf_test(daily: DataFrame, keys: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Augmented Dickey–Fuller test per series: statistic, p-value, lag and
    whether the series looks stationary (p < alpha)."""
    ship_package(daily.sparkSession)
    schema = T.StructType(
        [daily.schema[k] for k in keys]
        + [
            T.StructField("adf_statistic", T.DoubleType()),
            T.StructField("p_value", T.DoubleType()),
            T.StructField("used_lag", T.IntegerType()),
            T.StructField("n_obs", T.IntegerType()),
            T.StructField("is_stationary", T.BooleanType()),
        ]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("ds")["y"].to_numpy(float)
        stat, p, lag, nobs = adf_statistic(y)
        out = pd.DataFrame(
            {"adf_statistic": [stat], "p_value": [p], "used_lag": [lag], "n_obs": [nobs], "is_stationary": [p < alpha]}
        )
        return _group_frame(pdf, keys, out)

    grouped = by_series(daily.select(*keys, "ds", "y"), keys)
    return grouped.applyInPandas(run, schema)


def fit_lag_model(seqs: DataFrame, reg: float = 1e-3, keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Ridge autoregression: next scaled value from the window before it.

    Fits on each series' 'train' windows (one small least-squares solve per
    series; a series has one row per day) and predicts every 'validation'
    window one step ahead in Spark.  Returns (predictions: ds, y, yhat
    unscaled; coefficients per series: ``coefs``, ``intercept``)."""
    ship_package(seqs.sparkSession)
    schema = T.StructType(
        [seqs.schema[k] for k in keys]
        + [T.StructField("coefs", T.ArrayType(T.DoubleType())), T.StructField("intercept", T.DoubleType())]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.array(pdf["window"].tolist(), dtype=float)
        x = np.column_stack([np.ones(len(x)), x])
        y = pdf["target"].to_numpy(float)
        pen = np.full(x.shape[1], reg)
        pen[0] = 0.0
        beta = np.linalg.solve(x.T @ x + np.diag(pen) + 1e-12 * np.eye(x.shape[1]), x.T @ y)
        out = pd.DataFrame({"coefs": [list(beta[1:])], "intercept": [float(beta[0])]})
        return _group_frame(pdf, keys, out)

    train = seqs.filter(F.col("split") == "train").select(*keys, "window", "target")
    grouped = by_series(train, keys)
    coefs = grouped.applyInPandas(solve, schema)
    valid = seqs.filter(F.col("split") == "validation")
    pred = join_series(valid, coefs, keys)
    preds = pred.select(
        *keys, "ds", F.col("y"), unscale(dot(F.col("window"), F.col("coefs")) + F.col("intercept")).alias("yhat")
    )
    return preds, coefs


def by_series(df: DataFrame, keys: Sequence[str] = ()):
    """Group rows by series; the shop-wide series is one group."""
    return df.groupBy(*keys) if keys else df.withColumn("_series", F.lit(0)).groupBy("_series")


def join_series(df: DataFrame, per_series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Attach one-row-per-series values to every row of the series.  The
    shop-wide series (no keys) has a single such row, which is broadcast."""
    if keys:
        return df.join(per_series, list(keys))
    return df.withColumn("_series", F.lit(0)).join(
        F.broadcast(per_series.withColumn("_series", F.lit(0))), "_series"
    ).drop("_series")


# ----------------------------------------------------------- reports


def forecast_value(fc: DataFrame) -> str:
    """The blended forecast when present, else the single model's."""
    return "yhat_ensemble" if "yhat_ensemble" in fc.columns else "yhat"


def future_rows(fc: DataFrame, daily: DataFrame) -> DataFrame:
    """Forecast rows dated after the last actual day."""
    last = daily.select(F.max("ds")).scalar()
    return fc.filter(F.col("ds") > last)


def forecast_kpis(fc: DataFrame, daily: DataFrame) -> DataFrame:
    """Total and mean of the future forecast, its earliest peak day, the
    historical mean of days with sales and the lift over it."""
    v = F.col(forecast_value(fc))
    hist = daily.select(F.avg("y")).scalar()
    agg = future_rows(fc, daily).agg(
        F.sum(v).alias("total_forecast"),
        F.avg(v).alias("avg_forecast"),
        F.min_by("ds", F.struct((-v).alias("neg"), F.col("ds").alias("d"))).alias("peak_day"),
    )
    return agg.select(
        "total_forecast",
        "avg_forecast",
        "peak_day",
        hist.alias("hist_avg"),
        F.try_divide((F.col("avg_forecast") - hist) * 100.0, hist).alias("lift_pct"),
    )


def forecast_what_if(fc: DataFrame, daily: DataFrame, demand_pct: float = 20.0, days: int = 14) -> DataFrame:
    """The first ``days`` future rows scaled by 1 + demand_pct/100; the bounds
    are copied unscaled.  Asking for more days returns the rows there are."""
    fut = future_rows(fc, daily)
    # Future rows number at most the forecast horizon, so one task orders them.
    rn = F.row_number().over(Window.orderBy("ds"))
    return (
        fut.withColumn("_rn", rn)
        .filter(F.col("_rn") <= days)
        .select(
            "ds",
            (F.col(forecast_value(fc)) * F.lit(1.0 + demand_pct / 100.0)).alias("yhat_adj"),
            "yhat_lower",
            "yhat_upper",
        )
    )


def forecast_by_week(adj: DataFrame) -> DataFrame:
    """Future forecast summed per Monday-to-Sunday week, labelled
    'YYYY-MM-DD/YYYY-MM-DD' by the week's Monday and Sunday."""
    monday = F.date_sub("ds", F.weekday("ds"))
    label = F.concat_ws("/", F.date_format(monday, "yyyy-MM-dd"), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"))
    return adj.groupBy(label.alias("week")).agg(F.sum("yhat_adj").alias("revenue"))


def forecast_table(adj: DataFrame) -> DataFrame:
    from basketry.functions.columns import round_half_even

    return adj.select(
        F.date_format("ds", "yyyy-MM-dd").alias("date"), round_half_even("yhat_adj", 2).alias("forecast_revenue")
    )


def forecast_vs_actual(fc: DataFrame, daily: DataFrame) -> DataFrame:
    """Actuals beside fitted values up to the last actual day and the
    forecast with bounds after it."""
    last = daily.select(F.max("ds")).scalar()
    j = daily.select("ds", F.col("y").alias("actual")).join(
        fc.select("ds", "yhat", "yhat_lower", "yhat_upper"), "ds", "full"
    )
    hist = F.col("ds") <= last
    return j.select(
        "ds",
        "actual",
        F.when(hist, F.col("yhat")).alias("fitted"),
        F.when(~hist, F.col("yhat")).alias("forecast"),
        F.when(~hist, F.col("yhat_lower")).alias("yhat_lower"),
        F.when(~hist, F.col("yhat_upper")).alias("yhat_upper"),
        F.when(hist, "history").otherwise("future").alias("phase"),
    )
