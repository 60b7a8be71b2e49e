"""Batched robust (Huber) linear regression with a jointly fitted scale, as Spark jobs.

For each model the objective is

    sum_i w_i [sigma + sigma * H(r_i / sigma)] + alpha * ||beta||^2,
    r_i = y_i - b - beta . x_i,  H(z) = z^2 if |z| <= eps else 2 eps |z| - eps^2,

with the intercept b unpenalized (Owen's robust hybrid loss).  It is jointly convex in
(b, beta, sigma) and is minimized by majorize-minimize steps, none of which can raise it:

* row weights c_i = 1 for inliers and eps * sigma / |r_i| for outliers turn the loss into weighted
  least squares, which is solved for (b, beta);
* the scale moves to sigma^2 = (sum_in w r^2 + eps^2 sigma^2 W_out) / W, by at most 40 % downwards.
  Where most rows can be fitted exactly, the best scale is zero, and this pace lets the
  coefficients keep up with it.

After every two such steps the fit leaps ahead along them (squared extrapolation); a leap that raises
the objective is taken back.

Each step needs sums over a model's rows.  A model with up to ``ROWS_IN_TASK`` distinct rows is fitted
to its end in one task, and the tasks share out the models.  So are models that read the same rows through
a ``layout``, up to ``SHARED_ROWS_IN_TASK``.  For the others each step is one pass over
the cached training rows, shared by all models.  Tasks reduce their rows to one row of sums per model,
and only these reach the driver, which solves the small systems.
Equal rows are merged into one that carries their number, and models may share rows: a grid of
configurations reads one copy of them, and a ``layout`` derives the rows of many models from one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import discard, scratch_path

EPS_MIN = 1.0 + 1e-6
#: A model is done after so many passes in a row that lower its objective by less than the tolerance.
CALM_PASSES = 5
FASTEST_SHRINK = 0.6
LONGEST_LEAP = 16.0
#: Distinct rows up to which one task fits a model by itself: a few megabytes.
ROWS_IN_TASK = 10_000
#: The same for rows that all models share: some ten megabytes, as they are wider.
SHARED_ROWS_IN_TASK = 50_000
#: Rows times models that are worth a task of their own in a pass.
WORK_PER_TASK = 200_000
_SUMS = "model int, sums binary"


@dataclass
class HuberModel:
    intercept: float
    coefficients: list
    scale: float
    objective: float
    iterations: int
    rows: float
    converged: bool


#: Turns a batch into (group, x with a leading 1, y, weight, number of rows) for each of the wanted groups.
Layout = Callable[[pa.RecordBatch, set], Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]


def grouped_rows(p: int) -> Layout:
    """Layout of rows that each belong to one group: model, x (p features), y, w, n."""
    def layout(batch, wanted):
        groups, y, w, n = (batch[c].to_numpy() for c in ("model", "y", "w", "n"))
        x = np.hstack((np.ones((len(y), 1)), batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(y), p)))
        for group in set(np.unique(groups).tolist()) & wanted:
            rows = groups == group
            yield group, x[rows], y[rows], w[rows], n[rows]
    return layout


def merged_rows(rows: DataFrame) -> DataFrame:
    """Equal rows of (model, x, y, w) as one, with their total weight ``w`` and number ``n``."""
    return rows.groupBy("model", "x", "y").agg(F.sum("w").alias("w"), F.count(F.lit(1)).cast("double").alias("n"))


def _row_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray, n: np.ndarray, theta: np.ndarray, sigma: float, eps: float) -> np.ndarray:
    """X'CX, X'Cr, then the weight, row count, inliers' w r^2, outliers' weight, loss and all rows' w r^2."""
    r = y - x @ theta
    z = np.abs(r) / sigma
    inside = z <= eps
    c = w * np.where(inside, 1.0, eps / np.maximum(z, eps))
    loss = w @ (sigma + sigma * np.where(inside, z * z, 2 * eps * z - eps * eps))
    return np.concatenate((((x * c[:, None]).T @ x).ravel(), x.T @ (c * r),
                           [w.sum(), n.sum(), w @ (inside * r * r), w @ ~inside, loss, w @ (r * r)]))


def _whole(x: np.ndarray, y: np.ndarray, w: np.ndarray, n: np.ndarray) -> tuple:
    """The rows without missing or infinite values."""
    whole = np.isfinite(x).all(axis=1) & np.isfinite(y)
    return (x, y, w, n) if whole.all() else (x[whole], y[whole], w[whole], n[whole])


def _pass(data: DataFrame, layout: Layout, points: dict, params: dict, members: dict) -> dict:
    """Sums of every model at its current (theta, sigma), in one job."""
    of_group: dict = {}
    for m, (theta, sigma) in points.items():
        group, used = members[m]
        of_group.setdefault(group, []).append((m, theta, sigma, max(params[m][1], EPS_MIN), used))

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            for group, x, y, w, n in layout(batch, set(of_group)):
                x, y, w, n = _whole(x, y, w, n)
                for m, theta, sigma, eps, used in of_group[group] if len(y) else ():
                    totals[m] = totals.get(m, 0.0) + _row_sums(x if used is None else x * used, y, w, n, theta, sigma, eps)
        yield packed(totals)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            for m, sums in unpacked(batch):
                totals[m] = totals.get(m, 0.0) + sums
        yield packed(totals)

    def packed(totals: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"model": pa.array(list(totals), pa.int32()),
                                           "sums": pa.array([t.tobytes() for t in totals.values()], pa.binary())})

    def unpacked(table) -> Iterator[tuple[int, np.ndarray]]:
        return zip(table["model"].to_pylist(), map(np.frombuffer, table["sums"].to_pylist()))

    return dict(unpacked(data.mapInArrow(reduce_rows, _SUMS).repartition("model").mapInArrow(add, _SUMS).toArrow()))


def fit_huber(spark: SparkSession, data: DataFrame, p: int, params: dict, max_iter: int = 2000, tol: float = 1e-7,
              min_rows: int = 1, members: dict | None = None, layout: Layout | None = None) -> dict:
    """Fit one Huber model per key of ``params``, which maps model id to (alpha, epsilon).

    ``data`` has columns ``model`` (int), ``x`` (array<double> of length p), ``y`` and ``w`` (row
    weight).  By default a model is fitted on the rows with its id.  ``members`` maps model id to
    (id of its rows, features it uses as a list of booleans), so that models can share rows; a
    feature that a model does not use gets the coefficient 0.  With a ``layout``, ``data`` has the
    columns that it reads, one row may serve many models, and equal rows should be merged already.

    Returns {model: HuberModel}; models with fewer than ``min_rows`` rows are left out.  A fit ends
    when it has converged; one that has not after ``max_iter`` passes says so.
    """
    by_group = layout is None
    if by_group:
        layout = grouped_rows(p)
        data = merged_rows(data.select(F.col("model").cast("int"), F.col("x").cast("array<double>"), F.col("y").cast("double"),
                                       F.col("w").cast("double")).where("y is not null and w > 0"))
    masks = {m: (m, None) for m in params} if members is None else {
        m: (group, np.array([1.0, *map(float, used)])) for m, (group, used) in members.items()}
    # Read from files, the rows don't drag the plan that made them through every pass.
    path = scratch_path(spark, "training-rows")
    data.hint("rebalance").write.parquet(path)
    data = spark.read.schema(data.schema).parquet(path)
    try:
        sizes = dict(data.groupBy("model").count().collect()) if by_group else {}
        small = {m for m in params if by_group and sizes.get(masks[m][0], 0) <= ROWS_IN_TASK}
        fits = _fit_in_tasks(spark, data, p, {m: params[m] for m in small}, max_iter, tol, min_rows, masks) if small else {}
        if not by_group and data.count() <= SHARED_ROWS_IN_TASK:
            return _fit_on_copies(spark, data, p, params, max_iter, tol, min_rows, masks, layout)
        large = {m: of for m, of in params.items() if m not in small}
        return fits | (_fit_in_passes(spark, data, p, large, max_iter, tol, min_rows, masks, layout) if large else {})
    finally:
        discard(spark, path)


_FITTED = pa.schema({"fit": pa.int32(), "intercept": pa.float64(), "coefficients": pa.list_(pa.float64()), "scale": pa.float64(),
                     "objective": pa.float64(), "iterations": pa.int32(), "rows": pa.float64(), "converged": pa.bool_()})
_FITTED_COLUMNS = ("fit int, intercept double, coefficients array<double>, scale double, objective double, iterations int, "
                   "rows double, converged boolean")


def _fit_here(m: int, batch: pa.RecordBatch, layout: Layout, p, params, max_iter, tol, min_rows, members) -> list:
    """The fit of one model on the rows at hand, as a list of one, or of none without enough rows."""
    group, used = members[m]
    eps = max(params[m][1], EPS_MIN)
    for _, x, y, w, n in layout(batch, {group}):
        x, y, w, n = _whole(x if used is None else x * used, y, w, n)
        sums = lambda points: {m: _row_sums(x, y, w, n, *points[m], eps)} if len(y) else {}
        return [{"fit": m, **vars(f)} for f in _fit(sums, p, {m: params[m]}, max_iter, tol, min_rows).values()]
    return []


def _models(fits: DataFrame) -> dict:
    return {r.pop("fit"): HuberModel(**r) for r in fits.toArrow().to_pylist()}


def _fit_in_tasks(spark, data, p, params, max_iter, tol, min_rows, members):
    """Fits of models with few rows, each in one task."""
    def fit(rows: pa.Table) -> pa.Table:
        batch = rows.combine_chunks().to_batches()[0]
        found = _fit_here(rows["fit"][0].as_py(), batch, grouped_rows(p), p, params, max_iter, tol, min_rows, members)
        return pa.Table.from_pylist(found, schema=_FITTED)

    models = spark.createDataFrame([(m, members[m][0]) for m in params], "fit int, model int")
    tasks = min(len(params), 4 * spark.sparkContext.defaultParallelism)
    return _models(data.join(F.broadcast(models), "model").repartition(tasks, "fit").groupBy("fit").applyInArrow(fit, _FITTED_COLUMNS))


def _fit_on_copies(spark, data, p, params, max_iter, tol, min_rows, members, layout):
    """Fits of models that share few rows: each task takes a copy of the rows and its share of the models."""
    shares = min(len(params), 2 * spark.sparkContext.defaultParallelism)

    def fit(rows: pa.Table) -> pa.Table:
        batch = rows.combine_chunks().to_batches()[0]
        found = [f for m in sorted(params)[rows["share"][0].as_py()::shares]
                 for f in _fit_here(m, batch, layout, p, params, max_iter, tol, min_rows, members)]
        return pa.Table.from_pylist(found, schema=_FITTED)

    copies = data.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return _models(copies.repartitionByRange(shares, "share").groupBy("share").applyInArrow(fit, _FITTED_COLUMNS))


def _fit_in_passes(spark, data, p, params, max_iter, tol, min_rows, members, layout):
    """Fits of models with many rows, a pass over all rows for each step."""
    tasks = min(spark.sparkContext.defaultParallelism, -(-data.count() * len(params) // WORK_PER_TASK))
    if tasks > data.rdd.getNumPartitions():
        data = data.repartition(tasks)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(lambda points: _pass(data, layout, points, params, members), p, params, max_iter, tol, min_rows)
    finally:
        data.unpersist()


def _leap(trail: list, to: np.ndarray) -> tuple[np.ndarray, float]:
    """The point ahead of three consecutive ones, as far as their steps keep their direction."""
    # The coefficients shrink along with the scale, so they are compared in its units.
    places = np.array([np.append(np.linalg.solve(to.T, theta) / trail[-1][1], np.log(sigma)) for theta, sigma in trail])
    step, bend = places[1] - places[0], places[2] - 2 * places[1] + places[0]
    length = min(max(np.sqrt(step @ step / max(bend @ bend, 1e-300)), 1.0), LONGEST_LEAP)
    ahead = places[0] + 2 * length * step + length**2 * bend
    return to.T @ ahead[:-1] * trail[-1][1], float(np.exp(ahead[-1]))


def _fit(sums_at: Callable[[dict], dict], p, params, max_iter, tol, min_rows):
    """The fits, by steps from the sums that ``sums_at`` gives for {model: (theta, sigma)}."""
    n = (p + 1) ** 2
    first = sums_at({m: (np.zeros(p + 1), 1e150) for m in params})
    points, scaling, floor = {}, {}, {}
    for m, sums in first.items():
        weight, rows, *_, squares = sums[n + p + 1:]
        if rows < max(min_rows, 1):
            continue
        # In standard units the systems are well conditioned; a constant feature keeps its unit.
        products = sums[:n].reshape(p + 1, p + 1) / weight
        mean = products[0, 1:]
        spread = np.sqrt(np.maximum(np.diag(products)[1:] - mean**2, 0.0))
        spread[spread <= 1e-9 * np.sqrt(np.diag(products)[1:])] = 1.0
        scaling[m] = np.diag(np.concatenate(([1.0], 1 / spread)))
        scaling[m][1:, 0] = -mean / spread
        start = np.sqrt(squares / weight) or 1.0
        points[m], floor[m] = (np.zeros(p + 1), start), 1e-9 * start
    result, calm, active = {}, dict.fromkeys(points, 0), set(points)
    trail, behind = {m: [] for m in points}, {}
    for step in range(1, max_iter + 1):
        if not active:
            break
        for m, sums in sums_at({m: points[m] for m in active}).items():
            theta, sigma = points[m]
            alpha, eps = params[m][0], max(params[m][1], EPS_MIN)
            weight, _, inner, outer, loss, _ = sums[n + p + 1:]
            objective = float(loss + alpha * theta[1:] @ theta[1:])
            last = result.get(m)
            if m in behind and objective > last.objective:
                points[m], trail[m] = behind.pop(m), []
                continue
            behind.pop(m, None)
            calm[m] = calm[m] + 1 if last and last.objective - objective <= tol * abs(objective) else 0
            done = calm[m] >= CALM_PASSES
            if last is None or objective <= last.objective:
                result[m] = HuberModel(float(theta[0]), [float(v) for v in theta[1:]], float(sigma), objective, step,
                                       float(weight), done)
            last = result[m]
            last.converged = done
            if done:
                active.discard(m)
                continue
            penalty = np.diag([0.0] + [2.0 * alpha] * p)
            to = scaling[m]
            slope = to @ (2 / sigma * sums[n:n + p + 1] - penalty @ theta)
            bend = to @ (2 / sigma * sums[:n].reshape(p + 1, p + 1) + penalty) @ to.T
            move = to.T @ np.linalg.lstsq(bend, slope, rcond=1e-13)[0]
            scale = np.sqrt((inner + eps**2 * sigma**2 * outer) / weight)
            points[m] = theta + move, max(scale, FASTEST_SHRINK * sigma, floor[m])
            trail[m] = [*trail[m], (theta, sigma)] if scale > FASTEST_SHRINK * sigma else []
            if len(trail[m]) == 2:
                behind[m] = points[m]
                theta, ahead = _leap([*trail[m], points[m]], to)
                points[m], trail[m] = (theta, max(ahead, FASTEST_SHRINK * behind[m][1], floor[m])), []
    return result


def huber_objective(x: np.ndarray, y: np.ndarray, w: np.ndarray, intercept: float, beta, sigma: float,
                    alpha: float, eps: float) -> float:
    """The objective evaluated locally (for checking small fits)."""
    r = y - intercept - x @ np.asarray(beta)
    z = np.abs(r) / sigma
    h = np.where(z <= eps, z * z, 2 * eps * z - eps * eps)
    return float(np.sum(w * (sigma + sigma * h)) + alpha * float(np.dot(beta, beta)))
