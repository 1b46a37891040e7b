"""Least-squares fit of ``y = a * x**b`` in original units, as Spark jobs.

The points stay distributed; each damped Gauss-Newton (Levenberg-Marquardt)
step is one aggregation that evaluates several candidate steps at once and
returns their normal-equation sums, so only a handful of numbers per step
reach the driver.  The search is seeded from a log-log regression when the
points allow it, else from a = b = 1.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagelens.session import ensure_checkpoint_dir, scratch_path

DAMPING = (0.0, 1e-4, 1e-2, 1.0, 1e2, 1e4)


def _sums_at(points: DataFrame, params: list[tuple[float, float]]) -> list[tuple[float, ...]]:
    """For each (a, b): sse, JtJ entries and Jt r, in one aggregation."""
    x, y = F.col("x"), F.col("y")
    aggs = []
    for i, (a, b) in enumerate(params):
        xb = F.pow(x, F.lit(b))
        f = F.lit(a) * xb
        r = y - f
        ja = xb
        jb = f * F.log(x)
        aggs += [
            F.sum(r * r).alias(f"sse{i}"),
            F.sum(ja * ja).alias(f"aa{i}"),
            F.sum(ja * jb).alias(f"ab{i}"),
            F.sum(jb * jb).alias(f"bb{i}"),
            F.sum(ja * r).alias(f"ar{i}"),
            F.sum(jb * r).alias(f"br{i}"),
        ]
    row = points.agg(*aggs).first()
    return [tuple(row[f"{k}{i}"] for k in ("sse", "aa", "ab", "bb", "ar", "br")) for i in range(len(params))]


def _finite(*v: float | None) -> bool:
    return all(t is not None and math.isfinite(t) for t in v)


def fit_power_law(points: DataFrame, x: str, y: str, max_iter: int = 200, tol: float = 1e-13) -> dict:
    """Fit ``y = a * x**b``; returns a dict with a, b, sse, n_points and the
    x range.  a, b and sse are None with fewer than two points, a
    non-positive x, or no convergence."""
    spark: SparkSession = points.sparkSession
    ensure_checkpoint_dir(spark)
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    ).checkpoint()
    s = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.count_if(F.col("y") > 0).alias("n_pos"),
        F.regr_slope(F.when(F.col("y") > 0, F.log("y")), F.log("x")).alias("slope"),
        F.regr_intercept(F.when(F.col("y") > 0, F.log("y")), F.log("x")).alias("intercept"),
    ).first()
    result = {"a": None, "b": None, "sse": None, "n_points": int(s["n"]), "lo": s["lo"], "hi": s["hi"]}
    if s["n"] < 2 or s["lo"] is None or s["lo"] <= 0:
        return result
    seeds = [(1.0, 1.0)]
    if s["n_pos"] >= 2 and _finite(s["slope"], s["intercept"]):
        seeds.insert(0, (math.exp(s["intercept"]), s["slope"]))
    starts = _sums_at(pts, seeds)
    best = min(
        ((p, st) for p, st in zip(seeds, starts) if _finite(*st)), key=lambda t: t[1][0], default=None
    )
    if best is None:
        return result
    (a, b), cur = best
    converged = False
    for _ in range(max_iter):
        sse, aa, ab, bb, ar, br = cur
        candidates = []
        for lam in DAMPING:
            m_aa, m_bb = aa * (1 + lam) + 1e-300, bb * (1 + lam) + 1e-300
            det = m_aa * m_bb - ab * ab
            if det == 0 or not math.isfinite(det):
                continue
            da = (m_bb * ar - ab * br) / det
            db = (m_aa * br - ab * ar) / det
            if _finite(da, db):
                candidates.append((a + da, b + db))
        if not candidates:
            break
        sums = _sums_at(pts, candidates)
        scored = [(p, st) for p, st in zip(candidates, sums) if _finite(*st)]
        if not scored:
            break
        (na, nb), nxt = min(scored, key=lambda t: t[1][0])
        if nxt[0] >= sse:
            converged = True
            break
        improvement = (sse - nxt[0]) / max(sse, 1e-300)
        a, b, cur = na, nb, nxt
        if improvement < tol:
            converged = True
            break
    if converged and _finite(a, b, cur[0]):
        result.update(a=a, b=b, sse=cur[0])
    return result


def power_law_fit(points: DataFrame, x: str = "avg_employment", y: str = "std_revision") -> DataFrame:
    """One-row DataFrame: a, b, sse, n_points."""
    r = fit_power_law(points, x, y)
    return points.sparkSession.createDataFrame(
        [(r["a"], r["b"], r["sse"], r["n_points"])], "a double, b double, sse double, n_points bigint"
    )


def power_law_curve(points: DataFrame, x: str = "avg_employment", y: str = "std_revision", n: int = 100) -> DataFrame:
    """The fitted curve at ``n`` evenly spaced x from min to max (both ends
    included); no rows without a fit."""
    r = fit_power_law(points, x, y)
    spark = points.sparkSession
    if r["a"] is None:
        return spark.createDataFrame([], "i int, x double, y double")
    lo, hi = float(r["lo"]), float(r["hi"])
    grid = spark.range(n).select(F.col("id").cast("int").alias("i"))
    xs = F.lit(lo) + F.col("i") * F.lit((hi - lo) / (n - 1) if n > 1 else 0.0)
    return grid.select("i", xs.alias("x")).select("i", "x", (F.lit(r["a"]) * F.pow("x", F.lit(r["b"]))).alias("y"))


def grouped_power_laws(
    points: DataFrame, by: str, x: str, y: str, lowest: float = -5.0, highest: float = 5.0, cells: int = 320, halvings: int = 18
) -> DataFrame:
    """A curve ``y = a * x**b`` per group, all fitted at once: ``by``, a, b, n_points.

    For a given b the best a is known, so only b is searched for. A grid over the
    whole range finds every valley of the squared error; each is then narrowed
    down, and the deepest one wins (ties: the smaller b). A step is one
    aggregation over all groups, whose parameters stay in a table. Points need x
    above 0; those with null or other x don't count, and a group needs two points."""
    spark = points.sparkSession
    known = points.where(F.col(by).isNotNull() & (F.col(x) > 0) & F.col(y).isNotNull())
    path = scratch_path(spark, "fit-points")
    known.select(F.col(by).alias("g"), F.log(x).alias("log_x"), F.col(y).cast("double").alias("y")).write.parquet(path)
    known = spark.read.parquet(path)
    width, split = (highest - lowest) / cells, 8
    counted = known.groupBy("g").agg(F.count("*").alias("n_points"), F.avg("log_x").alias("middle")).where("n_points > 1")
    grid = F.transform(F.sequence(F.lit(0), F.lit(cells)), lambda k: F.lit(lowest) + k * F.lit(width))
    valleys = counted.select("g", "middle", F.lit(0).alias("valley"), grid.alias("tries"))
    for step in range(1 + math.ceil(halvings / math.log2(split))):
        # Sizes relative to the group's middle keep the powers within range.
        power = F.exp(F.col("b") * (F.col("log_x") - F.col("middle")))
        tried = known.join(valleys, "g").select("g", "middle", "valley", F.explode("tries").alias("b"), "log_x", "y").withColumn("p", power)
        tried = tried.groupBy("g", "middle", "valley", "b").agg(F.sum(F.col("y") * F.col("p")).alias("yp"), F.sum(F.col("p") * F.col("p")).alias("pp"))
        # What the curve explains of the sum of squares; the error is the rest.
        tried = tried.withColumn("explained", F.col("yp") * F.col("yp") / F.col("pp"))
        if step == 0:
            line = Window.partitionBy("g").orderBy("b")
            before, after = (F.coalesce(f("explained").over(line), F.lit(-1.0)) for f in (F.lag, F.lead))
            best = tried.select("*", before.alias("before"), after.alias("after")).where("explained > before and explained >= after")
            best = best.withColumn("valley", F.row_number().over(line))
        else:
            line = Window.partitionBy("g", "valley").orderBy(F.desc("explained"), "b")
            best = tried.withColumn("place", F.row_number().over(line)).where("place = 1")
        path = scratch_path(spark, "fit-step")
        best.select("g", "middle", "valley", "b", "yp", "pp", "explained").write.parquet(path)
        best = spark.read.parquet(path)
        width /= split
        around = F.transform(F.sequence(F.lit(-split), F.lit(split)), lambda k: F.least(F.greatest(F.col("b") + k * F.lit(width), F.lit(lowest)), F.lit(highest)))
        valleys = best.select("g", "middle", "valley", F.array_distinct(around).alias("tries"))
    deepest = best.groupBy("g").agg(F.max_by(F.struct("b", "yp", "pp", "middle"), F.struct("explained", -F.col("b"))).alias("fit"))
    a = F.col("fit.yp") / F.col("fit.pp") * F.exp(-F.col("fit.b") * F.col("fit.middle"))
    return counted.join(deepest, "g").select(F.col("g").alias(by), a.alias("a"), F.col("fit.b").alias("b"), "n_points")


def volatility_for_size(series: DataFrame, by: str = "supersector_code", x: str = "avg_employment", y: str = "std_revision") -> DataFrame:
    """Each series' volatility beside that of the size curve of its group.

    ``expected_std`` is null in groups with one series, and ``ratio`` where the
    curve gives 0 too."""
    fits = grouped_power_laws(series, by, x, y)
    expected = F.col("a") * F.pow(x, "b")
    rows = series.join(fits, by, "left").withColumn("expected_std", expected)
    return rows.select("series_id", by, x, y, "expected_std", F.try_divide(F.col(y), F.when(F.col("expected_std") != 0, F.col("expected_std"))).alias("ratio"))
