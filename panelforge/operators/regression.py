"""Two-way fixed-effects least squares on Spark, with robust errors and tests.

Model: ``y = intercept + entity effect + time effect + X b + e``, fitted on the
rows where ``y`` and every regressor are present.

How it runs
-----------
* The entity factor (counties, plants: many levels) is absorbed: every column
  is demeaned within its entity with one ``groupBy(entity).avg`` joined back.
  By the Frisch-Waugh-Lovell theorem the slopes, the residuals and the slope
  block of any sandwich covariance equal those of the full dummy model.
* The time factor (few levels) is expanded to 0/1 dummies, demeaned like the
  other columns; its first level is the baseline.
* Cross-product moments of the demeaned columns come from ``cross_moments``
  (map-side NumPy products per partition, summed by a small shuffle); the
  driver receives q x q matrices (q = time dummies + slopes), independent of
  the number of rows, and solves them in term order, fixed effects first, so a
  term collinear with earlier ones gets a null.
* The rank counts the absorbed levels: ``k = entities + rank(demeaned terms)``.
* A residual pass (coefficients as literals) yields the HC1 meat and all the
  moments the Breusch-Pagan and RESET tests need; per-entity sums for the
  auxiliary regressions come from one ``groupBy(entity)``.
* Durbin-Watson orders the rows by a stacked key.  A row's neighbours come from a
  window over its leading key; at the edges of a key they come from a table with
  the first and last row of each, so no window spans all rows.  The exact
  null mean and variance use trace identities that reduce to q x q moments plus
  per-entity and per-boundary sums, so they scale to many entities.

The demeaned table is persisted while a fit is in use; ``release()`` drops it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators import distributions as dist
from panelforge.operators.linalg import ordered_solve
from panelforge.operators.moments import cross_moments
from panelforge.operators.panel import all_present
from panelforge.operators.quantiles import exact_quantiles
from panelforge.operators.triangular import solve_from_factor, triangular_factor
from panelforge.session import ensure_checkpoint_dir


#: Share of a term's sum of squares left by earlier terms, below which moments lose too many digits.
NEARLY_COLLINEAR = 1e-7


@dataclass(frozen=True)
class ModelSpec:
    """A model: ``response`` on ``regressors`` plus entity and time fixed effects."""

    name: str
    response: str
    regressors: tuple[str, ...]


@dataclass
class TermEstimate:
    term: str
    estimate: float | None
    std_error: float | None
    robust_std_error: float | None
    n: int
    k: int

    def t_value(self, robust: bool = False) -> float | None:
        se = self.robust_std_error if robust else self.std_error
        if self.estimate is None or se is None or se == 0 or not math.isfinite(se):
            return None
        return self.estimate / se

    def p_value(self, robust: bool = False) -> float | None:
        return dist.t_two_sided(self.t_value(robust), self.n - self.k)


@dataclass
class Solution:
    """Least-squares solution of one fit: kept term positions, (Z~'Z~)^-1, coefficients."""

    kept: list[int]
    inverse: np.ndarray
    coefficients: np.ndarray
    full: np.ndarray  # coefficient per term, 0 for dropped terms
    n: int
    entities: int

    @property
    def k(self) -> int:
        return self.entities + len(self.kept)


def _linear(coefficients: np.ndarray, columns: Sequence[str]) -> Column:
    total = F.lit(0.0)
    for b, c in zip(coefficients, columns):
        if b != 0.0:
            total = total + F.lit(float(b)) * F.col(c)
    return total


def within(value: str, mean: str) -> Column:
    """``value - mean``, exactly 0 where the two agree but for rounding, so that a column that is constant
    within its entities stays constant when demeaned."""
    left = F.col(value).cast("double") - F.col(mean)
    return F.when(F.abs(left) > 1e-12 * F.abs(F.col(mean)), left).otherwise(0.0)


def _num(v) -> float:
    return 0.0 if v is None else float(v)


def _nullable_struct(columns: Sequence[str], names: Sequence[str]) -> Column:
    """A struct of ``columns`` with nullable fields, so keys from different sides compare."""
    return F.struct(*[F.when(F.lit(True), F.col(c)).alias(n) for c, n in zip(columns, names)])


def _adjoining_ends(ends: DataFrame, key: str) -> DataFrame:
    """(key, before, after): the last row of the key before and the first row of the key after.

    ``ends`` has ``first`` and ``last`` of each key.  Text keys are put in order within groups that share
    their first three characters; only one row for each such group is gathered, to order the groups.
    """
    is_text = dict(ends.dtypes)[key] == "string"
    keyed = ends.withColumn("_group", F.substring(key, 1, 3) if is_text else F.col(key))
    order = Window.partitionBy("_group").orderBy(key)
    inner = keyed.select(key, "_group", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    groups = keyed.groupBy("_group").agg(F.min_by("first", key).alias("first"), F.max_by("last", key).alias("last"))
    chain = groups.agg(F.array_sort(F.collect_list(F.struct("_group", "first", "last"))).alias("all"))
    outer = chain.select("all", F.posexplode("all").alias("at", "own")).select(
        F.col("own._group").alias("_group"),
        F.get("all", F.col("at") - 1)["last"].alias("_before"),
        F.get("all", F.col("at") + 1)["first"].alias("_after"),
    )
    return inner.join(outer, "_group").select(key, F.coalesce("before", "_before").alias("before"), F.coalesce("after", "_after").alias("after"))


class FixedEffectsFit:
    """Fit of one ``ModelSpec`` on ``panel`` with absorbed ``entity`` and dummy ``time`` effects."""

    def __init__(
        self,
        panel: DataFrame,
        spec: ModelSpec,
        entity: Sequence[str] = ("state", "county"),
        time: str = "year",
    ):
        self.spec = spec
        self.entity = list(entity)
        self.time = time
        used = [spec.response, *spec.regressors]
        rows = panel.where(all_present(used + self.entity + [time]))
        self.levels = [r[0] for r in rows.select(time).distinct().orderBy(time).collect()]
        self.terms = [f"{time}{t}" for t in self.levels[1:]] + list(spec.regressors)
        self.q = len(self.terms)
        self.fixed_terms = max(len(self.levels) - 1, 0)
        z = [(F.col(time) == F.lit(t)).cast("double") for t in self.levels[1:]]
        z += [F.col(x).cast("double") for x in spec.regressors]
        base = rows.select(
            *self.entity,
            time,
            F.col(spec.response).cast("double").alias("_y"),
            *[c.alias(f"_z{j}") for j, c in enumerate(z)],
        )
        self.means = (
            base.groupBy(*self.entity)
            .agg(
                F.count(F.lit(1)).alias("_n"),
                F.avg("_y").alias("_my"),
                *[F.avg(f"_z{j}").alias(f"_mz{j}") for j in range(self.q)],
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self.zt = [f"_zt{j}" for j in range(self.q)]
        self.demeaned = (
            base.join(self.means, self.entity)
            .select(
                *self.entity,
                time,
                "_n",
                "_y",
                (F.col("_y") - F.col("_my")).alias("_yt"),
                *[within(f"_z{j}", f"_mz{j}").alias(self.zt[j]) for j in range(self.q)],
                F.lit(1.0).alias("_one"),
                (F.lit(1.0) / F.col("_n")).alias("_inv_n"),
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._solution: Solution | None = None
        self._moments: np.ndarray | None = None
        self._diag: dict | None = None
        self._dw: dict[tuple, dict] = {}

    def release(self) -> None:
        """Drop the persisted tables of this fit."""
        self.demeaned.unpersist()
        self.means.unpersist()

    # ------------------------------------------------------------------ fitting

    def _moment_columns(self) -> list[str]:
        # Summing 1/n_g over an entity's rows gives 1, so the (_one, _inv_n)
        # moment counts the entities of the rows aggregated.
        return [*self.zt, "_yt", "_y", "_one", "_inv_n"]

    def _solve(self, g: np.ndarray, rows: DataFrame | None = None) -> Solution:
        """The fit with moments ``g``; from the ``rows`` themselves, if given, where moments are too coarse."""
        q = self.q
        n = int(round(g[q + 2, q + 2]))
        entities = int(round(g[q + 2, q + 3]))
        s = ordered_solve(g[:q, :q], g[:q, q])
        if rows is not None and s.least_left < NEARLY_COLLINEAR:
            s = solve_from_factor(triangular_factor(rows, [*self.zt, "_yt"]))
        full = np.zeros(q)
        full[s.kept] = s.coefficients
        return Solution(s.kept, s.inverse, s.coefficients, full, n, entities)

    @property
    def solution(self) -> Solution:
        if self._solution is None:
            found = cross_moments(self.demeaned, self._moment_columns()).get(())
            g = found[0] if found else np.zeros((self.q + 4, self.q + 4))
            self._moments = g
            self._solution = self._solve(g, self.demeaned)
        return self._solution

    @property
    def n(self) -> int:
        return self.solution.n

    @property
    def k(self) -> int:
        return self.solution.k

    def residual_column(self, coefficients: np.ndarray | None = None) -> Column:
        """``e = y~ - z~ b`` as a column expression with the coefficients as literals."""
        b = self.solution.full if coefficients is None else coefficients
        return F.col("_yt") - _linear(b, self.zt)

    def residual_table(self) -> DataFrame:
        """Used rows with residual ``_e`` and the kept demeaned terms ``_k*``."""
        kept = self.solution.kept
        return self.demeaned.select(
            *self.entity,
            self.time,
            "_n",
            "_y",
            self.residual_column().alias("_e"),
            *[F.col(self.zt[j]).alias(f"_k{i}") for i, j in enumerate(kept)],
            "_one",
        )

    # -------------------------------------------------------------- diagnostics

    def _diagnostics(self) -> dict:
        """Residual-pass moments: RSS, HC1 meat, Breusch-Pagan and RESET pieces."""
        if self._diag is not None:
            return self._diag
        sol = self.solution
        g = self._moments
        q = self.q
        n = max(sol.n, 1)
        r = len(sol.kept)
        # Standardise the fitted value before taking powers; RESET is unchanged by it.
        mean_f = g[q + 1, q + 2] / n
        rss_guess = max(g[q, q] - (float(sol.coefficients @ g[sol.kept, q]) if r else 0.0), 0.0)
        var_f = max((g[q + 1, q + 1] - rss_guess) / n - mean_f * mean_f, 0.0)
        sd_f = math.sqrt(var_f) if var_f > 0 else 1.0
        resid = self.residual_table()
        fs = ((F.col("_y") - F.col("_e")) - F.lit(mean_f)) / F.lit(sd_f)
        aux = resid.select(
            *self.entity,
            *[f"_k{i}" for i in range(r)],
            "_e",
            (fs * fs).alias("_p2"),
            (fs * fs * fs).alias("_p3"),
            "_one",
            (F.col("_e") * F.col("_e")).alias("_u"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        cols = [*[f"_k{i}" for i in range(r)], "_e", "_p2", "_p3", "_one"]
        found = cross_moments(aux, cols, [None, "_u"]).get(())
        g1, gu = found if found else (np.zeros((r + 4, r + 4)), np.zeros((r + 4, r + 4)))
        ie, i2, i3, i1 = r, r + 1, r + 2, r + 3
        ng = F.col("ng").cast("double")
        between = (
            aux.groupBy(*self.entity)
            .agg(
                F.count(F.lit(1)).alias("ng"),
                F.sum("_u").alias("su"),
                F.sum("_p2").alias("s2"),
                F.sum("_p3").alias("s3"),
            )
            .agg(
                F.sum(F.col("su") * F.col("su") / ng).alias("uu"),
                F.sum(F.col("s2") * F.col("s2") / ng).alias("p22"),
                F.sum(F.col("s2") * F.col("s3") / ng).alias("p23"),
                F.sum(F.col("s3") * F.col("s3") / ng).alias("p33"),
            )
            .first()
        )
        aux.unpersist()
        self._diag = {
            "rss": float(g1[ie, ie]),
            "meat": gu[:r, :r],
            "uz": gu[:r, i1],
            "u_sum": float(gu[i1, i1]),
            "uu": float(gu[ie, ie]),
            "between_uu": _num(between["uu"]),
            "pz": g1[[i2, i3], :r],
            "pp": g1[np.ix_([i2, i3], [i2, i3])],
            "pe": g1[[i2, i3], ie],
            "between_pp": np.array(
                [[_num(between["p22"]), _num(between["p23"])], [_num(between["p23"]), _num(between["p33"])]]
            ),
        }
        return self._diag

    @property
    def rss(self) -> float:
        return float(self._diagnostics()["rss"])

    def coefficient_table(self) -> list[TermEstimate]:
        """Every term with estimate, classical and HC1 standard errors (null if collinear)."""
        sol = self.solution
        d = self._diagnostics()
        n, k = sol.n, sol.k
        dof = n - k
        classical = robust = None
        if sol.kept and dof > 0:
            classical = np.sqrt(np.maximum(np.diag(sol.inverse) * self.rss / dof, 0.0))
            v = sol.inverse @ d["meat"] @ sol.inverse * (n / dof)
            robust = np.sqrt(np.maximum(np.diag(v), 0.0))
        position = {j: i for i, j in enumerate(sol.kept)}
        out = []
        for j, term in enumerate(self.terms):
            i = position.get(j)
            if i is None:
                out.append(TermEstimate(term, None, None, None, n, k))
                continue
            out.append(
                TermEstimate(
                    term,
                    float(sol.coefficients[i]),
                    None if classical is None else float(classical[i]),
                    None if robust is None else float(robust[i]),
                    n,
                    k,
                )
            )
        return out

    def clustered_slopes(self) -> list[tuple]:
        """(term, clusters, estimate, standard error, t, p) of each slope, errors clustered by entity.

        The scores ``z e`` are summed within each entity before their products are taken; the
        small-sample factor is ``g / (g - 1) * (n - 1) / (n - k)`` for ``g`` entities.
        """
        sol = self.solution
        names = [f"_k{i}" for i in range(len(sol.kept))]
        # Kept apart from what follows: the optimiser's search through so long a residual grows with every term.
        scores = self.residual_table().select(*self.entity, *[(F.col(k) * F.col("_e")).alias(k) for k in names]).persist(StorageLevel.MEMORY_AND_DISK)
        scores_by_entity = scores.groupBy(*self.entity).agg(*[F.sum(k).alias(k) for k in names])
        found = cross_moments(scores_by_entity, names).get(()) if names else None
        scores.unpersist()
        errors, g, dof = {}, sol.entities, sol.n - sol.k
        if found and g > 1 and dof > 0:
            v = sol.inverse @ found[0] @ sol.inverse * (g / (g - 1) * (sol.n - 1) / dof)
            errors = dict(zip(sol.kept, np.sqrt(np.maximum(np.diag(v), 0.0)), strict=True))
        out = []
        for j in range(self.fixed_terms, self.q):
            estimate = float(sol.full[j]) if j in sol.kept else None
            error = float(errors[j]) if j in errors else None
            t = estimate / error if error else None
            out.append((self.terms[j], g, estimate, error, t, dist.t_two_sided(t, dof)))
        return out

    def slope_table(self) -> list[TermEstimate]:
        """The regressor terms only (time dummies are fixed effects, not returned)."""
        return self.coefficient_table()[self.fixed_terms:]

    def fit_statistics(self) -> dict:
        sol = self.solution
        n, k, q = sol.n, sol.k, self.q
        g = self._moments
        rss = self.rss
        tss = g[q + 1, q + 1] - g[q + 1, q + 2] ** 2 / n if n else 0.0
        r2 = 1.0 - rss / tss if tss > 0 else None
        dof = n - k
        adj = 1.0 - (1.0 - r2) * (n - 1) / dof if r2 is not None and dof > 0 else None
        sigma = math.sqrt(rss / dof) if dof > 0 else None
        f = None
        if r2 is not None and dof > 0 and k > 1 and r2 < 1:
            f = (r2 / (k - 1)) / ((1.0 - r2) / dof)
        return {
            "n": n,
            "k": k,
            "rss": rss,
            "r_squared": r2,
            "adj_r_squared": adj,
            "sigma": sigma,
            "f_statistic": f,
            "f_p_value": dist.f_upper(f, k - 1, dof),
        }

    def breusch_pagan(self) -> dict:
        """Studentized Breusch-Pagan: n R^2 of e^2 on the same design, chi-squared on k - 1."""
        sol = self.solution
        d = self._diagnostics()
        n, k = sol.n, sol.k
        within = d["uu"] - d["between_uu"]
        explained = float(d["uz"] @ sol.inverse @ d["uz"]) if sol.kept else 0.0
        tss = d["uu"] - d["u_sum"] ** 2 / n if n else 0.0
        stat = n * (1.0 - (within - explained) / tss) if tss > 0 else None
        return {"statistic": stat, "df": k - 1, "p_value": dist.chi2_upper(stat, k - 1)}

    def reset(self) -> dict:
        """Ramsey RESET with squared and cubed fitted values (fixed effects included)."""
        sol = self.solution
        d = self._diagnostics()
        n, k = sol.n, sol.k
        wz = d["pz"]
        wmw = d["pp"] - d["between_pp"] - (wz @ sol.inverse @ wz.T if sol.kept else 0.0)
        s = ordered_solve(wmw, d["pe"])
        gain = float(d["pe"][s.kept] @ s.inverse @ d["pe"][s.kept]) if s.kept else 0.0
        rss0 = self.rss
        rss1 = rss0 - gain
        df2 = n - k - 2
        stat = ((rss0 - rss1) / 2.0) / (rss1 / df2) if df2 > 0 and rss1 > 0 else None
        return {"statistic": stat, "df1": 2, "df2": df2, "p_value": dist.f_upper(stat, 2, df2)}

    # ---------------------------------------------------------- per-row output

    def residuals(self) -> DataFrame:
        """Entity, time, fitted value (with all effects) and residual of every used row."""
        e = self.residual_column()
        return self.demeaned.select(
            *self.entity, F.col(self.time), (F.col("_y") - e).alias("fitted"), e.alias("residual")
        )

    def entity_effects(self) -> DataFrame:
        """Per entity ``mean(y - z b)`` less the same of the first entity in key order, its ``intercept``."""
        b = self.solution.full
        level = F.col("_my") - _linear(b, [f"_mz{j}" for j in range(self.q)])
        levels = self.means.select(*self.entity, level.alias("_level"))
        first = levels.agg(F.min_by("_level", F.struct(*self.entity))).first()[0]
        base = F.lit(first).cast("double")
        return levels.select(*self.entity, (F.col("_level") - base).alias("effect"), base.alias("intercept"))

    def residual_quantiles(self, probabilities: Sequence[float]) -> list[float | None]:
        """Residual quantiles, linearly interpolated between order statistics."""
        return exact_quantiles(self.demeaned.select(self.residual_column().alias("residual")), ["residual"], probabilities)[0]

    # ---------------------------------------------------------- Durbin-Watson

    def durbin_watson(self, order: Sequence[str] = ("county", "year", "state"), p_value: bool = True) -> dict:
        """Durbin-Watson statistics (see ``_durbin_watson``), computed once per order."""
        key = (tuple(order), p_value)
        if key not in self._dw:
            self._dw[key] = self._durbin_watson(order, p_value)
        return self._dw[key]

    def _durbin_watson(self, order: Sequence[str], p_value: bool) -> dict:
        """Durbin-Watson over rows stacked in ``order``, and over consecutive periods of one entity.

        Stacked p-value: lower normal tail with the exact null mean and variance
        of the statistic for the full design (entity dummies included),
        ``mean = P/(n-k)``, ``var = 2(Q - P mean)/((n-k)(n-k+2))`` with
        ``P = tr(MA)`` and ``Q = tr((MA)^2)``, ``A`` the first-difference
        quadratic form and ``M`` the residual maker.  With the design split into
        entity indicators ``C`` and demeaned terms ``Z~`` (``S = Z~'Z~``):

        * ``tr(X'AX B) = sum over entity changes (1/n_g + 1/n_h) + tr(S^-1 K)``,
          ``K = sum of dz~ dz~'`` over consecutive rows;
        * ``tr(X'A^2X B) = sum_i sum_g (AC)_ig^2 / n_g + tr(S^-1 sum_i a_i a_i')``,
          ``a_i = (A Z~)_i``;
        * ``tr((X'AX B)^2) = sum_g deg_g^2/n_g^2 + 2 sum_pairs c_gh^2/(n_g n_h)
          + 2 tr(S^-1 W) + tr((S^-1 K)^2)``, ``W = sum_g w_g w_g'/n_g`` where
          ``w_g`` sums the signed ``dz~`` of the steps entering or leaving ``g``.
        """
        sol = self.solution
        r = len(sol.kept)
        ks = [f"_k{i}" for i in range(r)]
        lead_key, rest = order[0], list(order[1:])
        rows = self.residual_table().drop("_y").persist(StorageLevel.MEMORY_AND_DISK)
        w_ent = Window.partitionBy(*self.entity).orderBy(self.time, "_e")
        consecutive = F.col(self.time) - F.lag(self.time).over(w_ent) == 1
        steps_within = rows.select(F.when(consecutive, F.pow(F.col("_e") - F.lag("_e").over(w_ent), 2)).alias("d2"))
        within_sum = steps_within.agg(F.sum("d2")).first()[0]
        fields = [*self.entity, "_n", "_e", *ks]
        row, rank = F.struct(*fields), F.struct(*rest, "_e")
        ends = rows.groupBy(lead_key).agg(F.min_by(row, rank).alias("first"), F.max_by(row, rank).alias("last"))
        stacked = Window.partitionBy(lead_key).orderBy(*rest, "_e")
        nb = rows.join(_adjoining_ends(ends, lead_key), lead_key).select(
            *fields,
            F.coalesce(F.lag(row).over(stacked), F.col("before")).alias("_p"),
            F.coalesce(F.lead(row).over(stacked), F.col("after")).alias("_f"),
        )
        nb = nb.select(*fields, *[F.col(f"_p.{c}").alias(f"p{c}") for c in fields], *[F.col(f"_f.{c}").alias(f"n{c}") for c in fields])

        def same(prefix: str) -> Column:
            cond = F.lit(True)
            for c in self.entity:
                cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
            return cond

        has_prev, has_next = F.col("p_e").isNotNull(), F.col("n_e").isNotNull()
        prev_other, next_other = has_prev & ~same("p"), has_next & ~same("n")
        inv_n, inv_pn, inv_nn = 1.0 / F.col("_n"), 1.0 / F.col("p_n"), 1.0 / F.col("n_n")
        prev_is_next = F.lit(True)
        for c in self.entity:
            prev_is_next = prev_is_next & F.col(f"p{c}").eqNullSafe(F.col(f"n{c}"))
        own = prev_other.cast("double") + next_other.cast("double")
        ac_sq = own * own * inv_n + F.when(prev_other & next_other & prev_is_next, 4.0 * inv_pn).otherwise(
            F.when(prev_other, inv_pn).otherwise(0.0) + F.when(next_other, inv_nn).otherwise(0.0)
        )
        nbrs = has_prev.cast("double") + has_next.cast("double")
        steps = nb.select(
            *self.entity,
            "_n",
            F.when(has_prev, F.pow(F.col("_e") - F.col("p_e"), 2)).alias("_d2"),
            (F.col("_e") * F.col("_e")).alias("_e2"),
            F.when(prev_other, inv_n + inv_pn).alias("_t1"),
            ac_sq.alias("_t2"),
            prev_other.alias("_boundary"),
            *[F.col(f"p{c}").alias(f"_p_{c}") for c in self.entity],
            *[F.when(has_prev, F.col(k) - F.col(f"p{k}")).otherwise(0.0).alias(f"_dz{i}") for i, k in enumerate(ks)],
            *[
                (nbrs * F.col(k) - F.coalesce(F.col(f"p{k}"), F.lit(0.0)) - F.coalesce(F.col(f"n{k}"), F.lit(0.0))).alias(
                    f"_az{i}"
                )
                for i, k in enumerate(ks)
            ],
        ).persist(StorageLevel.MEMORY_AND_DISK)
        row = steps.agg(
            F.sum("_d2").alias("num"),
            F.sum("_e2").alias("den"),
            F.count(F.lit(1)).alias("n"),
            F.sum("_t1").alias("t1"),
            F.sum("_t2").alias("t2"),
        ).first()
        n, den = int(row["n"]), _num(row["den"])
        result = {
            "stacked": _num(row["num"]) / den if den > 0 else None,
            "within": _num(within_sum) / den if den > 0 else None,
            "p_value": None,
            "mean": None,
            "variance": None,
        }
        if p_value and result["stacked"] is not None:
            dz = [f"_dz{i}" for i in range(r)]
            az = [f"_az{i}" for i in range(r)]
            if r:
                g = cross_moments(steps, [*dz, *az])[()][0]
                kk, aa = g[:r, :r], g[r:, r:]
            else:
                kk = aa = np.zeros((0, 0))
            boundary = steps.where(F.col("_boundary"))
            names = list(self.entity)
            here = _nullable_struct(self.entity, names)
            there = _nullable_struct([f"_p_{c}" for c in self.entity], names)
            size_of = rows.select(here.alias("g"), "_n").distinct()
            # Steps between each unordered pair of entities.
            pair_sum = (
                boundary.select(F.least(here, there).alias("lo"), F.greatest(here, there).alias("hi"))
                .groupBy("lo", "hi")
                .agg(F.count(F.lit(1)).alias("c"))
                .join(size_of.withColumnsRenamed({"g": "lo", "_n": "n_lo"}), "lo")
                .join(size_of.withColumnsRenamed({"g": "hi", "_n": "n_hi"}), "hi")
                .agg(F.sum(F.col("c") * F.col("c") / (F.col("n_lo") * F.col("n_hi"))))
                .first()[0]
            )
            # Signed steps per entity: +dz~ entering the entity, -dz~ leaving the previous one.
            signed = boundary.select(
                F.explode(
                    F.array(
                        F.struct(here.alias("g"), *[F.col(c).alias(f"w{i}") for i, c in enumerate(dz)]),
                        F.struct(there.alias("g"), *[(-F.col(c)).alias(f"w{i}") for i, c in enumerate(dz)]),
                    )
                ).alias("s")
            ).select("s.*")
            per_entity = (
                signed.groupBy("g")
                .agg(F.count(F.lit(1)).alias("deg"), *[F.sum(f"w{i}").alias(f"w{i}") for i in range(r)])
                .join(size_of, "g")
                .withColumn("_inv", 1.0 / F.col("_n"))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            deg_sum = per_entity.agg(F.sum(F.col("deg") * F.col("deg") * F.col("_inv") * F.col("_inv"))).first()[0]
            ww = np.zeros((r, r))
            if r:
                found = cross_moments(per_entity, [f"w{i}" for i in range(r)], ["_inv"]).get(())
                ww = found[0] if found else ww
            per_entity.unpersist()
            inv = sol.inverse
            sk = inv @ kk if r else np.zeros((0, 0))
            t1 = _num(row["t1"]) + (float(np.trace(sk)) if r else 0.0)
            t2 = _num(row["t2"]) + (float(np.trace(inv @ aa)) if r else 0.0)
            t3 = _num(deg_sum) + 2.0 * _num(pair_sum)
            if r:
                t3 += 2.0 * float(np.trace(inv @ ww)) + float(np.trace(sk @ sk))
            p_tr = 2.0 * (n - 1) - t1
            q_tr = 2.0 * (3 * n - 4) - 2.0 * t2 + t3
            dof = n - sol.k
            if dof > 0:
                mean = p_tr / dof
                var = 2.0 * (q_tr - p_tr * mean) / (dof * (dof + 2))
                result["mean"], result["variance"] = mean, var
                if var > 0:
                    result["p_value"] = dist.normal_cdf((result["stacked"] - mean) / math.sqrt(var))
        steps.unpersist()
        rows.unpersist()
        return result

    # ------------------------------------------------------------ grouped fits

    def grouped(self, groups: DataFrame, group: str, term: str) -> list[dict]:
        """Refit on subsets of rows: ``groups`` maps entity keys to ``group`` ids.

        A row joins every group its entity is listed under, so one pass fits all
        subsets.  Dropping other entities leaves an entity's demeaned values
        unchanged, and an absent period's dummy is dropped as collinear.
        Returns per group: n, k and ``term``'s estimate with classical and HC1
        errors and HC1 p-value (null when collinear or n <= k).
        """
        j_term = self.terms.index(term)
        tagged = self.demeaned.join(groups.select(*self.entity, group), self.entity).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        moments = cross_moments(tagged, self._moment_columns(), [None], [group])
        solutions = {key[0]: self._solve(g[0]) for key, g in moments.items()}
        spark = self.demeaned.sparkSession
        gtype = groups.schema[group].dataType.simpleString()
        coefs = spark.createDataFrame(
            [(g, [float(x) for x in s.full]) for g, s in solutions.items()], f"{group} {gtype}, _b array<double>"
        )
        fitted = F.lit(0.0)
        for j, c in enumerate(self.zt):
            fitted = fitted + F.col("_b")[j] * F.col(c)
        e = F.col("_yt") - fitted
        with_e = tagged.join(coefs, group).select(group, *self.zt, (e * e).alias("_u"))
        meats = cross_moments(with_e, self.zt, ["_u"], [group]) if self.q else {}
        rss = {r[group]: _num(r["rss"]) for r in with_e.groupBy(group).agg(F.sum("_u").alias("rss")).collect()}
        tagged.unpersist()
        out = []
        for g, s in solutions.items():
            n, k = s.n, s.k
            rec = {group: g, "n": n, "k": k, "estimate": None, "std_error": None, "robust_std_error": None, "p_value": None}
            if j_term in s.kept and n > k:
                i = s.kept.index(j_term)
                dof = n - k
                meat = meats[(g,)][0][np.ix_(s.kept, s.kept)]
                v = s.inverse @ meat @ s.inverse * (n / dof)
                est = float(s.coefficients[i])
                rse = math.sqrt(max(v[i, i], 0.0))
                rec.update(
                    estimate=est,
                    std_error=math.sqrt(max(s.inverse[i, i] * rss.get(g, 0.0) / dof, 0.0)),
                    robust_std_error=rse,
                    p_value=dist.t_two_sided(est / rse if rse > 0 else None, dof),
                )
            out.append(rec)
        return out

    def leave_one_out(self, entities: DataFrame, term: str) -> list[tuple]:
        """(*entity, n, estimate, HC1 error) of ``term`` with each of ``entities`` left out in turn.

        An entity's own moments are taken off those of all rows, so no row is copied.  The robust
        variance of one term is a sum over rows of a single number for each fit; every partition works
        it out for all fits at once.  Estimate and error are null when the term is collinear without the entity.
        """
        total, j = (self.solution, self._moments)[1], self.terms.index(term)
        own = cross_moments(self.demeaned.join(entities.select(*self.entity).distinct(), self.entity), self._moment_columns(), [None], self.entity)
        keys = sorted(tuple(r) for r in entities.select(*self.entity).distinct().collect())
        fits = []
        for key in keys:
            g = total - own[key][0] if key in own else total.copy()
            gone = np.diag(g) <= 1e-12 * np.diag(total)
            g[gone], g[:, gone] = 0.0, 0.0
            fits.append(self._solve(g))
        if not keys:
            return []
        slopes, rows = np.array([f.full for f in fits]), np.zeros((len(fits), self.q))
        for f, row in zip(fits, rows, strict=True):
            if j in f.kept:
                row[f.kept] = f.inverse[f.kept.index(j)]
        names = {key: i for i, key in enumerate(keys)}
        columns, entity, size = self.zt, self.entity, max(1, 1_000_000 // len(keys))

        def spread(batches):
            sums = np.zeros(len(names))
            for pdf in batches:
                place = np.array([names.get(k, -1) for k in zip(*[pdf[c] for c in entity], strict=True)], np.int64)
                z, y = pdf[columns].to_numpy(np.float64), pdf["_yt"].to_numpy(np.float64)
                for at in range(0, len(pdf), size):
                    part = slice(at, at + size)
                    scores = ((y[part, None] - z[part] @ slopes.T) * (z[part] @ rows.T)) ** 2
                    left_out = np.flatnonzero(place[part] >= 0)
                    scores[left_out, place[part][left_out]] = 0.0
                    sums += scores.sum(axis=0)
            yield pd.DataFrame({"fit": np.arange(len(sums)), "variance": sums})

        spreads = self.demeaned.select(*entity, "_yt", *columns).mapInPandas(spread, "fit long, variance double")
        variance = {r["fit"]: r["variance"] for r in spreads.groupBy("fit").agg(F.sum("variance").alias("variance")).collect()}
        out = []
        for i, (key, f) in enumerate(zip(keys, fits, strict=True)):
            dof, known = f.n - f.k, j in f.kept and f.n > f.k
            out.append((*key, f.n, float(f.full[j]) if known else None, math.sqrt(variance.get(i, 0.0) * f.n / dof) if known else None))
        return out

    def break_fits(self, breaks: Sequence[int]) -> dict[int, tuple[tuple[int, float], tuple[int, float]]]:
        """(rank, residual sum of squares) of the model before and from each of ``breaks`` on, fitted apart.

        Sums of squares within the entities of a part are those of its rows less those of its entity
        means.  The former add up over periods; the latter need one running sum per entity and break, so
        two passes serve all breaks.  As entity sums over all periods are 0, both parts share one sum.
        """
        columns = [*self.zt, "_yt"]
        raw = {key[0]: g[0] for key, g in cross_moments(self.demeaned, columns, [None], [self.time]).items()}
        periods = self.demeaned.groupBy(*self.entity, self.time, "_n").agg(*[F.sum(c).alias(c) for c in columns], F.count("*").alias("_rows"))
        later = F.filter(F.lit(list(breaks)), lambda b: b > F.col(self.time))
        before = periods.withColumn("_break", F.explode(later)).groupBy(*self.entity, "_n", "_break")
        before = before.agg(*[F.sum(c).alias(c) for c in columns], F.sum("_rows").alias("_rows"))
        rest = F.col("_n") - F.col("_rows")
        before = before.withColumns({"_w1": 1.0 / F.col("_rows"), "_w2": F.when(rest > 0, 1.0 / rest).otherwise(0.0), "_ends": (rest == 0).cast("int")})
        before = before.persist(StorageLevel.MEMORY_AND_DISK)
        means = {key[0]: g for key, g in cross_moments(before, columns, ["_w1", "_w2"], ["_break"]).items()}
        entities = {r["_break"]: (r["n"], r["ended"]) for r in before.groupBy("_break").agg(F.count("*").alias("n"), F.sum("_ends").alias("ended")).collect()}
        before.unpersist()
        none, out = np.zeros((len(columns), len(columns))), {}
        for b in breaks:
            started, ended = entities.get(b, (0, 0))
            first, second = means.get(b, (none, none))
            parts = (
                (started, sum((g for t, g in raw.items() if t < b), none), first),
                (self.solution.entities - ended, sum((g for t, g in raw.items() if t >= b), none), second),
            )
            out[b] = tuple(self._part_fit(count, rows, between) for count, rows, between in parts)
        return out

    @staticmethod
    def _part_fit(entities: int, rows: np.ndarray, between: np.ndarray) -> tuple[int, float]:
        g = rows - between
        constant = np.diag(g) <= 1e-12 * np.diag(rows)
        g[constant], g[:, constant] = 0.0, 0.0
        fit = ordered_solve(g[:-1, :-1], g[:-1, -1])
        explained = float(fit.coefficients @ g[fit.kept, -1]) if fit.kept else 0.0
        return entities + len(fit.kept), max(float(g[-1, -1]) - explained, 0.0)


def purge_fixed_effects(
    df: DataFrame,
    columns: Sequence[str],
    entity: Sequence[str] = ("state", "county"),
    time: str = "year",
) -> DataFrame:
    """Replace each of ``columns`` by its residual on intercept, entity and time dummies.

    One entity demeaning (``groupBy`` + join) handles every column; the time
    dummies' coefficients for all columns come from one moment pass, solved on
    the driver as (T-1) x (T-1) systems.  Works on unbalanced panels, where
    ``x - entity mean - time mean + grand mean`` would be wrong.
    """
    ensure_checkpoint_dir(df.sparkSession)
    entity = list(entity)
    levels = [r[0] for r in df.select(time).distinct().orderBy(time).collect()]
    d = max(len(levels) - 1, 0)
    base = df.select("*", *[(F.col(time) == F.lit(t)).cast("double").alias(f"_d{j}") for j, t in enumerate(levels[1:])])
    value_cols = [*columns, *[f"_d{j}" for j in range(d)]]
    means = base.groupBy(*entity).agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in value_cols])
    keep = [c for c in df.columns if c not in columns]
    demeaned = base.join(means, entity).select(
        *keep, *[within(c, f"_m_{c}").alias(f"_t_{c}") for c in value_cols]
    ).checkpoint()
    dt = [f"_t__d{j}" for j in range(d)]
    out = [F.col(f"_t_{c}") for c in columns]
    if d:
        found = cross_moments(demeaned, [*dt, *[f"_t_{c}" for c in columns]]).get(())
        if found:
            g = found[0]
            for i in range(len(columns)):
                s = ordered_solve(g[:d, :d], g[:d, d + i])
                gamma = np.zeros(d)
                gamma[s.kept] = s.coefficients
                out[i] = F.col(f"_t_{columns[i]}") - _linear(gamma, dt)
    return demeaned.select(*keep, *[o.alias(c) for o, c in zip(out, columns)]).select(*df.columns)
