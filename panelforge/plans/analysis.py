"""The study's models and their reports: coefficients, fit, tests, robustness.

Two models, each with county (state, county) and year fixed effects and an
intercept, fitted on the rows with no null in the columns they use:

* ``eq1``: emissions on tariff, gdp, consumption, white, dem, capacity, max_tm;
* ``eq2``: capacity on tariff, gdp, consumption, white, dem, max_tm.

Each report is a small DataFrame built from the fits, whose passes over the
panel all run on Spark (see ``panelforge.operators.regression``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.distributions import f_upper
from panelforge.operators.panel import all_present
from panelforge.operators.permutation import permutation_test
from panelforge.operators.regression import FixedEffectsFit, ModelSpec, purge_fixed_effects
from panelforge.plans.panel import panel_from_folder

EQ1 = ModelSpec("eq1", "emissions", ("tariff", "gdp", "consumption", "white", "dem", "capacity", "max_tm"))
EQ2 = ModelSpec("eq2", "capacity", ("tariff", "gdp", "consumption", "white", "dem", "max_tm"))
MODELS = (EQ1, EQ2)
MODEL_VARIABLES = ["emissions", "capacity", "tariff", "gdp", "consumption", "white", "dem", "max_tm"]
DEFAULT_KEEP = "tariff|gdp|consumption|white|dem|capacity|max_tm|min_tm"
ENTITY = ("state", "county")
PERIOD_BLOCKS = ((2010, 2013), (2014, 2017), (2018, 2020))
BREAK_YEARS = tuple(range(2011, 2021))

COEFFICIENT_SCHEMA = "model string, term string, estimate double, std_error double, t_value double, p_value double"


class ModelFits:
    """Both models fitted on one panel; fits are made on first use and released together."""

    def __init__(self, panel: DataFrame, models: Sequence[ModelSpec] = MODELS):
        self.panel = panel
        self.models = list(models)
        self._fits: dict[str, FixedEffectsFit] = {}

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> "ModelFits":
        return cls(panel_from_folder(spark, folder))

    def __getitem__(self, name: str) -> FixedEffectsFit:
        if name not in self._fits:
            spec = next(m for m in self.models if m.name == name)
            self._fits[name] = FixedEffectsFit(self.panel, spec, ENTITY, "year")
        return self._fits[name]

    def __iter__(self):
        return (self[m.name] for m in self.models)

    def release(self) -> None:
        for fit in self._fits.values():
            fit.release()


def _plain(v):
    """NumPy scalars as Python numbers, for ``createDataFrame``."""
    return v.item() if hasattr(v, "item") else v


def _frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(_plain(v) for v in r) for r in rows], schema)


def twfe_coefficients(fits: ModelFits) -> list[tuple]:
    out = []
    for fit in fits:
        for te in fit.slope_table():
            out.append((fit.spec.name, te.term, te.estimate, te.std_error, te.t_value(), te.p_value()))
    return out


def robust_coefficients(fits: ModelFits) -> list[tuple]:
    out = []
    for fit in fits:
        for te in fit.slope_table():
            out.append((fit.spec.name, te.term, te.estimate, te.robust_std_error, te.t_value(True), te.p_value(True)))
    return out


def clustered_coefficients(fits: ModelFits) -> list[tuple]:
    """Slopes with errors clustered by county."""
    return [(fit.spec.name, *row) for fit in fits for row in fit.clustered_slopes()]


def tariff_effect_summary(fits: ModelFits, term: str = "tariff") -> list[tuple]:
    out = []
    for fit in fits:
        te = next(t for t in fit.slope_table() if t.term == term)
        out.append((fit.spec.name, fit.n, fit.k, te.estimate, te.std_error, te.robust_std_error, te.p_value(True)))
    return out


def fit_statistics(fits: ModelFits) -> list[tuple]:
    out = []
    for fit in fits:
        s = fit.fit_statistics()
        q = fit.residual_quantiles([0.0, 0.25, 0.5, 0.75, 1.0])
        out.append(
            (fit.spec.name, s["n"], s["k"], s["rss"], s["r_squared"], s["adj_r_squared"], s["sigma"],
             s["f_statistic"], s["f_p_value"], *q)
        )
    return out


def county_effects(fits: ModelFits) -> DataFrame:
    """Each county's intercept against that of the first county in key order, which is the model's."""
    frames = [
        fit.entity_effects().select(F.lit(fit.spec.name).alias("model"), "state", "county", "effect", "intercept") for fit in fits
    ]
    return reduce(DataFrame.unionByName, frames)


def breusch_pagan_test(fits: ModelFits) -> list[tuple]:
    return [(fit.spec.name, *fit.breusch_pagan().values()) for fit in fits]


def ramsey_reset_test(fits: ModelFits) -> list[tuple]:
    out = []
    for fit in fits:
        r = fit.reset()
        out.append((fit.spec.name, r["statistic"], r["df1"], r["df2"], r["p_value"]))
    return out


def durbin_watson_test(fits: ModelFits) -> list[tuple]:
    out = []
    for fit in fits:
        dw = fit.durbin_watson(("county", "year", "state"))
        out.append((fit.spec.name, "stacked", dw["stacked"], dw["p_value"]))
        out.append((fit.spec.name, "within", dw["within"], None))
    return out


def model_comparison(fits: ModelFits, keep: str = DEFAULT_KEEP) -> DataFrame:
    rows = []
    for fit in fits:
        r2 = fit.fit_statistics()["r_squared"]
        for te in fit.slope_table():
            rows.append((fit.spec.name, te.term, te.estimate, te.std_error, te.robust_std_error, fit.n, r2))
    spark = fits.panel.sparkSession
    df = _frame(spark, rows, "model string, term string, estimate double, std_error double, robust_std_error double, n bigint, r_squared double")
    return df.where(F.col("term").rlike(keep))


def ols_residuals(fits: ModelFits) -> DataFrame:
    frames = [
        fit.residuals().select(F.lit(fit.spec.name).alias("model"), "state", "county", "year", "fitted", "residual")
        for fit in fits
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def demeaned_panel(panel: DataFrame) -> DataFrame:
    """Model variables purged of county and year effects, on rows complete in all of them."""
    complete = panel.dropna(subset=MODEL_VARIABLES).select(
        "state", "county", "year", *[F.col(v).cast("double").alias(v) for v in MODEL_VARIABLES]
    )
    return purge_fixed_effects(complete, MODEL_VARIABLES, ENTITY, "year").select(
        "state", "county", "year", "emissions", "capacity", "tariff", "gdp", "consumption", "white", "dem", "max_tm"
    )


def state_tariff_effects(panel: DataFrame, spec: ModelSpec = EQ1, term: str = "tariff") -> DataFrame:
    """``spec`` fitted separately within every state, in one pass for all states.

    A state without complete rows has n and k 0 and no estimate.
    """
    fit = FixedEffectsFit(panel, spec, ENTITY, "year")
    try:
        groups = fit.means.select(*ENTITY, F.col("state").alias("_group"))
        rows = fit.grouped(groups, "_group", term)
    finally:
        fit.release()
    out = [(r["_group"], r["n"], r["k"], r["estimate"], r["std_error"], r["robust_std_error"], r["p_value"]) for r in rows]
    fitted = _frame(panel.sparkSession, out, "state string, n bigint, k int, estimate double, std_error double, robust_std_error double, p_value double")
    states = panel.where("state is not null").select("state").distinct()
    return states.join(fitted, "state", "left").fillna(0, subset=["n", "k"])


def leave_one_county_out(panel: DataFrame, spec: ModelSpec = EQ1, term: str = "tariff", flag: str = "tariff") -> DataFrame:
    """``spec`` re-fitted with each ever-treated county left out in turn, one row for each."""
    fit = FixedEffectsFit(panel, spec, ENTITY, "year")
    try:
        rows = fit.leave_one_out(panel.where(F.col(flag) == 1).select(*ENTITY), term)
    finally:
        fit.release()
    return _frame(panel.sparkSession, rows, "state string, county string, n bigint, estimate double, robust_std_error double")


def panel_model_by_period(panel: DataFrame, blocks: Sequence[tuple[int, int]] = PERIOD_BLOCKS, spec: ModelSpec = EQ1) -> DataFrame:
    """``spec`` fitted apart on each block of years, one row per block and slope."""
    out = []
    for first, last in blocks:
        fit = FixedEffectsFit(panel.where(F.col("year").between(first, last)), spec, ENTITY, "year")
        try:
            out += [(first, last, te.term, te.n, te.k, te.estimate, te.std_error, te.robust_std_error, te.p_value(True)) for te in fit.slope_table()]
        finally:
            fit.release()
    return _frame(
        panel.sparkSession, out,
        "first_year int, last_year int, term string, n bigint, k int, estimate double, std_error double, robust_std_error double, p_value double",
    )


def structural_break_test(fits: ModelFits, breaks: Sequence[int] = BREAK_YEARS) -> list[tuple]:
    """Chow test of each model at each possible break year."""
    out = []
    for fit in fits:
        for year, ((k1, rss1), (k2, rss2)) in fit.break_fits(breaks).items():
            df1, df2, rest = k1 + k2 - fit.k, fit.n - k1 - k2, rss1 + rss2
            statistic = (fit.rss - rest) / df1 / (rest / df2) if df1 >= 1 and df2 >= 1 and rest > 0 else None
            out.append((fit.spec.name, year, statistic, df1, df2, f_upper(statistic, df1, df2)))
    return out


def tariff_permutation_test(fits: ModelFits, flag: str = "tariff", draws: int = 999, seed: int = 1) -> list[tuple]:
    """The tariff effect of each model against those after dealing tariff histories to counties at random."""
    return [(fit.spec.name, *permutation_test(fit, fits.panel, flag, draws, seed)) for fit in fits]


def tariff_event_study(panel: DataFrame, models: Sequence[ModelSpec] = MODELS, flag: str = "tariff") -> DataFrame:
    """Each model with the flag replaced by one indicator per year before and after a county's first flagged year.

    The year before the start is the baseline; counties never flagged stay in with all indicators 0.
    """
    out = []
    starts = panel.where(F.col(flag) == 1).groupBy(*ENTITY).agg(F.min("year").alias("_start"))
    timed = panel.join(starts, list(ENTITY), "left").withColumn("_event", F.col("year") - F.col("_start"))
    for spec in models:
        others = tuple(r for r in spec.regressors if r != flag)
        used = timed.where(all_present([spec.response, *spec.regressors, *ENTITY, "year"]))
        counts = used.where("_event is not null").groupBy("_event").agg(F.count_distinct(*ENTITY).alias("n")).collect()
        counties = dict(sorted((r["_event"], r["n"]) for r in counts))
        names = {f"event{t}": t for t in counties if t != -1}
        flags = {name: F.coalesce(F.col("_event") == t, F.lit(False)).cast("double") for name, t in names.items()}
        fit = FixedEffectsFit(used.withColumns(flags) if flags else used, ModelSpec(spec.name, spec.response, (*names, *others)), ENTITY, "year")
        try:
            found = {names[term]: (estimate, error, p) for term, _, estimate, error, _, p in fit.clustered_slopes() if term in names}
        finally:
            fit.release()
        found[-1] = (0.0, None, None)
        out += [(spec.name, t, n, *found[t]) for t, n in counties.items()]
    return _frame(panel.sparkSession, out, "model string, event_time int, counties bigint, estimate double, std_error double, p_value double")


# ------------------------------------------------------- (spark, folder) jobs


def run_panel_model_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return panel_model_by_period(panel_from_folder(spark, folder))


def run_structural_break_test(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, structural_break_test, "model string, break_year int, statistic double, df1 int, df2 int, p_value double")


def run_tariff_permutation_test(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, tariff_permutation_test, "model string, estimate double, draws bigint, p_value double")


def run_tariff_event_study(spark: SparkSession, folder: str) -> DataFrame:
    return tariff_event_study(panel_from_folder(spark, folder))


#: Reports that the whole study writes: how to build them and their columns.
REPORTS = {
    "twfe_coefficients": (twfe_coefficients, COEFFICIENT_SCHEMA),
    "robust_coefficients": (robust_coefficients, COEFFICIENT_SCHEMA),
    "breusch_pagan_test": (breusch_pagan_test, "model string, statistic double, df int, p_value double"),
    "durbin_watson_test": (durbin_watson_test, "model string, scope string, statistic double, p_value double"),
    "ramsey_reset_test": (ramsey_reset_test, "model string, statistic double, df1 int, df2 int, p_value double"),
}


def report(fits: ModelFits, name: str) -> DataFrame:
    """One of REPORTS on models that are fitted already."""
    build, schema = REPORTS[name]
    return _frame(fits.panel.sparkSession, build(fits), schema)


def _report(spark: SparkSession, folder: str, build, schema: str) -> DataFrame:
    fits = ModelFits.of_folder(spark, folder)
    try:
        rows = build(fits)
    finally:
        fits.release()
    return _frame(spark, rows, schema)


def run_twfe_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, *REPORTS["twfe_coefficients"])


def run_robust_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, *REPORTS["robust_coefficients"])


def run_robust_coefficients_clustered(spark: SparkSession, folder: str) -> DataFrame:
    return _report(
        spark, folder, clustered_coefficients,
        "model string, term string, clusters bigint, estimate double, std_error double, t_value double, p_value double",
    )


def run_tariff_effect_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _report(
        spark, folder, tariff_effect_summary,
        "model string, n bigint, k int, estimate double, std_error double, robust_std_error double, p_value double",
    )


def run_fit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return _report(
        spark, folder, fit_statistics,
        "model string, n bigint, k int, rss double, r_squared double, adj_r_squared double, sigma double, "
        "f_statistic double, f_p_value double, resid_min double, resid_q1 double, resid_median double, "
        "resid_q3 double, resid_max double",
    )


def run_county_effects(spark: SparkSession, folder: str) -> DataFrame:
    fits = ModelFits.of_folder(spark, folder)
    try:
        return county_effects(fits)
    finally:
        fits.release()


def run_breusch_pagan_test(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, *REPORTS["breusch_pagan_test"])


def run_ramsey_reset_test(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, *REPORTS["ramsey_reset_test"])


def run_durbin_watson_test(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, *REPORTS["durbin_watson_test"])


def run_model_comparison(spark: SparkSession, folder: str, keep: str = DEFAULT_KEEP) -> DataFrame:
    fits = ModelFits.of_folder(spark, folder)
    try:
        return _materialised(model_comparison(fits, keep))
    finally:
        fits.release()


def _materialised(df: DataFrame) -> DataFrame:
    """A small driver-built result, re-created so it no longer depends on released fits."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def run_ols_residuals(spark: SparkSession, folder: str) -> DataFrame:
    fits = ModelFits.of_folder(spark, folder)
    try:
        return ols_residuals(fits)
    finally:
        fits.release()


def run_demeaned_panel(spark: SparkSession, folder: str) -> DataFrame:
    return demeaned_panel(panel_from_folder(spark, folder))


def run_state_tariff_effects(spark: SparkSession, folder: str) -> DataFrame:
    return state_tariff_effects(panel_from_folder(spark, folder))


def run_leave_one_county_out_tariff(spark: SparkSession, folder: str) -> DataFrame:
    return leave_one_county_out(panel_from_folder(spark, folder))


def dw_pvalue_large(fits: ModelFits) -> list[tuple]:
    """Stacked Durbin-Watson with its exact null moments and normal p-value, per model."""
    out = []
    for fit in fits:
        dw = fit.durbin_watson(("county", "year", "state"))
        out.append((fit.spec.name, fit.n, fit.k, dw["stacked"], dw["mean"], dw["variance"], dw["p_value"]))
    return out


def run_durbin_watson_pvalue_large(spark: SparkSession, folder: str) -> DataFrame:
    return _report(
        spark, folder, dw_pvalue_large,
        "model string, n bigint, k int, statistic double, null_mean double, null_variance double, p_value double",
    )

