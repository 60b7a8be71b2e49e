"""Model queries: stored banks, scoring, training rows, folds, robust fits, grid searches and training jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import as_date_col
from ..functions.numeric import safe_div
from ..operators import cohorts as co
from ..operators import horizons as hz
from ..operators import modeling as md
from ..operators import training as tr
from ..operators.huber import fit_huber
from ..session import scratch_path, stored
from ..sources.model_bank import bank_terms, read_bank, store_bank, validate_bank
from ..sources.tables import read_table
from .cohorts import media_cost_daily
from .features import events, main_accounts
from .reported import actuals

USER_ALPHAS = (0.01, 0.02, 0.05, 0.1)
USER_EPSILONS = (1.2, 1.3, 1.5, 1.7, 2.0, 2.5)
COHORT_ALPHAS = (0.0, 0.005, 0.01, 0.02, 0.05, 0.1, 0.15, 0.2)
COHORT_EPSILONS = (1.0, 1.05, 1.1, 1.3, 1.5, 1.7, 2.0, 2.5, 3.0)
INTERACTION_BASE = ("p7_diff", "p3_diff", "p1", "w7")
COHORT_BASE = ("payment_increase", "installs_difference", "withdrawn_ratio", "rpi_increase", "p7_roas",
               "withdraw_d7_roas", "predictor")
COHORT_INTERACTIONS = ("withdrawn_ratio", "predictor", "installs_difference")


# -- inputs -----------------------------------------------------------------

def account_features(spark, data_dir) -> DataFrame:
    """Every enabled per-account feature (payments, hours, counts, withdrawals, ads) with net revenue."""
    f = hz.user_features(main_accounts(spark, data_dir), events(spark, data_dir), hz.ALL_FAMILIES)
    return f.withColumns(hz.net_columns(f))


SCORING_FAMILIES = {
    "p": tuple(range(1, 29)) + (35,), "w": config.KNOWN_DAYS, "ad": config.KNOWN_DAYS,
    "ph": (6,), "cp": (1, 7), "net": co.ROLLUP_NET,
}


def scoring_features(spark, data_dir) -> DataFrame:
    """The per-account features that bank scoring and cohort roll-ups read (known days only)."""
    return hz.user_features(main_accounts(spark, data_dir), events(spark, data_dir), SCORING_FAMILIES)


def stored_bank(spark, data_dir, bank: str) -> DataFrame:
    valid, _ = validate_bank(read_table(spark, data_dir, "ltv_model_bank"))
    return valid.where(F.col("bank") == bank)


def load_model_bank(spark, data_dir):
    return bank_terms(validate_bank(read_table(spark, data_dir, "ltv_model_bank"))[0])


def invalid_models(spark, data_dir):
    """Stored models that fail validation, with the reason."""
    return validate_bank(read_table(spark, data_dir, "ltv_model_bank"))[1]


# -- scoring with stored banks ------------------------------------------------

def score_user_bank(spark, data_dir):
    inputs = md.account_model_inputs(scoring_features(spark, data_dir))
    return md.score_accounts(inputs, stored_bank(spark, data_dir, "user"))


def _cohort_tables(spark, data_dir):
    """(account features, cohort roll-up, reconciliation with the cost feed).

    The features are stored, as each later step reads them again and would carry their whole plan along.
    """
    feats = stored(scoring_features(spark, data_dir), "scoring-features")
    rollup = co.cohort_rollup(feats)
    recon = co.reconciliation(rollup, media_cost_daily(spark, data_dir))
    return feats, rollup, recon


def cohort_prediction_rollup(spark, data_dir):
    return md.cohort_prediction_sums(scoring_features(spark, data_dir), stored_bank(spark, data_dir, "user")).drop("net_x_sum")


def score_correction_bank(spark, data_dir, target_day=28):
    feats, _, recon = _cohort_tables(spark, data_dir)
    sums = md.cohort_prediction_sums(feats, stored_bank(spark, data_dir, "user"))
    inputs = md.correction_features(recon, sums, target_day)
    bank = stored_bank(spark, data_dir, "cohort").where(F.col("target_day") == target_day)
    return md.score_correction(inputs, bank)


def predicted_vs_actual(spark, data_dir, as_of=config.AS_OF, available_day=7, target_day=28):
    feats = scoring_features(spark, data_dir)
    feats = feats.withColumns(hz.net_columns(feats, (target_day,)))
    mature = feats.where(F.datediff(as_date_col(as_of), F.col("cohort_date")) > target_day + 1)
    bank = stored_bank(spark, data_dir, "user").where((F.col("available_day") == available_day)
                                                       & (F.col("target_day") == target_day))
    scored = md.score_accounts(md.account_model_inputs(mature, (available_day,)), bank)
    j = scored.join(mature.select("account_id", F.col(f"net{target_day}").alias("actual")), "account_id")
    return j.select("account_id", F.col("pred").alias("predicted"), "actual",
                    (F.col("actual") - F.col("pred")).alias("residual"))


def account_bank_accuracy(spark, data_dir, as_of=config.AS_OF):
    """Accuracy of every stored account model on accounts old enough to know the revenue it predicts."""
    families = {**SCORING_FAMILIES, "net": config.TARGET_DAYS}
    features = stored(hz.user_features(main_accounts(spark, data_dir), events(spark, data_dir), families), "bank-accuracy")
    return md.bank_accuracy(features, stored_bank(spark, data_dir, "user"), as_of)


def cohort_predicted_vs_actual(spark, data_dir, available_day=7):
    """Corrected day-28 ROAS of the stored cohort model beside the reported day-28 ROAS, per cohort date."""
    scored = score_correction_bank(spark, data_dir).where(F.col("available_day") == available_day)
    bi = actuals(spark, data_dir).where(F.col("channel") == "All").select("cohort_date", F.col("rate_28").alias("actual"))
    j = scored.join(bi, "cohort_date")
    return j.select("cohort_date", F.col("corrected_roas_28").alias("predicted"), "actual",
                    (F.col("actual") - F.col("corrected_roas_28")).alias("residual"))


def roas_comparison_series(spark, data_dir):
    """Reported, predicted and computed day-28 ROAS per cohort date, in long form for charts."""
    feats, rollup, recon = _cohort_tables(spark, data_dir)
    model = stored_bank(spark, data_dir, "user").where("available_day = 7 and target_day = 28")
    sums = md.cohort_prediction_sums(feats, model, (7,))
    return co.roas_comparison(recon, rollup, sums, actuals(spark, data_dir).where(F.col("channel") == "All"))


def correction_training_set(spark, data_dir, min_installs=config.CORRECTION_MIN_INSTALLS):
    feats, _, recon = _cohort_tables(spark, data_dir)
    model = stored_bank(spark, data_dir, "user").where("available_day = 7 and target_day = 28")
    sums = md.cohort_prediction_sums(feats, model, (7,))
    return _correction_rows(recon, sums, actuals(spark, data_dir), min_installs)


def _correction_rows(recon, sums, act, min_installs):
    p = sums.where((F.col("available_day") == 7) & (F.col("target_day") == 28)) \
        .select("cohort_date", F.col("pred_sum").alias("pred_7_28"))
    bi = act.where(F.col("channel") == "All").select("cohort_date", F.col("rate_28").alias("r_28"))
    j = recon.join(bi, "cohort_date").join(p, "cohort_date", "left").where(F.col("api_installs") > min_installs)
    cost = F.col("cost")
    return j.select("cohort_date", "api_installs", "cost", "r_28", "pred_7_28",
                    (F.col("r_28") - safe_div(F.col("revenue_d7"), cost)).alias("label"),
                    (safe_div(F.col("pred_7_28"), cost) - safe_div(F.col("p7") - F.col("withdraw_d7"), cost))
                    .alias("predictor"))


# -- account model training ----------------------------------------------------

def horizon_training_set(spark, data_dir, as_of=config.AS_OF):
    return md.horizon_training_rows(account_features(spark, data_dir), as_of)


def _training_frame(spark, data_dir, as_of=config.AS_OF, features=None):
    feats = features if features is not None else account_features(spark, data_dir)
    train = md.training_accounts(feats, as_of)
    train = train.withColumns({f"p{k}_diff": F.col(f"p{k}") - F.col(f"p{k - 1}") for k in range(2, 8)})
    train = hz.net_increment(train)
    return md.date_folds(train)


def date_folds(spark, data_dir, as_of=config.AS_OF):
    return _training_frame(spark, data_dir, as_of).select("account_id", "cohort_date", "fold")


def fold_sizes(spark, data_dir, as_of=config.AS_OF):
    return md.fold_sizes(_training_frame(spark, data_dir, as_of))


def standardize_features(spark, data_dir, as_of=config.AS_OF):
    folded = _training_frame(spark, data_dir, as_of)
    scaled = md.standardize(folded, config.BASE_FEATURES, F.col("fold").isin(1, 2))
    return scaled.select("account_id", "fold", *config.BASE_FEATURES)


def pairwise_interactions(spark, data_dir):
    f = hz.user_features(main_accounts(spark, data_dir), events(spark, data_dir),
                         {"p": tuple(range(1, 8)), "w": (7,)})
    f = f.withColumns({f"p{k}_diff": F.col(f"p{k}") - F.col(f"p{k - 1}") for k in (3, 7)})
    out = md.pairwise_interactions(f, INTERACTION_BASE)
    return out.select("account_id", *tr.interaction_names(INTERACTION_BASE))


def huber_fit(spark: SparkSession, data_dir, as_of=config.AS_OF, alpha=0.05, epsilon=1.5):
    folded = _training_frame(spark, data_dir, as_of)
    scaled = md.standardize(folded, config.BASE_FEATURES, F.col("fold").isin(1, 2))
    rows = scaled.where(F.col("fold").isin(1, 2)).select(
        F.lit(0).alias("model"), F.array(*[F.col(c) for c in config.BASE_FEATURES]).alias("x"),
        F.col("increment").alias("y"), F.lit(1.0).alias("w"))
    fit = fit_huber(spark, rows, len(config.BASE_FEATURES), {0: (alpha, epsilon)})[0]
    terms = list(zip(config.BASE_FEATURES, fit.coefficients)) + [("intercept", fit.intercept), ("scale", fit.scale)]
    return spark.createDataFrame([(t, float(v)) for t, v in terms], "term string, value double")


def _propensities(spark, folded, train_filter, payer_threshold=0.01, outlier_threshold=300.0,
                  min_instances=1500):
    """Payer (boosted trees) and outlier (decision tree) propensities fitted on the training rows only."""
    feats = list(config.BASE_FEATURES)
    train = folded.where(train_filter)
    with_payer = tr.tree_propensity(train, folded, feats, F.col("increment") > payer_threshold, "payer_propensity",
                                    kind="gbt")
    train2 = with_payer.where(train_filter)
    return tr.tree_propensity(train2, with_payer, feats + ["payer_propensity"],
                              F.col("increment") > outlier_threshold, "outlier_propensity", kind="tree",
                              min_instances=min_instances)


def payer_propensity(spark, data_dir, as_of=config.AS_OF):
    folded = _training_frame(spark, data_dir, as_of)
    out = tr.tree_propensity(folded.where(F.col("fold").isin(1, 2)), folded, list(config.BASE_FEATURES),
                             F.col("increment") > 0.01, "payer_propensity", kind="gbt")
    return out.select("account_id", "fold", "payer_propensity")


def outlier_propensity(spark, data_dir, as_of=config.AS_OF):
    folded = _training_frame(spark, data_dir, as_of)
    out = _propensities(spark, folded, F.col("fold").isin(1, 2))
    return out.select("account_id", "fold", "payer_propensity", "outlier_propensity")


def _user_grid_rows(spark, data_dir, as_of, with_propensity=True, features=None):
    # Every tree and its statistics read these rows again, so the horizons that no model uses are left out.
    folded = md.pairwise_interactions(_training_frame(spark, data_dir, as_of, features), INTERACTION_BASE)
    folded = stored(folded.select("account_id", "cohort_date", "fold", "increment", *config.BASE_FEATURES,
                                  *tr.interaction_names(INTERACTION_BASE)), "grid-accounts")
    sets = {"base": list(config.BASE_FEATURES)}
    if with_propensity:
        # Each split has propensities fitted without its held-out fold.  Trees grow in many short jobs, so the splits run side by side.
        accounts = folded
        fit = inheritable_thread_target(spark)(
            lambda k: _propensities(spark, accounts, F.col("fold") != k).withColumn("split", F.lit(k)))
        with ThreadPoolExecutor(3) as pool:
            folded = reduce(DataFrame.unionByName, pool.map(fit, (1, 2, 3)))
        sets["extended"] = list(config.BASE_FEATURES) + ["payer_propensity", "outlier_propensity"] \
            + tr.interaction_names(INTERACTION_BASE)
    return folded, sets


def user_grid_search(spark, data_dir, as_of=config.AS_OF, alphas=USER_ALPHAS, epsilons=USER_EPSILONS, features=None):
    rows, sets = _user_grid_rows(spark, data_dir, as_of, features=features)
    return tr.grid_search(spark, rows, sets, alphas, epsilons, "increment",
                          scale_features=list(config.BASE_FEATURES))


def user_leaderboard(spark, data_dir):
    return tr.leaderboard(user_grid_search(spark, data_dir), "rel_mae", descending=True)


def user_top_fits(spark, data_dir):
    return tr.top_fits(user_grid_search(spark, data_dir))


def train_user_bank(spark, data_dir, as_of=config.AS_OF, alpha=0.05, epsilon=1.5, min_rows=30, bank_path=None):
    """Fit and store the account bank; its rows as (available_day, target_day, term, value).

    ``bank_path`` defaults to a new folder under the checkpoint folder.
    """
    bank_path = bank_path or scratch_path(spark, "user-bank")
    run_user_bank_training(spark, account_features(spark, data_dir), bank_path, as_of, alpha, epsilon, min_rows)
    return tr.bank_terms_long(read_bank(spark, bank_path), ["available_day", "target_day"])


def run_user_bank_training(spark, features, bank_path, as_of=config.AS_OF, alpha=0.05, epsilon=1.5, min_rows=30):
    """Fit the account bank on ``features`` and store it under ``bank_path``.

    The pairs left unfitted or unconverged are stored beside it, in ``<bank_path>_problems``, with the reason.
    """
    models, unfitted = tr.fit_account_bank(spark, features, config.bank_pairs(), as_of, alpha, epsilon, min_rows)
    store_bank(models, bank_path)
    problems = unfitted.unionByName(models.where(~F.col("converged")).select(
        "available_day", "target_day", F.lit("not converged").alias("reason")))
    problems.write.mode("overwrite").parquet(bank_path.rstrip("/") + "_problems")


def user_ltv_training(spark, data_dir, as_of=config.AS_OF, bank_path=None):
    """Features -> folds -> grid search -> winner -> stored 327-model bank, in the stored-bank layout.

    ``bank_path`` defaults to a new folder under the checkpoint folder.
    """
    bank_path = bank_path or scratch_path(spark, "user-bank")
    features = stored(account_features(spark, data_dir), "account-features")
    board = tr.leaderboard(user_grid_search(spark, data_dir, as_of, features=features), "rel_mae", descending=True)
    winner = board.where(F.col("rank") == 1).first()
    run_user_bank_training(spark, features, bank_path, as_of, winner["alpha"], winner["epsilon"])
    return read_bank(spark, bank_path)


# -- cohort correction training -----------------------------------------------

def _correction_inputs(spark, data_dir):
    """(reconciliation, account-bank predictions per cohort date), both stored: a few rows that many steps read."""
    feats, _, recon = _cohort_tables(spark, data_dir)
    sums = md.cohort_prediction_sums(feats, stored_bank(spark, data_dir, "user"))
    return stored(recon, "reconciliation"), stored(sums, "cohort-predictions")


def _cohort_training_rows(spark, data_dir, inputs=None, ages=(29, 65), as_of=config.AS_OF):
    recon, sums = inputs or _correction_inputs(spark, data_dir)
    act = actuals(spark, data_dir)
    base = _correction_rows(recon, sums, act, config.CORRECTION_MIN_INSTALLS)
    j = base.join(recon.select("cohort_date", "installs", "payment_increase", "installs_difference",
                               "withdrawn_ratio", "rpi_increase", "p7", "withdraw_d7"), "cohort_date")
    j = j.withColumns({"p7_roas": safe_div(F.col("p7"), F.col("cost")),
                       "withdraw_d7_roas": safe_div(F.col("withdraw_d7"), F.col("cost")),
                       "weight": F.log1p(F.col("installs").cast("double"))})
    age = F.datediff(as_date_col(as_of), F.col("cohort_date"))
    j = j.where(age.between(*ages))
    # The folds are cut by counts of these few rows, which all later steps read too.
    return md.date_folds(stored(md.pairwise_interactions(j, COHORT_INTERACTIONS), "training-cohorts"))


def cohort_grid_search(spark, data_dir, alphas=COHORT_ALPHAS, epsilons=COHORT_EPSILONS, inputs=None):
    rows = _cohort_training_rows(spark, data_dir, inputs)
    rows = rows.where(F.col("label").isNotNull() & F.col("predictor").isNotNull())
    base = list(COHORT_BASE)
    sets = {"base": base, "interactions": base + tr.interaction_names(COHORT_INTERACTIONS)}
    return tr.grid_search(spark, rows, sets, alphas, epsilons, "label", weight="weight", scale_features=base)


def cohort_leaderboard(spark, data_dir, inputs=None):
    return tr.leaderboard(cohort_grid_search(spark, data_dir, inputs=inputs), "mae", descending=False)


def _correction_bank_rows(recon, sums, act, label_days=None):
    """Training rows of the correction bank: per cohort and (x, y), the label R_y - net_x/cost."""
    bi = act.where(F.col("channel") == "All").select("cohort_date", *[F.col(f"rate_{y}").alias(f"r_{y}")
                                                                        for y in config.CORRECTION_TARGETS])
    parts = []
    for y in config.CORRECTION_TARGETS:
        inputs = md.correction_features(recon, sums, y).withColumn("target_day", F.lit(y))
        label_y = (label_days or {}).get(y, y)
        parts.append(inputs.join(bi, "cohort_date").withColumn(
            "label", F.col(f"r_{label_y}") - F.col("net_x_roas")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("weight", F.log1p(F.col("installs").cast("double")))


def train_correction_bank_models(spark, data_dir, alpha=0.0, epsilon=1.05, ages=(29, 65), as_of=config.AS_OF, inputs=None):
    recon, sums = inputs or _correction_inputs(spark, data_dir)
    rows = _correction_bank_rows(recon, sums, actuals(spark, data_dir))
    rows = rows.where(F.datediff(as_date_col(as_of), F.col("cohort_date")).between(*ages))
    pairs = config.correction_pairs()
    return tr.fit_bank(spark, rows, ["available_day", "target_day"], pairs, config.CORRECTION_FEATURES, "label",
                       alpha, epsilon, weight="weight", min_rows=len(config.CORRECTION_FEATURES) + 2, bank="cohort")


def train_correction_bank(spark, data_dir):
    models, _ = train_correction_bank_models(spark, data_dir)
    return tr.bank_terms_long(models, ["available_day", "target_day"])


def cohort_correction_training(spark, data_dir, as_of=config.AS_OF):
    """Tune and fit the 28 correction models and score them in sample: corrected day-28 ROAS beside the reported one.

    Where no configuration of the grid could be fitted, the models keep their default parameters.
    """
    recon, sums = _correction_inputs(spark, data_dir)
    winner = cohort_leaderboard(spark, data_dir, (recon, sums)).where("rank = 1 and mae is not null").first()
    tuned = {"alpha": winner["alpha"], "epsilon": winner["epsilon"]} if winner else {}
    models, _ = train_correction_bank_models(spark, data_dir, as_of=as_of, inputs=(recon, sums), **tuned)
    inputs = md.correction_features(recon, sums, 28)
    scored = md.score_correction(inputs, models.where(F.col("target_day") == 28))
    bi = actuals(spark, data_dir).where(F.col("channel") == "All").select("cohort_date", F.col("rate_28").alias("r_28"))
    return scored.join(bi, "cohort_date", "left")
