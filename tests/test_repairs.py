"""Event table reruns, report layouts and the robust solver on real account pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast import config
from cohortcast.operators import huber as hb
from cohortcast.operators import modeling as md
from cohortcast.plans import events as pev
from cohortcast.plans import modeling as pmd
from cohortcast.sources import events as ev
from cohortcast.sources.tables import read_table


def folder(tmp_path, name):
    return f"file:{tmp_path}/{name}"


def test_merge_equals_ingest_where_copies_differ_in_date_and_name(spark, odd, tmp_path):
    merged = pev.merged_game_events(spark, odd, folder(tmp_path, "merge"), batch_days=60)
    want = pev.ingest_game_events(spark, odd)
    assert merged.count() == want.count() == merged.select("event_uuid").distinct().count()
    assert merged.exceptAll(want).count() == 0


def test_a_replayed_batch_adds_nothing(spark, odd, tmp_path):
    clean, quarantine = ev.clean_events(read_table(spark, odd, "game_events").limit(3000))
    table, aside = folder(tmp_path, "events"), folder(tmp_path, "aside")
    for _ in range(2):
        ev.append_new_events(spark, clean, table, "one")
        ev.write_quarantine(quarantine, aside, "one")
    assert ev.read_clean_events(spark, table).count() == clean.count()
    assert spark.read.parquet(aside).count() == quarantine.count()


def test_dates_ingested_again_replace_only_themselves(spark, odd, tmp_path):
    log = read_table(spark, odd, "game_events")
    early = log.where("received_time < timestamp_ntz'2024-01-01 00:00:00'")
    table, aside = folder(tmp_path, "events"), folder(tmp_path, "aside")
    ev.write_clean_events(ev.clean_events(early)[0], table)
    inside = F.col("event_date").between("2023-12-01", "2023-12-31")
    want = ev.clean_events(early)[0].where(~inside).unionByName(ev.clean_events(log)[0].where(inside))
    for _ in range(2):
        ev.reingest_dates(log, "2023-12-01", "2023-12-31", table, aside)
        got = ev.read_clean_events(spark, table)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0


def lowest(x, y, alpha, eps):
    """Independent minimum: weighted least squares while the scale is lowered step by step."""
    spread = np.where(x.std(0) > 0, x.std(0), 1.0)
    design = np.c_[np.ones(len(y)), (x - x.mean(0)) / spread]
    penalty, theta, best = np.diag([0.0, *(2 * alpha / spread**2)]), np.zeros(x.shape[1] + 1), np.inf
    for sigma in np.sqrt(np.mean(y**2)) * 0.97 ** np.arange(700):
        for _ in range(2):
            r = y - design @ theta
            c = np.where(np.abs(r) <= eps * sigma, 1.0, eps * sigma / np.maximum(np.abs(r), 1e-300))
            theta = np.linalg.lstsq((design * c[:, None]).T @ design * 2 / sigma + penalty, 2 / sigma * design.T @ (c * y), rcond=1e-13)[0]
        beta = theta[1:] / spread
        best = min(best, hb.huber_objective(x, y, np.ones(len(y)), theta[0] - beta @ x.mean(0), beta, sigma, alpha, eps))
    return best


def test_account_pairs_reach_the_minimum(spark, sf001):
    pairs = [(7, 14), (14, 28), (28, 56)]
    rows = md.horizon_training_rows(pmd.account_features(spark, sf001), config.AS_OF).where(
        F.struct("available_day", "target_day").isin(*[F.struct(F.lit(a), F.lit(t)) for a, t in pairs])).toPandas()
    data = [(k, [float(v) for v in r[list(config.BANK_FEATURES)]], float(r.label), 1.0) for k, (a, t) in enumerate(pairs)
            for _, r in rows[(rows.available_day == a) & (rows.target_day == t)].iterrows()]
    frame = spark.createDataFrame(data, "model int, x array<double>, y double, w double")
    fits = hb.fit_huber(spark, frame, len(config.BANK_FEATURES), {k: (0.05, 1.5) for k in range(3)})
    for k, fit in fits.items():
        x, y = np.array([d[1] for d in data if d[0] == k]), np.array([d[2] for d in data if d[0] == k])
        got = hb.huber_objective(x, y, np.ones(len(y)), fit.intercept, fit.coefficients, fit.scale, 0.05, 1.5)
        assert fit.converged and got == pytest.approx(fit.objective, rel=1e-6) and got <= lowest(x, y, 0.05, 1.5) * (1 + 1e-4)
