"""Classifier evaluation over scored rows: clinical error metrics, ROC AUC,
threshold sweeps and cross-validation summaries.

Every metric is computed from per-group counts, never by collecting a
group's scores: AUC ranks distinct scores with bucketed running sums, and
the threshold sweep counts each row once at the number of thresholds it
passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amrscope.functions.numeric import ratio_or_zero
from amrscope.operators.ordering import preceding_sums, score_bucket

# Error gates: very-major (missed resistance) and major (false resistance)
# error rates, in percent, inclusive.
VME_LIMIT = 1.5
ME_LIMIT = 3.0

GROUP = ("model_name", "antibiotic", "fold")


def metric_columns(tp: Column, tn: Column, fp: Column, fn: Column,
                   vme_limit: float = VME_LIMIT, me_limit: float = ME_LIMIT) -> list[Column]:
    """Sensitivity, specificity, accuracy, macro F1, MCC (4 dp), VME/ME % (2 dp)
    and the gates on the unrounded percentages.  Zero denominators give 0."""
    tp, tn, fp, fn = (c.cast("double") for c in (tp, tn, fp, fn))
    f1_pos = ratio_or_zero(2 * tp, 2 * tp + fp + fn)
    f1_neg = ratio_or_zero(2 * tn, 2 * tn + fn + fp)
    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(mcc_den == 0, F.lit(0.0)).otherwise((tp * tn - fp * fn) / mcc_den)
    vme = ratio_or_zero(100.0 * fn, tp + fn)
    me = ratio_or_zero(100.0 * fp, tn + fp)
    return [
        F.bround(ratio_or_zero(tp, tp + fn), 4).alias("sensitivity"),
        F.bround(ratio_or_zero(tn, tn + fp), 4).alias("specificity"),
        F.bround(ratio_or_zero(tp + tn, tp + tn + fp + fn), 4).alias("accuracy"),
        F.bround((f1_pos + f1_neg) / 2, 4).alias("macro_f1"),
        F.bround(mcc, 4).alias("mcc"),
        F.bround(vme, 2).alias("vme_pct"),
        F.bround(me, 2).alias("me_pct"),
        (vme <= vme_limit).alias("vme_pass"),
        (me <= me_limit).alias("me_pass"),
    ]


def confusion_counts(scored: DataFrame, by: Sequence[str], y_true: str = "y_true",
                     y_pred: str = "y_pred") -> DataFrame:
    t, p = F.col(y_true), F.col(y_pred)
    return scored.groupBy(*by).agg(
        F.count_if((t == 1) & (p == 1)).alias("tp"), F.count_if((t == 0) & (p == 0)).alias("tn"),
        F.count_if((t == 0) & (p == 1)).alias("fp"), F.count_if((t == 1) & (p == 0)).alias("fn"))


def binary_metrics(scored: DataFrame, by: Sequence[str] = GROUP, y_true: str = "y_true",
                   y_pred: str = "y_pred", vme_limit: float = VME_LIMIT,
                   me_limit: float = ME_LIMIT) -> DataFrame:
    """Confusion counts and clinical metrics of hard predictions per group."""
    counts = confusion_counts(scored, by, y_true, y_pred)
    return counts.select(*by, "tp", "tn", "fp", "fn",
                         *metric_columns(F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn"),
                                         vme_limit, me_limit))


def auc_from_scores(scored: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    """Mann-Whitney AUC per group: share of (positive, negative) pairs where
    the positive scores higher, ties counting one half.

    Rows are first collapsed to (group, distinct score) counts; the count of
    negatives below each score comes from bucketed running sums.
    """
    by = list(by)
    per_score = scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    ranked = preceding_sums(per_score, by, [score], ["neg", "pos"], score_bucket(F.col(score)))
    auc = ranked.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("_num"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return auc.select(*by, F.col("n_pos").cast("bigint").alias("n_pos"),
                      F.col("n_neg").cast("bigint").alias("n_neg"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg")))
                       .alias("auc"))


def roc_auc(predictions: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """AUC per group on the probability, else the margin, else the hard
    prediction, whichever the group has; ``score_source`` names it."""
    by = list(by)
    has = predictions.groupBy(*by).agg(F.count("prob_resistant").alias("_np"), F.count("margin").alias("_nm"))
    source = (F.when(F.col("_np") > 0, F.lit("prob_resistant"))
               .when(F.col("_nm") > 0, F.lit("margin")).otherwise(F.lit("y_pred")))
    rows = predictions.join(has, on=by, how="inner").withColumn("score_source", source)
    score = (F.when(F.col("score_source") == "prob_resistant", F.col("prob_resistant"))
              .when(F.col("score_source") == "margin", F.col("margin"))
              .otherwise(F.col("y_pred").cast("double")))
    rows = rows.withColumn("_score", score).filter(F.col("_score").isNotNull())
    auc = auc_from_scores(rows, [*by, "score_source"], "_score", "y_true")
    return auc.select(*by, "n_pos", "n_neg", "auc", "score_source")


# Threshold grid of the sweep: t_k = 0.1 + 0.8 * k / 99, k = 0..99.
SWEEP_STEPS = 100
SWEEP_LO, SWEEP_SPAN = 0.1, 0.8


def sweep_threshold(k: Column) -> Column:
    return F.lit(SWEEP_LO) + F.lit(SWEEP_SPAN) * k.cast("double") / F.lit(float(SWEEP_STEPS - 1))


def thresholds_passed(p: Column) -> Column:
    """Number of grid thresholds t_k with t_k <= p (0..100), exact."""
    last = SWEEP_STEPS - 1
    guess = F.floor((p - F.lit(SWEEP_LO)) * F.lit(float(last)) / F.lit(SWEEP_SPAN)).cast("int")
    k0 = F.least(F.greatest(guess, F.lit(-1)), F.lit(last))
    up = F.when((k0 < last) & (sweep_threshold(k0 + 1) <= p), k0 + 1).otherwise(k0)
    k1 = F.when((up >= 0) & (sweep_threshold(up) > p), up - 1).otherwise(up)
    return k1 + 1


def threshold_sweep(predictions: DataFrame, by: Sequence[str] = ("model_name", "antibiotic"),
                    vme_limit: float = VME_LIMIT, me_limit: float = ME_LIMIT) -> DataFrame:
    """Metrics at 100 thresholds between 0.1 and 0.9 (positive when p >= t).

    Each row is counted once at the number of thresholds it passes; the
    counts at threshold k are running sums over that small (group x 101) table.
    """
    by = list(by)
    rows = predictions.filter(F.col("prob_resistant").isNotNull())
    counts = (rows.withColumn("c", thresholds_passed(F.col("prob_resistant")))
                  .groupBy(*by, "c").agg(F.count_if(F.col("y_true") == 1).alias("pos"),
                                         F.count_if(F.col("y_true") == 0).alias("neg")))
    groups = counts.select(*by).distinct()
    grid = groups.select(*by, F.explode(F.sequence(F.lit(0), F.lit(SWEEP_STEPS))).alias("c"))
    dense = (grid.join(counts, on=[*by, "c"], how="left")
                 .fillna(0, subset=["pos", "neg"]))
    upto = Window.partitionBy(*by).orderBy("c").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    cum = dense.select(*by, F.col("c").alias("k"),
                       F.sum("pos").over(upto).alias("pos_le"), F.sum("neg").over(upto).alias("neg_le"),
                       F.sum("pos").over(whole).alias("pos_all"), F.sum("neg").over(whole).alias("neg_all"))
    # A row is predicted positive at t_k when it passes more than k thresholds.
    at_k = cum.filter(F.col("k") < SWEEP_STEPS).select(
        *by, F.col("k").cast("int").alias("k"), sweep_threshold(F.col("k")).alias("threshold"),
        (F.col("pos_all") - F.col("pos_le")).cast("bigint").alias("tp"),
        F.col("neg_le").cast("bigint").alias("tn"),
        (F.col("neg_all") - F.col("neg_le")).cast("bigint").alias("fp"),
        F.col("pos_le").cast("bigint").alias("fn"))
    mcols = {c: m for c, m in zip(
        ["sensitivity", "specificity", "accuracy", "macro_f1", "mcc", "vme_pct", "me_pct", "vme_pass", "me_pass"],
        metric_columns(F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn"), vme_limit, me_limit))}
    return at_k.select(*by, "k", "threshold", "tp", "tn", "fp", "fn", mcols["macro_f1"],
                       mcols["sensitivity"], mcols["specificity"], mcols["vme_pct"], mcols["me_pct"],
                       mcols["vme_pass"], mcols["me_pass"])


def pick_threshold(sweep: DataFrame, by: Sequence[str] = ("model_name", "antibiotic"),
                   target: float = VME_LIMIT) -> DataFrame:
    """Best macro F1 among thresholds meeting the VME target, ties to the
    lowest threshold; else the lowest VME, ties to the lowest threshold."""
    met = F.col("vme_pct") <= target
    key = F.struct(F.when(met, 0).otherwise(1).alias("miss"),
                   F.when(met, -F.col("macro_f1")).otherwise(F.col("vme_pct")).alias("crit"),
                   F.col("threshold").alias("t"), "macro_f1", "vme_pct", "me_pct")
    best = sweep.groupBy(*by).agg(F.min(key).alias("b"))
    return best.select(*by, F.col("b.t").alias("threshold"), F.col("b.macro_f1").alias("macro_f1"),
                       F.col("b.vme_pct").alias("vme_pct"), F.col("b.me_pct").alias("me_pct"),
                       (F.col("b.miss") == 0).alias("met_target"))


CV_METRICS = ("auc", "macro_f1", "mcc", "sensitivity", "specificity", "vme_pct", "me_pct")


def cv_summary(predictions: DataFrame, vme_limit: float = VME_LIMIT, me_limit: float = ME_LIMIT) -> DataFrame:
    """Mean and sample sd across folds of seven metrics per model and drug."""
    per_fold = binary_metrics(predictions).join(
        roc_auc(predictions).select(*GROUP, "auc"), on=list(GROUP), how="left")
    names = {"vme_pct": "vme", "me_pct": "me"}
    aggs = [F.count(F.lit(1)).alias("n_folds")]
    for m in CV_METRICS:
        out = names.get(m, m)
        aggs += [F.avg(m).alias(f"{out}_mean"), F.stddev_samp(m).alias(f"{out}_sd")]
    summary = per_fold.groupBy("model_name", "antibiotic").agg(*aggs)
    return summary.withColumn("vme_pass", F.col("vme_mean") <= vme_limit).withColumn(
        "me_pass", F.col("me_mean") <= me_limit)


def leaderboard(summary: DataFrame, n: int = 10) -> DataFrame:
    """Models per drug by mean AUC (NULL last, ties by name), top ``n``."""
    w = Window.partitionBy("antibiotic").orderBy(F.desc_nulls_last("auc_mean"), F.asc("model_name"))
    ranked = summary.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("antibiotic", "rank", "model_name", "auc_mean", "macro_f1_mean", "vme_mean")


def rank_attributions(values: DataFrame) -> DataFrame:
    """Per drug and gene: mean |attribution|, mean, population sd and rank."""
    agg = values.groupBy("antibiotic", "gene").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("attribution")).alias("mean_abs"),
        F.avg("attribution").alias("mean"), F.stddev_pop("attribution").alias("std"))
    w = Window.partitionBy("antibiotic").orderBy(F.desc("mean_abs"), F.asc("gene"))
    return agg.withColumn("rank", F.row_number().over(w))


def dummy_baseline(predictions: DataFrame) -> DataFrame:
    """Majority-class baseline per fold, trained on the other folds."""
    rows = predictions.select("antibiotic", "fold", "assembly_accession", "y_true").distinct()
    per_fold = rows.groupBy("antibiotic", "fold").agg(
        F.count(F.lit(1)).alias("n_f"), F.count_if(F.col("y_true") == 1).alias("pos_f"))
    whole = Window.partitionBy("antibiotic")
    priors = per_fold.select(
        "antibiotic", "fold",
        F.try_divide((F.sum("pos_f").over(whole) - F.col("pos_f")).cast("double"),
                     (F.sum("n_f").over(whole) - F.col("n_f")).cast("double")).alias("prob"))
    return (rows.join(priors, on=["antibiotic", "fold"], how="inner")
                .select("antibiotic", "fold", "assembly_accession", "y_true",
                        F.when(F.col("prob") > 0.5, 1).otherwise(0).alias("y_pred"), "prob"))
