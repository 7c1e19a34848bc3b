"""MIC distributions per drug and the checks behind pooling two drugs.

Each drug is reduced to a profile: test counts plus its sorted (bin, count)
pairs.  MIC bins live on a bounded two-fold scale, so a profile is a few
dozen entries however many tests it summarises; pairwise statistics (shared
bins, Mann-Whitney U, tie correction) are computed from two profiles with
higher-order functions, never by pairing test rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amrscope.functions.mic import log2_bin, log2_mic, mic_label
from amrscope.functions.numeric import median_of
from amrscope.functions.stats import mann_whitney_p_udf, spearman_p_udf
from amrscope.functions.text import normalized_phenotype, normalized_sign

R, S = "resistant", "susceptible"


def mic_bins(ast: DataFrame) -> DataFrame:
    """One row per test with a MIC: its two-fold bin and readable label."""
    rows = ast.filter(F.col("mic_mg_l").isNotNull())
    return rows.select("biosample", "antibiotic", "mic_mg_l",
                       normalized_sign("measurement_sign").alias("measurement_sign"),
                       log2_bin("mic_mg_l", "measurement_sign").alias("log2_bin")).withColumn(
        "mic_label", mic_label("log2_bin"))


def mic_histogram(ast: DataFrame) -> DataFrame:
    """Zero-filled test counts per drug and observed bin, with the drug's top bin."""
    binned = mic_bins(ast.filter(F.col("antibiotic").isNotNull()))
    counts = binned.groupBy("antibiotic", "log2_bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = counts.select(F.array_sort(F.collect_set("log2_bin"))).scalar()
    drugs = counts.groupBy("antibiotic").agg(F.max("log2_bin").alias("max_bin"))
    grid = drugs.select("antibiotic", "max_bin", F.explode(all_bins).alias("log2_bin"))
    return (grid.join(counts, on=["antibiotic", "log2_bin"], how="left")
                .select("antibiotic", "log2_bin", F.coalesce("n", F.lit(0)).alias("n"), "max_bin"))


def mic_summary(clean: DataFrame) -> DataFrame:
    """Per drug and phenotype: count, log2 of the median MIC and log2 range."""
    rows = clean.filter(F.col("mic_mg_l").isNotNull() & F.col("resistance_phenotype").isNotNull())
    agg = rows.groupBy("antibiotic", "resistance_phenotype").agg(
        F.count(F.lit(1)).alias("n"), median_of("mic_mg_l").alias("_med"),
        F.min("mic_mg_l").alias("_lo"), F.max("mic_mg_l").alias("_hi"))
    return agg.select("antibiotic", "resistance_phenotype", "n",
                      log2_mic(F.col("_med")).alias("median_log2"),
                      log2_mic(F.col("_lo")).alias("min_log2"), log2_mic(F.col("_hi")).alias("max_log2"))


def clinical_rows(ast: DataFrame, isolation: str = "clinical") -> DataFrame:
    """Tests of one isolation type with normalised phenotype and MIC bin."""
    return (ast.filter(F.col("isolation_type") == isolation)
               .select("antibiotic",
                       normalized_phenotype("resistance_phenotype").alias("resistance_phenotype"),
                       log2_bin("mic_mg_l", "measurement_sign").alias("log2_bin")))


def drug_profiles(rows: DataFrame) -> DataFrame:
    """Per drug: tests, resistant and susceptible tests, tests with a MIC and
    the sorted (bin, count) array of those MICs."""
    per_drug = rows.groupBy("antibiotic").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("resistance_phenotype") == R).alias("n_r"),
        F.count_if(F.col("resistance_phenotype") == S).alias("n_s"))
    bins = (rows.filter(F.col("log2_bin").isNotNull())
                .groupBy("antibiotic", "log2_bin").agg(F.count(F.lit(1)).alias("c"))
                .groupBy("antibiotic")
                .agg(F.array_sort(F.collect_list(F.struct(F.col("log2_bin").alias("bin"),
                                                            F.col("c").alias("n")))).alias("bins")))
    return per_drug.join(bins, on="antibiotic", how="left").withColumn(
        "bins", F.coalesce("bins", F.array().cast("array<struct<bin:int,n:bigint>>")))


def _count_at(entries: Column, b: Column) -> Column:
    hit = F.filter(entries, lambda e: e["bin"] == b)
    return F.coalesce(F.aggregate(hit, F.lit(0).cast("bigint"), lambda s, e: s + e["n"]), F.lit(0))


def _total(entries: Column) -> Column:
    return F.aggregate(entries, F.lit(0).cast("bigint"), lambda s, e: s + e["n"])


def pair_statistics(pairs: DataFrame) -> DataFrame:
    """Add overlap and Mann-Whitney columns to rows holding two profiles'
    ``a_bins`` and ``b_bins``: MIC counts, bin ranges, shared bins, U,
    p-value, effect size r and its magnitude (NULL below 3 values each)."""
    a, b = F.col("a_bins"), F.col("b_bins")
    keys_a = F.transform(a, lambda e: e["bin"])
    keys_b = F.transform(b, lambda e: e["bin"])
    u = F.aggregate(a, F.lit(0.0), lambda acc, e: acc + e["n"].cast("double") * (
        F.aggregate(F.filter(b, lambda f: f["bin"] < e["bin"]), F.lit(0.0),
                    lambda s, f: s + f["n"].cast("double"))
        + F.lit(0.5) * _count_at(b, e["bin"]).cast("double")))
    pooled = F.transform(F.array_union(keys_a, keys_b),
                         lambda k: (_count_at(a, k) + _count_at(b, k)).cast("double"))
    out = (pairs
           .withColumn("n_mic_a", _total(a)).withColumn("n_mic_b", _total(b))
           .withColumn("min_bin_a", F.array_min(keys_a)).withColumn("max_bin_a", F.array_max(keys_a))
           .withColumn("min_bin_b", F.array_min(keys_b)).withColumn("max_bin_b", F.array_max(keys_b))
           .withColumn("shared", F.array_sort(F.array_intersect(keys_a, keys_b)))
           .withColumn("n_shared", F.size("shared").cast("int")))
    enough = (F.col("n_mic_a") >= 3) & (F.col("n_mic_b") >= 3)
    out = (out.withColumn("u", F.when(enough, u))
              .withColumn("_tie", F.aggregate(pooled, F.lit(0.0), lambda s, t: s + t * t * t - t))
              .withColumn("_ties", F.exists(pooled, lambda t: t > 1)))
    out = out.withColumn("p_value", F.when(enough, mann_whitney_p_udf(
        F.col("u"), F.col("n_mic_a"), F.col("n_mic_b"), F.col("_tie"), F.col("_ties"))))
    r = F.abs(F.lit(1.0) - F.lit(2.0) * F.col("u") / (F.col("n_mic_a").cast("double") * F.col("n_mic_b")))
    out = out.withColumn("r", F.when(enough, r))
    magnitude = (F.when(F.col("r").isNull(), F.lit(None).cast("string"))
                  .when(F.col("r") < 0.1, F.lit("negligible")).when(F.col("r") < 0.3, F.lit("small"))
                  .when(F.col("r") < 0.5, F.lit("moderate")).otherwise(F.lit("large")))
    return out.withColumn("magnitude", magnitude).drop("_tie", "_ties")


def profile_pairs(profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Attach the profiles of ``antibiotic_a`` and ``antibiotic_b`` to each
    pair row (missing drugs get empty profiles)."""
    def side(p):
        return profiles.select(F.col("antibiotic").alias(f"antibiotic_{p}"),
                               *[F.col(c).alias(f"{p}_{c}") for c in ("n", "n_r", "n_s", "bins")])
    out = pairs.join(side("a"), on="antibiotic_a", how="left").join(side("b"), on="antibiotic_b", how="left")
    empty = F.array().cast("array<struct<bin:int,n:bigint>>")
    for p in ("a", "b"):
        out = (out.withColumn(f"{p}_bins", F.coalesce(f"{p}_bins", empty))
                  .fillna(0, subset=[f"{p}_n", f"{p}_n_r", f"{p}_n_s"]))
    return out


def parameter_pair(spark, a: str, b: str) -> DataFrame:
    """A one-row frame naming the two drugs to compare."""
    return spark.range(1).select(F.lit(a).alias("antibiotic_a"), F.lit(b).alias("antibiotic_b"))


def mic_overlap(pairs_with_profiles: DataFrame) -> DataFrame:
    stats = pair_statistics(pairs_with_profiles)
    return stats.select("antibiotic_a", "antibiotic_b", "min_bin_a", "max_bin_a", "min_bin_b", "max_bin_b",
                        "shared", "n_shared", (F.col("n_shared") >= 3).alias("passes"))


def mann_whitney(pairs_with_profiles: DataFrame) -> DataFrame:
    stats = pair_statistics(pairs_with_profiles)
    return stats.select("antibiotic_a", "antibiotic_b", F.col("n_mic_a").alias("n_a"),
                        F.col("n_mic_b").alias("n_b"), "u", "p_value", "r", "magnitude")


def _rs_rate(side: str) -> Column:
    """Resistant share of resistant + susceptible tests of one side of a pair."""
    r, s = F.col(f"{side}_n_r"), F.col(f"{side}_n_s")
    return F.try_divide(r.cast("double"), (r + s).cast("double"))


def pooling_verdict(pairs_with_profiles: DataFrame, min_n: int = 30, max_rate_diff: float = 0.15,
                    min_effect: float = 0.3, alpha: float = 0.05, min_shared: int = 3,
                    min_balance: float = 0.25) -> DataFrame:
    """Whether two drugs can be pooled, with the diagnostics and flags.

    Rates use resistant and susceptible tests only.  A drug without MICs
    stops the checks ('DO NOT MERGE').  A small sample only adds a flag.
    """
    st = pair_statistics(pairs_with_profiles)
    st = st.withColumn("rate_a", _rs_rate("a")).withColumn("rate_b", _rs_rate("b"))
    no_mic = (F.col("n_mic_a") == 0) | (F.col("n_mic_b") == 0)
    rr = (F.col("a_n_r") + F.col("b_n_r")).cast("double")
    rs = (F.col("a_n_r") + F.col("b_n_r") + F.col("a_n_s") + F.col("b_n_s")).cast("double")
    q = F.try_divide(rr, rs)
    balance = F.when(q.isNull(), F.lit(0.0)).otherwise(F.least(q, 1 - q) / F.greatest(q, 1 - q))
    st = (st.withColumn("pooled_balance", F.when(~no_mic, balance))
            .withColumn("n_shared_bins", F.when(~no_mic, F.col("n_shared")))
            .withColumn("p_value", F.when(~no_mic, F.col("p_value")))
            .withColumn("r", F.when(~no_mic, F.col("r"))))
    small = (F.col("a_n") < min_n) | (F.col("b_n") < min_n)
    rate_diff = (F.col("rate_a").isNull() | F.col("rate_b").isNull()
                 | (F.abs(F.col("rate_a") - F.col("rate_b")) > max_rate_diff))
    poor = ~no_mic & (F.col("n_shared") < min_shared)
    shift = ~no_mic & (F.col("p_value") < alpha) & (F.col("r") >= min_effect)
    imbalance = ~no_mic & (F.col("pooled_balance") < min_balance)
    flags = F.filter(F.array(
        F.when(small, F.lit("insufficient_n")), F.when(rate_diff, F.lit("rate_difference")),
        F.when(no_mic, F.lit("no_mic")), F.when(poor, F.lit("poor_overlap")),
        F.when(F.coalesce(shift, F.lit(False)), F.lit("distribution_shift")),
        F.when(imbalance, F.lit("pooled_imbalance"))), lambda x: x.isNotNull())
    verdict = (F.when(no_mic | rate_diff | poor | imbalance, F.lit("DO NOT MERGE"))
                .when(F.coalesce(shift, F.lit(False)), F.lit("MERGE WITH INDICATOR"))
                .otherwise(F.lit("MERGE")))
    return st.select("antibiotic_a", "antibiotic_b", F.col("a_n").cast("bigint").alias("n_a"),
                     F.col("b_n").cast("bigint").alias("n_b"), "rate_a", "rate_b",
                     F.col("n_shared_bins").cast("int").alias("n_shared_bins"), "p_value", "r",
                     "pooled_balance", flags.alias("flags"), verdict.alias("verdict"))


def class_drug_pairs(classes: DataFrame, tested: DataFrame) -> DataFrame:
    """Every pair a < b of tested drugs within each class (drugs per class
    are a small dimension)."""
    drugs = classes.select("antibiotic_class", "antibiotic").distinct().join(
        tested.select("antibiotic").distinct(), on="antibiotic", how="left_semi")
    a = drugs.select("antibiotic_class", F.col("antibiotic").alias("antibiotic_a"))
    b = drugs.select("antibiotic_class", F.col("antibiotic").alias("antibiotic_b"))
    return a.join(b, on="antibiotic_class", how="inner").filter(F.col("antibiotic_a") < F.col("antibiotic_b"))


def isolate_drug_values(ast: DataFrame) -> DataFrame:
    """Mean MIC bin per (isolate, drug) over tests with a MIC."""
    return (mic_bins(ast).groupBy("biosample", "antibiotic")
            .agg(F.avg(F.col("log2_bin").cast("double")).alias("v")))


def _mid_rank(value: str) -> Column:
    """Mid-rank of a value within its drug pair, from the joint counts ``c``."""
    upto = Window.partitionBy("antibiotic_a", "antibiotic_b").orderBy(value).rangeBetween(Window.unboundedPreceding, 0)
    equal = Window.partitionBy("antibiotic_a", "antibiotic_b", value)
    return F.sum("c").over(upto) - (F.sum("c").over(equal) - 1) / 2


def mic_correlation(ast: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Spearman correlation of MIC bins for every ordered pair of drugs.

    Isolates are counted per pair of drugs and pair of values, between the drugs
    each was tested with (a bounded set). Mid-ranks and the correlation follow
    from these counts; no rank is joined back to an isolate.
    """
    vals = isolate_drug_values(ast)
    eligible = vals.groupBy("antibiotic").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") >= min_pairs)
    vals = vals.join(eligible.select("antibiotic"), on="antibiotic", how="left_semi")
    a = vals.select("biosample", F.col("antibiotic").alias("antibiotic_a"), F.col("v").alias("x"))
    b = vals.select("biosample", F.col("antibiotic").alias("antibiotic_b"), F.col("v").alias("y"))
    joint = (a.join(b, on="biosample", how="inner").filter(F.col("antibiotic_a") < F.col("antibiotic_b"))
              .groupBy("antibiotic_a", "antibiotic_b", "x", "y").agg(F.count(F.lit(1)).alias("c")))
    ranked = joint.select("antibiotic_a", "antibiotic_b", "c", _mid_rank("x").alias("rx"), _mid_rank("y").alias("ry"),
                          F.sum("c").over(Window.partitionBy("antibiotic_a", "antibiotic_b")).alias("n_pairs"))
    middle = (F.col("n_pairs") + 1) / 2
    dx, dy = F.col("rx") - middle, F.col("ry") - middle
    sums = ranked.groupBy("antibiotic_a", "antibiotic_b", "n_pairs").agg(
        F.sum(F.col("c") * dx * dy).alias("sxy"), F.sum(F.col("c") * dx * dx).alias("sxx"), F.sum(F.col("c") * dy * dy).alias("syy"))
    rho = F.try_divide("sxy", F.sqrt(F.col("sxx") * F.col("syy")))
    off = sums.select("antibiotic_a", "antibiotic_b", "n_pairs", F.when(F.col("n_pairs") >= min_pairs, rho).alias("rho"))
    off = off.union(off.select("antibiotic_b", "antibiotic_a", "n_pairs", "rho"))
    off = off.withColumn("p_value", F.when(F.col("rho").isNotNull(),
                                           spearman_p_udf(F.col("rho"), F.col("n_pairs").cast("double"))))
    # Drug pairs without a common isolate still get a row.
    drugs = eligible.select("antibiotic", "k")
    drug_list = drugs.select(F.array_sort(F.collect_list("antibiotic"))).scalar()
    all_pairs = drugs.select(F.col("antibiotic").alias("antibiotic_a"),
                             F.explode(drug_list).alias("antibiotic_b"))
    full = all_pairs.join(off, on=["antibiotic_a", "antibiotic_b"], how="left")
    diag = drugs.select(F.col("antibiotic").alias("antibiotic_a"), F.col("antibiotic").alias("antibiotic_b"),
                        F.col("k").alias("n_diag"))
    full = full.join(diag, on=["antibiotic_a", "antibiotic_b"], how="left")
    is_diag = F.col("antibiotic_a") == F.col("antibiotic_b")
    full = full.select(
        "antibiotic_a", "antibiotic_b",
        F.when(is_diag, F.col("n_diag")).otherwise(F.coalesce("n_pairs", F.lit(0))).cast("bigint").alias("n_pairs"),
        F.when(is_diag, F.lit(1.0)).otherwise(F.col("rho")).alias("rho"),
        F.when(is_diag, F.lit(0.0)).otherwise(F.col("p_value")).alias("p_value"))
    stars = (F.when(F.col("p_value").isNull(), F.lit(""))
              .when(F.col("p_value") < 0.001, F.lit("***")).when(F.col("p_value") < 0.01, F.lit("**"))
              .when(F.col("p_value") < 0.05, F.lit("*")).otherwise(F.lit("")))
    return full.withColumn("stars", stars)


# Kernel density settings: bandwidth factor on the sample sd, grid size.
KDE_BANDWIDTH = 0.4
KDE_POINTS = 300


def mic_density(rows: DataFrame, bandwidth: float = KDE_BANDWIDTH, points: int = KDE_POINTS) -> DataFrame:
    """Gaussian kernel density of each drug's MIC bins on an even grid from
    min-1 to max+1.  Values are collapsed to bin counts first, so the work
    per drug is grid points x distinct bins."""
    binned = rows.filter(F.col("log2_bin").isNotNull())
    counts = binned.groupBy("antibiotic", "log2_bin").agg(F.count(F.lit(1)).alias("c"))
    per_drug = binned.groupBy("antibiotic").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(F.col("log2_bin").cast("double")).alias("sd"),
        F.min("log2_bin").alias("lo"), F.max("log2_bin").alias("hi"))
    per_drug = per_drug.filter((F.col("n") > 2) & (F.col("sd") > 0)).withColumn("h", F.col("sd") * bandwidth)
    start = F.col("lo").cast("double") - 1.0
    stop = F.col("hi").cast("double") + 1.0
    step = (stop - start) / float(points - 1)
    grid = per_drug.select("antibiotic", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"),
                           start.alias("_start"), stop.alias("_stop"), step.alias("_step"))
    grid = grid.withColumn("x", F.when(F.col("i") == points - 1, F.col("_stop"))
                           .otherwise(F.col("i").cast("double") * F.col("_step") + F.col("_start")))
    z = (F.col("x") - F.col("log2_bin").cast("double")) / F.col("h")
    kernel = F.exp(F.lit(-0.5) * z * z) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    dens = (grid.join(counts, on="antibiotic", how="inner")
                .groupBy("antibiotic", "i", "x", "n")
                .agg(F.sum(F.col("c") * kernel).alias("_s")))
    return dens.select("antibiotic", F.col("i").cast("int").alias("point_index"), "x",
                       (F.col("_s") / F.col("n")).alias("density"))
