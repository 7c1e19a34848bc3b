"""What changes between years and between exports, and which tests contradict
themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrscope.functions.mic import log2_bin
from amrscope.functions.text import normalized_phenotype, species_of
from amrscope.operators.labels import R, S

# Years pooled as the period that a year is compared with.
BASE_YEARS = 3
# One-in-forty upper tail of a standard normal.
ALERT_Z = 1.96


def isolate_results(ast: DataFrame) -> DataFrame:
    """``biosample, species, geo_country, year, antibiotic, resistant``: one
    row per isolate and drug whose results agree.

    Species and country are the isolate's smallest known values, its year that
    of its earliest collection, all over all of its tests. Isolates without
    species or year are left out."""
    phenotype = normalized_phenotype("resistance_phenotype")
    told = F.when(phenotype.isin(R, S), phenotype == R)
    per_drug = ast.groupBy("biosample", "antibiotic").agg(
        F.min(species_of("scientific_name")).alias("species"), F.min("geo_country").alias("geo_country"),
        F.min("collection_date").alias("collected"), F.min(told).alias("lo"), F.max(told).alias("hi"))
    # an isolate has one row per drug by now, so it fits into one array
    clear = F.when(F.col("lo") == F.col("hi"), F.struct("antibiotic", F.col("lo").alias("resistant")))
    isolates = per_drug.groupBy("biosample").agg(
        F.min("species").alias("species"), F.min("geo_country").alias("geo_country"),
        F.year(F.min("collected")).alias("year"), F.collect_list(clear).alias("results"))
    return isolates.where("species is not null and year is not null").select(
        "biosample", "species", "geo_country", "year", F.inline("results"))


def resistance_trends(results: DataFrame, min_n: int = 10) -> DataFrame:
    """Resistance per species, drug, country and year against the three years
    before, by a two-proportion z-test.

    ``alert`` marks a significant rise with ``min_n`` results or more in both
    periods. A year without earlier results has no rate to compare with."""
    groups = ["species", "antibiotic", "geo_country"]
    yearly = results.groupBy(*groups, "year").agg(F.count("*").alias("n"), F.count_if("resistant").alias("n_resistant"))
    before = Window.partitionBy(*groups).orderBy("year").rangeBetween(-BASE_YEARS, -1)
    both = yearly.withColumns({"prev_n": F.coalesce(F.sum("n").over(before), F.lit(0)),
                               "prev_resistant": F.coalesce(F.sum("n_resistant").over(before), F.lit(0))})
    rate, prev_rate = F.col("n_resistant") / F.col("n"), F.try_divide("prev_resistant", "prev_n")
    pooled = (F.col("n_resistant") + F.col("prev_resistant")) / (F.col("n") + F.col("prev_n"))
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + F.try_divide(F.lit(1), F.col("prev_n"))))
    rated = both.withColumns({"rate": rate, "prev_rate": prev_rate, "exact_z": F.try_divide(rate - prev_rate, spread)})
    alert = (F.col("n") >= min_n) & (F.col("prev_n") >= min_n) & (F.col("exact_z") >= ALERT_Z)
    return rated.select(*groups, "year", "n", "n_resistant", "rate", "prev_n", "prev_rate", F.round("exact_z", 3).alias("z"),
                        F.coalesce(alert, F.lit(False)).alias("alert"))


def binned_results(clean: DataFrame) -> DataFrame:
    """Clean tests that have both an MIC and a clear result."""
    return clean.where(F.col("resistance_phenotype").isin(R, S) & F.col("mic_mg_l").isNotNull()).select(
        "biosample", "antibiotic", "resistance_phenotype", "species", "testing_standard",
        log2_bin("mic_mg_l", "measurement_sign").alias("log2_bin"))


CUTOFF_GROUP = ["antibiotic", "species", "testing_standard"]


def mic_cutoffs(tests: DataFrame, min_n: int = 30) -> DataFrame:
    """The MIC bin from which each group's tests are resistant, as its own
    results tell: the bin that the fewest tests contradict, the smallest of
    several. A group is a drug, species and testing standard, unknown ones
    included; those with fewer than ``min_n`` tests or one kind of result have
    no cut-off."""
    bins = tests.groupBy(*CUTOFF_GROUP, "log2_bin").agg(
        F.count_if(F.col("resistance_phenotype") == R).alias("r"), F.count_if(F.col("resistance_phenotype") == S).alias("s"))
    # a group has a few dozen bins, however many tests
    group = Window.partitionBy(*CUTOFF_GROUP)
    below = group.orderBy("log2_bin").rowsBetween(Window.unboundedPreceding, -1)
    resistant_below = F.coalesce(F.sum("r").over(below), F.lit(0))
    susceptible_above = F.sum("s").over(group) - F.coalesce(F.sum("s").over(below), F.lit(0))
    judged = bins.withColumn("wrong", resistant_below + susceptible_above)
    best = judged.groupBy(*CUTOFF_GROUP).agg(
        F.min(F.struct("wrong", "log2_bin")).alias("best"), F.sum("r").alias("n_resistant"), F.sum("s").alias("n_susceptible"))
    return (best.where((F.col("n_resistant") + F.col("n_susceptible") >= min_n) & (F.col("n_resistant") > 0) & (F.col("n_susceptible") > 0))
            .select(*CUTOFF_GROUP, F.col("best.log2_bin").alias("cutoff"), (F.col("n_resistant") + F.col("n_susceptible")).alias("n_tests"),
                    F.col("best.wrong").alias("n_contradicting")))


def contradicting_tests(tests: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Tests whose result is not what their group's cut-off makes of their MIC."""
    t, c = tests.alias("t"), cutoffs.select(*CUTOFF_GROUP, "cutoff").alias("c")
    same = [F.col(f"t.{name}").eqNullSafe(F.col(f"c.{name}")) for name in CUTOFF_GROUP]
    resistant = F.col("t.resistance_phenotype") == R
    return t.join(c, same).where(resistant != (F.col("t.log2_bin") >= F.col("c.cutoff"))).select("t.*", "c.cutoff")


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, change, n_added, n_removed``: how the distinct rows of each key
    differ between two states of a table, nulls being equal to nulls.

    ``change`` is 'new' where the old state has no row of the key, 'gone' where
    the new one has none, else 'changed'; keys without a difference are left
    out. Both states are read once and meet in one aggregate."""
    both = old.withColumn("_new", F.lit(False)).unionByName(new.select(*old.columns).withColumn("_new", F.lit(True)))
    rows = both.groupBy(*old.columns).agg(F.bool_or("_new").alias("in_new"), F.bool_or(~F.col("_new")).alias("in_old"))
    counts = rows.groupBy(*keys).agg(
        F.count_if(~F.col("in_old")).alias("n_added"), F.count_if(~F.col("in_new")).alias("n_removed"),
        F.bool_or("in_old").alias("was"), F.bool_or("in_new").alias("is"))
    change = F.when(~F.col("was"), "new").when(~F.col("is"), "gone").otherwise("changed")
    return counts.where("n_added + n_removed > 0").select(*keys, change.alias("change"), "n_added", "n_removed")
