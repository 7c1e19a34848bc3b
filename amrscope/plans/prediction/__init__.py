"""What genes say about resistance beyond one drug's benchmark: antibiograms and
MICs of untested genomes, drivers among the genes a model ranks, and how much a model
loses on unfamiliar genomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.functions.mic import log2_bin
from amrscope.models.grouped_bayes import grouped_scores, with_folds
from amrscope.models.grouped_ridge import grouped_predictions
from amrscope.operators import evaluation as ev
from amrscope.operators.labels import encode_drug_labels
from amrscope.plans.cohort import attach_assemblies
from amrscope.plans.genomes import build_feature_matrix, gene_prevalence, presence_pairs, searched_genomes
from amrscope.plans.splits import familiar_and_unfamiliar
from amrscope.sources.tables import read_table
from amrscope.session import fresh_path, output_path

KEY = "assembly_accession"
MODEL = "grouped_bayes"


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _predictions(scored: DataFrame, model: str, drug: str, fold: str) -> DataFrame:
    """Scores in the layout of the predictions table."""
    return scored.select(F.lit(model).alias("model_name"), F.col(drug).alias("antibiotic"), F.col(fold).alias("fold"), KEY,
                         F.col("y").alias("y_true"), F.col("prob").alias("prob_resistant"), F.lit(None).cast("double").alias("margin"),
                         F.when(F.col("prob") >= 0.5, 1).otherwise(0).alias("y_pred"))


def predicted_antibiograms(spark: SparkSession, base_dir: str, min_n: int = 30, k: int = 5, seed: int = 42,
                           out_dir: str | None = None) -> DataFrame:
    """Resistance of every searched genome to every drug, from its genes.

    A labelled genome is scored by a model that has not seen its fold, any other
    by the model of all labels. Drugs with fewer than ``min_n`` labelled genomes
    or only one class have no model. Below ``out_dir``: ``metrics``, the
    cross-validated metrics of each drug, and ``skipped`` drugs with the reason.
    """
    out = out_dir or output_path(spark, "antibiograms")
    genomes = _kept(searched_genomes(spark, base_dir), f"{out}/genomes")
    genes = gene_prevalence(spark, base_dir).where("kept").select("gene")
    pairs = _kept(presence_pairs(spark, base_dir).join(genes, "gene", "left_semi"), f"{out}/genes")
    labels = _kept(encode_drug_labels(attach_assemblies(spark, base_dir)).join(genomes, KEY, "left_semi"), f"{out}/labels")

    sizes = labels.groupBy("antibiotic").agg(F.count("*").alias("n_genomes"), F.min("y").alias("lo"), F.max("y").alias("hi"))
    tested = read_table(spark, base_dir, "ast_records").select("antibiotic").distinct()
    reason = (F.when(F.coalesce("n_genomes", F.lit(0)) < min_n, "too few labelled genomes")
              .when(F.col("lo") == F.col("hi"), "only one class"))
    drugs = _kept(tested.join(sizes, "antibiotic", "left").select("antibiotic", F.coalesce("n_genomes", F.lit(0)).alias("n_genomes"),
                                                                  reason.alias("reason")), f"{out}/drugs")
    drugs.where("reason is not null").write.parquet(f"{out}/skipped")

    modelled = labels.join(drugs.where("reason is null"), "antibiotic", "left_semi").withColumnRenamed("antibiotic", "group")
    folds = _kept(with_folds(modelled, k, seed), f"{out}/folds")
    scored = _kept(grouped_scores(folds, pairs, genomes), f"{out}/scores")
    known = _predictions(scored.where("y is not null"), MODEL, "group", "fold")
    by = ["model_name", "antibiotic"]
    ev.binary_metrics(known, by).join(ev.roc_auc(known, by).select(*by, "auc"), by, "left").write.parquet(f"{out}/metrics")
    return scored.select(F.col("group").alias("antibiotic"), KEY, F.col("y").cast("int").alias("y"), "prob",
                         F.when(F.col("prob") >= 0.5, 1).otherwise(0).alias("y_pred"))


def predicted_mic(spark: SparkSession, base_dir: str, min_n: int = 30, k: int = 5, seed: int = 42,
                  out_dir: str | None = None) -> DataFrame:
    """Expected log2 MIC of every searched genome for every drug, from its genes.

    ``measured`` is the mean MIC bin of the genome's own tests; such a genome is
    predicted by a model that has not seen it. ``within_one`` tells whether both
    differ by one two-fold dilution at most. Drugs with fewer than ``min_n``
    measured genomes have no model. Below ``out_dir``: ``accuracy``, each drug's
    share of genomes within one dilution, and ``skipped`` drugs.
    """
    out = out_dir or output_path(spark, "predicted-mic")
    genomes = _kept(searched_genomes(spark, base_dir), f"{out}/genomes")
    genes = gene_prevalence(spark, base_dir).where("kept").select("gene")
    pairs = _kept(presence_pairs(spark, base_dir).join(genes, "gene", "left_semi"), f"{out}/genes")
    tests = attach_assemblies(spark, base_dir).where("mic_mg_l is not null").join(genomes, KEY, "left_semi")
    measured = _kept(tests.groupBy(F.col("antibiotic").alias("group"), KEY).agg(F.avg(log2_bin("mic_mg_l", "measurement_sign")).alias("value")),
                     f"{out}/measured")

    sizes = measured.groupBy(F.col("group").alias("antibiotic")).agg(F.count("*").alias("n"))
    tested = read_table(spark, base_dir, "ast_records").select("antibiotic").distinct()
    drugs = _kept(tested.join(sizes, "antibiotic", "left").select("antibiotic", F.coalesce("n", F.lit(0)).alias("n_measured")), f"{out}/drugs")
    drugs.where(F.col("n_measured") < min_n).write.parquet(f"{out}/skipped")
    modelled = measured.join(drugs.where(F.col("n_measured") >= min_n).select(F.col("antibiotic").alias("group")), "group", "left_semi")
    rows = grouped_predictions(modelled, pairs, genomes, k, seed)
    result = _kept(rows.select(F.col("group").alias("antibiotic"), KEY, F.col("value").alias("measured"), "predicted",
                               (F.abs(F.col("predicted") - F.col("value")) <= 1).alias("within_one")), f"{out}/predictions")
    result.where("measured is not null").groupBy("antibiotic").agg(
        F.count("*").alias("n_measured"), F.avg(F.col("within_one").cast("int")).alias("share_within_one")).write.parquet(f"{out}/accuracy")
    return result


def generalisation_gap(spark: SparkSession, base_dir: str, drug: str = "tobraxin") -> DataFrame:
    """How well one model does on test genomes drawn at random, and on genomes
    of other genera, years, countries and sources than it was fitted on.

    A strategy whose training or test genomes lack a class has no metrics."""
    folder = fresh_path(spark, "generalisation")
    matrix = _kept(build_feature_matrix(spark, base_dir, drug), f"{folder}/matrix")
    pairs = matrix.select(KEY, F.explode("features").alias("gene"))
    rows = _kept(familiar_and_unfamiliar(spark, base_dir, matrix), f"{folder}/splits")
    # the model that scores the test genomes has seen the training genomes only
    labels = rows.select(F.col("strategy").alias("group"), KEY, "y", F.when(F.col("split") == "test", 1).otherwise(0).alias("fold"))
    scored = _predictions(grouped_scores(labels, pairs).where("fold = 1"), MODEL, "group", "fold")
    by = ["antibiotic"]
    metrics = ev.binary_metrics(scored, by).join(ev.roc_auc(scored, by).select(*by, "auc"), by, "left")
    is_test = F.col("split") == "test"
    sizes = rows.groupBy("strategy").agg(
        F.count_if(~is_test).alias("n_train"), F.count_if(is_test).alias("n_test"),
        F.count_distinct(F.when(is_test, F.col("y"))).alias("test_classes"), F.count_distinct(F.when(~is_test, F.col("y"))).alias("train_classes"))
    names = spark.createDataFrame([(n,) for n in ("random", "genus", "time", "country", "source")], "strategy string")
    joined = names.join(sizes, "strategy", "left").join(metrics.withColumnRenamed("antibiotic", "strategy"), "strategy", "left")
    told = (F.col("test_classes") == 2) & (F.col("train_classes") == 2)
    table = joined.select("strategy", F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("n_test", F.lit(0)).alias("n_test"),
                          *[F.when(told, F.col(m)).alias(m) for m in ("auc", "vme_pct", "me_pct")])
    table = _kept(table, f"{folder}/table")
    return table.withColumn("auc_gap", table.where("strategy = 'random'").select("auc").scalar() - F.col("auc"))


def coselection_filter(spark: SparkSession, base_dir: str, min_n: int = 10, min_gap: float = 0.15) -> DataFrame:
    """Genes that drive resistance, apart from passengers inherited with them.

    Each drug's genes are taken in order of attribution and judged on genomes
    that carry none of the drivers found before. All genes up to the next driver
    are judged by one aggregate over all drugs, so the number of rounds is that
    of the drivers of one drug, at most."""
    folder = fresh_path(spark, "coselection")
    ranked = ev.rank_attributions(read_table(spark, base_dir, "attributions")).select("antibiotic", "gene", "rank")
    ranked = _kept(ranked, f"{folder}/ranked")
    labels = encode_drug_labels(attach_assemblies(spark, base_dir)).join(searched_genomes(spark, base_dir), KEY, "left_semi")
    carried = presence_pairs(spark, base_dir).join(ranked, "gene").groupBy("antibiotic", KEY).agg(F.collect_list("rank").alias("ranks"))
    labels = labels.join(ranked.select("antibiotic").distinct(), "antibiotic", "left_semi").join(carried, ["antibiotic", KEY], "left")
    labels = _kept(labels.select("antibiotic", "y", F.coalesce("ranks", F.array().cast("array<int>")).alias("ranks")), f"{folder}/labels")

    # the drivers found so far in each drug; a drug without a further one is done
    drivers = {r.antibiotic: [] for r in ranked.select("antibiotic").distinct().collect()}
    going, rounds = dict.fromkeys(drivers, 0), 0
    while going:
        state = spark.createDataFrame([(drug, last, drivers[drug]) for drug, last in going.items()], "antibiotic string, last int, drivers array<int>")
        left = labels.join(F.broadcast(state), "antibiotic").where(~F.arrays_overlap("ranks", "drivers"))
        everyone = left.groupBy("antibiotic").agg(F.count("*").alias("n"), F.sum("y").alias("resistant"))
        carriers = left.select("antibiotic", "y", F.explode("ranks").alias("rank")).groupBy("antibiotic", "rank").agg(
            F.count("*").alias("n_carriers"), F.sum("y").alias("resistant_carriers"))
        judged = (ranked.join(F.broadcast(state), "antibiotic").where("rank > last").join(carriers, ["antibiotic", "rank"], "left")
                  .join(everyone, "antibiotic", "left").fillna(0, ["n", "resistant", "n_carriers", "resistant_carriers"]))
        judged = judged.select("antibiotic", "gene", "rank", "n_carriers", F.try_divide("resistant_carriers", "n_carriers").alias("rate_with"),
                               F.try_divide(F.col("resistant") - F.col("resistant_carriers"), F.col("n") - F.col("n_carriers")).alias("rate_without"))
        gap = F.col("rate_with") - F.col("rate_without")
        status = F.when((F.col("n_carriers") < min_n) | gap.isNull(), "unclear").when(gap >= min_gap, "driver").otherwise("passenger")
        judged = _kept(judged.withColumn("status", status), f"{folder}/judged-{rounds}")
        found = {r.antibiotic: r.rank for r in judged.where("status = 'driver'").groupBy("antibiotic").agg(F.min("rank").alias("rank")).collect()}
        ends = spark.createDataFrame([(drug, found.get(drug)) for drug in going], "antibiotic string, end int")
        judged.join(F.broadcast(ends), "antibiotic").where("end is null or rank <= end").drop("end").write.parquet(f"{folder}/done/round={rounds}")
        for drug, rank in found.items():
            drivers[drug].append(rank)
        going, rounds = found, rounds + 1
    schema = "antibiotic string, gene string, rank int, n_carriers bigint, rate_with double, rate_without double, status string"
    if not rounds:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/done").drop("round")
