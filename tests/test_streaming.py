"""Streaming ingest survives restarts and re-delivery and ends equal to batch."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from amrscope.operators.ast import clean_ast
from amrscope.operators.genes import presence_pairs
from amrscope.streaming.ast_stream import ingest_stream_once
from amrscope.streaming.hits_stream import presence_stream_once
from amrscope.streaming.upsert import read_upserted, upsert_sink
from tests.compare import rows_of

AST = ("biosample string, antibiotic string, resistance_phenotype string, isolation_type string, "
       "testing_standard string, measurement_sign string, mic_mg_l double, scientific_name string, "
       "create_date timestamp_ntz")


def _ast_chunks():
    t = dt.datetime(2020, 1, 1)
    day = dt.timedelta(days=1)
    first = [("S1", "da", "Resistant ", "clinical", "CLSI", "==", 4.0, "Genus alpha sub", t + 3 * day),
             ("S1", "da", "resistant", "clinical", "CLSI", "=", 2.0, "Genus alpha", t + 5 * day),
             ("S2", "da", None, "clinical", None, None, None, None, t + day)]
    second = [("S2", "da", "", "environmental/other", "EUCAST", ">", 8.0, "Genus", t + 2 * day),
              ("S3", "db", "susceptible", "clinical", "CLSI", "<=", 0.25, " Genus beta", t + 4 * day)]
    # late row: submitted earlier than the kept S1 row, so it replaces it
    late = [("S1", "da", "RESISTANT", "clinical", "BSAC", "<", 1.0, "Genus alpha", t)]
    return [first, second, late]


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def _stream(spark, src, schema):
    return (spark.readStream.schema(spark.createDataFrame([], schema).schema)
            .option("maxFilesPerTrigger", 1).parquet(src))


def test_ast_stream_restart_and_late_rows_equal_batch(spark, workdir):
    src, table, ckpt = (os.path.join(workdir, d) for d in ("src", "table", "ckpt"))
    chunks = _ast_chunks()
    _write(spark, chunks[0], AST, f"{src}/part0")
    first = ingest_stream_once(spark, _stream(spark, f"{src}/*", AST), table, ckpt).collect()
    assert len(first) == 2
    # restart with more files, one delivered twice
    _write(spark, chunks[1], AST, f"{src}/part1")
    _write(spark, chunks[2], AST, f"{src}/part2")
    shutil.copytree(f"{src}/part1", f"{src}/part1_again")
    got = ingest_stream_once(spark, _stream(spark, f"{src}/*", AST), table, ckpt)
    expected = clean_ast(spark.createDataFrame([r for c in chunks for r in c], AST))
    assert rows_of(got.toPandas()) == rows_of(expected.toPandas())
    kept = {(r.biosample, r.resistance_phenotype): r for r in got.collect()}
    assert kept[("S1", "resistant")].testing_standard == "BSAC"


def test_replayed_batch_is_not_doubled(spark, workdir):
    table = os.path.join(workdir, "t")
    sink = upsert_sink(table)
    batch = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    sink(batch, 0)
    sink(spark.createDataFrame([("k1", 5)], "k string, v int"), 1)
    sink(spark.createDataFrame([("k1", 5)], "k string, v int"), 1)
    got = sorted(tuple(r) for r in read_upserted(spark, table, ["k"], ["k", "v"]).collect())
    assert got == [("k1", 5), ("k2", 2)]


HITS = ("assembly_accession string, contig_id string, start bigint, stop bigint, gene_symbol string, "
        "element_symbol string, element_type string, type string")


def test_hits_stream_ignores_redelivery(spark, workdir):
    src, table, ckpt = (os.path.join(workdir, d) for d in ("src", "table", "ckpt"))
    a = [("G1", "c1", 1, 90, "aac(6')-Ib", None, "AMR", None), ("G1", "c1", 1, 90, "aac(6')-Ib", None, "AMR", None),
         ("G1", "c2", 5, 50, " aac(6')-Ib ", None, "AMR", None), ("G2", "c1", 7, 70, "vfX", None, "VIRULENCE", None)]
    b = [("G2", "c9", 3, 30, None, "blaZ‐1", None, "AMR"), ("G3", "c1", 1, 2, None, "qnr", None, None)]
    _write(spark, a, HITS, f"{src}/p0")
    presence_stream_once(spark, _stream(spark, f"{src}/*", HITS), table, ckpt).collect()
    _write(spark, b, HITS, f"{src}/p1")
    shutil.copytree(f"{src}/p0", f"{src}/p0_again")
    got = {(r.assembly_accession, r.gene): r.n_hits
           for r in presence_stream_once(spark, _stream(spark, f"{src}/*", HITS), table, ckpt).collect()}
    assert got == {("G1", "aac_6_Ib"): 2, ("G2", "blaZ_1"): 1, ("G3", "qnr"): 1}
    batch = {(r.assembly_accession, r.gene) for r in presence_pairs(spark.createDataFrame(a + b, HITS)).collect()}
    assert set(got) == batch


def test_stream_reads_a_folder_of_part_files_and_resumes(spark, root, workdir):
    from amrscope.plans.cohort import ingest_ast_records
    from amrscope.plans.streams import ast_records_stream

    table = spark.read.parquet(os.path.join(root, "sf0.001", "ast_records.parquet"))
    base, run = f"{workdir}/tables", f"{workdir}/run"
    for part in (0, 1):
        table.where(F.crc32("biosample") % 2 == part).coalesce(1).write.mode("append").parquet(f"{base}/ast_records.parquet")
        got = ast_records_stream(spark, base, run)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, ingest_ast_records(spark, base).collect()))


def _batches_of_small_files(spark, root, workdir, name, job):
    rows = spark.read.parquet(os.path.join(root, "sf0.001", f"{name}.parquet"))
    rows.repartition(4).write.parquet(f"{workdir}/tables/{name}.parquet")
    job(spark, f"{workdir}/tables", f"{workdir}/run")
    return sorted(d for d in os.listdir(f"{workdir}/run/table") if d.startswith("batch_id="))


def test_small_files_of_tests_share_a_batch(spark, root, workdir):
    from amrscope.plans.streams import ast_records_stream

    assert _batches_of_small_files(spark, root, workdir, "ast_records", ast_records_stream) == ["batch_id=0"]


def test_small_files_of_hits_share_a_batch(spark, root, workdir):
    from amrscope.plans.streams import gene_hits_stream

    assert _batches_of_small_files(spark, root, workdir, "gene_hits", gene_hits_stream) == ["batch_id=0"]


def test_hits_stream_keeps_one_state_row_per_genome(spark, workdir):
    from amrscope.streaming.hits_stream import start_hits_stream

    rows = [(f"G{i % 3}", f"c{i}", i, i + 9, f"gene{i % 5}", None, "AMR", None) for i in range(60)]
    _write(spark, rows, HITS, f"{workdir}/src/p0")
    query = start_hits_stream(spark, _stream(spark, f"{workdir}/src/*", HITS), f"{workdir}/table", f"{workdir}/ckpt")
    query.awaitTermination()
    assert [o.numRowsTotal for p in query.recentProgress for o in p.stateOperators] == [3]
    got = read_upserted(spark, f"{workdir}/table", ["assembly_accession", "gene"], ["assembly_accession", "gene", "n_hits"])
    assert sorted(map(tuple, got.collect())) == [(f"G{i}", f"gene{k}", 4) for i in range(3) for k in range(5)]
