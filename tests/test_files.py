"""Readers and writers of exported files, on small files the tests write."""

import os

from amrscope.operators import genes, tracking
from amrscope.sources import files

OLD_HEADER = ["Protein identifier", "Contig id", "Start", "Stop", "Strand", "Gene symbol", "Sequence name",
              "Scope", "Element type", "Element subtype", "Class", "Subclass", "Method",
              "% Coverage of reference sequence", "% Identity to reference sequence"]
NEW_HEADER = ["Protein id", "Contig id", "Start", "Stop", "Strand", "Element symbol", "Element name",
              "Scope", "Type", "Subtype", "Class", "Subclass", "Method",
              "% Coverage of reference sequence", "% Identity to reference sequence"]


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def _row(gene, etype, contig="c1", start="10"):
    return "\t".join(["NA", contig, start, "900", "+", gene, "name", "core", etype, etype, "CLS", "SUB",
                      "EXACTX", "100.00", "99.50"])


def test_gene_hit_files_of_both_layouts(spark, workdir):
    folder = os.path.join(workdir, "hits")
    # made-up finder outputs: two layouts, a repeated hit, an empty and a header-only file
    _write(f"{folder}/GCQ_000000001.1.tsv", ["\t".join(OLD_HEADER), _row("aac(6')-Ib", "AMR"),
                                             _row("aac(6')-Ib", "AMR"), _row("fosX", "STRESS")])
    _write(f"{folder}/GCQ_000000002.1.tsv", ["\t".join(NEW_HEADER), _row("blaEQC‐like ", "AMR", "c9", "5")])
    _write(f"{folder}/GCQ_000000003.1.tsv", ["\t".join(OLD_HEADER)])
    _write(f"{folder}/GCQ_000000004.1.tsv", [])
    _write(f"{folder}/run_report.tsv", ["accession\tstatus", "GCQ_000000001.1\tdone"])
    hits, listing = files.read_gene_hit_files(spark, folder)
    rows = sorted(hits.collect(), key=lambda r: (r.assembly_accession, r.contig_id))
    assert [r.assembly_accession for r in rows] == ["GCQ_000000001.1"] * 3 + ["GCQ_000000002.1"]
    old, new = rows[0], rows[3]
    assert old.gene_symbol == "aac(6')-Ib" and old.element_type == "AMR" and old.element_symbol is None
    assert new.element_symbol == "blaEQC‐like " and new.type == "AMR" and new.gene_symbol is None
    assert new.start == 5 and new.pct_identity == 99.5
    # the zero-byte file is not listed; its genome is known from the run report
    assert sorted(r.assembly_accession for r in listing.collect()) == [
        "GCQ_000000001.1", "GCQ_000000002.1", "GCQ_000000003.1"]
    pairs = {(r.assembly_accession, r.gene) for r in genes.presence_pairs(hits).collect()}
    assert pairs == {("GCQ_000000001.1", "aac_6_Ib"), ("GCQ_000000002.1", "blaEQC_like")}


def test_request_lists_keep_line_numbers(spark, workdir):
    folder = os.path.join(workdir, "lists")
    # made-up request lists with blanks, comments, tabs and repeats
    _write(f"{folder}/batch_a.txt", ["# first batch", "GCQ_000000001.1", "  GCQ_000000002.1\t", "",
                                     "GCQ_000000001.1"])
    _write(f"{folder}/batch_b.txt", ["GCQ_000000003.1"])
    lines = files.read_id_lists(spark, folder)
    got = sorted((r.list_name, r.line_no, r.line_text) for r in lines.collect())
    assert got[:5] == [("batch_a", 1, "# first batch"), ("batch_a", 2, "GCQ_000000001.1"),
                       ("batch_a", 3, "  GCQ_000000002.1\t"), ("batch_a", 4, ""),
                       ("batch_a", 5, "GCQ_000000001.1")]
    assert got[5] == ("batch_b", 1, "GCQ_000000003.1")
    accs = {r.assembly_accession for r in tracking.requested_accessions(lines).collect()}
    assert accs == {"GCQ_000000001.1", "GCQ_000000002.1", "GCQ_000000003.1"}


def test_feature_files_round_trip(spark, workdir):
    # made-up feature table; two genes differ only by case, one genome carries nothing
    matrix = spark.createDataFrame(
        [("GCQ_1", ["blaA", "sul1"], 1), ("GCQ_2", [], 0), ("GCQ_3", ["BLAA", "blaA"], 0)],
        "assembly_accession string, features array<string>, y int")
    vocab = ["BLAA", "blaA", "sul1"]
    for x_name, y_name in (("X.tsv", "y.csv"), ("X.csv", "y.txt")):
        x_path, y_path = os.path.join(workdir, x_name), os.path.join(workdir, y_name)
        files.write_feature_files(matrix, vocab, x_path, y_path)
        back = files.read_feature_files(spark, x_path, y_path)
        got = sorted((r.assembly_accession, tuple(r.features), r.y) for r in back.collect())
        assert got == [("GCQ_1", ("blaA", "sul1"), 1), ("GCQ_2", (), 0), ("GCQ_3", ("BLAA", "blaA"), 0)]


def test_genome_listing_skips_empty_files(spark, workdir):
    folder = os.path.join(workdir, "genomes")
    _write(f"{folder}/GCQ_000000001.1.fna", [">contig1", "ACGT"])
    _write(f"{folder}/GCQ_000000002.1.fna", [])
    got = files.list_genome_files(spark, folder).collect()
    assert [(r.assembly_accession, r.fasta_bytes) for r in got] == [("GCQ_000000001.1", 14)]


def test_ast_export_columns(spark, workdir):
    path = os.path.join(workdir, "ast.tsv")
    header = ["#BioSample", "Antibiotic", "Resistance phenotype", "Isolation type", "Testing standard",
              "Measurement sign", "MIC (mg/L)", "Scientific name", "Extra"]
    # made-up susceptibility rows
    _write(path, ["\t".join(header), "\t".join(["SAMQ1", "tobraxin", "Resistant", "clinical", "CLSI", "==",
                                                "8", "Genus species", "x"]),
                  "\t".join(["SAMQ2", "tobraxin", "", "clinical", "CLSI", "<=", "bad", "Genus", "y"])])
    rows = files.read_ast_export(spark, path).collect()
    assert rows[0].biosample == "SAMQ1" and rows[0].mic_mg_l == 8.0
    assert rows[1].mic_mg_l is None
    assert len(rows[0]) == 8
