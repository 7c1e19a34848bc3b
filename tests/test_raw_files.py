"""Raw export files, parsed by their own headers. All file contents are made up
for the tests, faulty ones included."""

import datetime as dt

import pytest

from amrscope.operators.genes import NoFeaturesError
from amrscope.plans import raw_files
from amrscope.sources.delimited_text import AST_EXPORT_COLUMNS, parse_ast_exports, parse_hit_files, read_file_contents

FILES = "file_path string, content string"
OLD = "Contig id\tStart\tStop\tStrand\tGene symbol\tElement type\tElement subtype\tMethod\t% Coverage of it\t% Identity of it"
NEW = "Subtype\tType\tElement symbol\t% Identity\t% Coverage\tMethod\tScope\tStrand\tStop\tStart\tContig id"


def export(*tests, header=tuple(AST_EXPORT_COLUMNS), end="\n"):
    return end.join(["\t".join(header), *("\t".join(t.get(h, "") for h in header) for t in tests)]) + end


def test_exports_of_several_layouts(spark):
    test = {"#BioSample": "S1", "Antibiotic": " Drug ", "Resistance phenotype": "RESISTANT", "Measurement sign": "==",
            "MIC (mg/L)": "0.5", "Testing standard": "missing", "Scientific name": "NA", "Location": "India",
            "Create date": "2022-09-18 22:29:00.844148", "Collection date": "2022-07-22", "Extra": "x"}
    wide = ("Extra", "Location", "Create date", "Collection date", *reversed(AST_EXPORT_COLUMNS))
    files = spark.createDataFrame([("a.tsv", export(test, test)), ("b.tsv", export(test, header=wide, end="\r\n") + "\r\n"),
                                   ("c.tsv", export()), ("d.tsv", export().strip())], FILES)
    rows = sorted(map(tuple, parse_ast_exports(files).collect()), key=repr)
    short = ("S1", " Drug ", "RESISTANT", None, "missing", "==", 0.5, None, None)
    when = (dt.date(2022, 7, 22), dt.datetime(2022, 9, 18, 22, 29, 0, 844148))
    assert rows == sorted([(*short, None, None, None)] * 2 + [(*short, "India", *when)], key=repr)


@pytest.mark.parametrize("content", [None, "", export(header=[h for h in AST_EXPORT_COLUMNS if h != "Antibiotic"])])
def test_export_without_a_required_column_fails(spark, content):
    files = spark.createDataFrame([("good.tsv", export()), ("bad.tsv", content)], FILES)
    with pytest.raises(Exception, match="bad.tsv lacks columns: .*Antibiotic"):
        parse_ast_exports(files).count()


def test_hit_files_keep_genomes_without_hits(spark):
    files = [("x/G1.1.tsv", f"{OLD}\nc1\t5\t9\t+\t blaX \tAMR\tAMR\tEXACT\t100\t99.5\nc1\t7\n\n"), ("x/G2.1.tsv", ""), ("G3.1.tsv", OLD),
             ("x/G4.1.tsv", "error: no space left\nmore\n"), ("G5.1.tsv", f"{NEW}\r\nPOINT\tAMR\tgyrA\t90\t80\tP\tcore\t-\t4\tNA\tc2\r\n"),
             ("x/G6.1.tsv.tmp", OLD), ("x/finder_run_report_p0.tsv", "accession\tstatus\nG1.1\tdone\n"), ("x/G7.1.tsv", None)]
    rows = sorted(map(tuple, parse_hit_files(spark.createDataFrame(files, FILES)).collect()), key=repr)
    nothing = (None,) * 13
    assert rows == sorted([
        ("G1.1", "c1", 5, 9, "+", " blaX ", "AMR", "AMR", None, None, None, "EXACT", 100.0, 99.5),
        ("G1.1", "c1", 7, *(None,) * 11), ("G2.1", *nothing), ("G3.1", *nothing), ("G4.1", *nothing), ("G7.1", *nothing),
        ("G5.1", "c2", None, 4, "-", None, None, None, "gyrA", "AMR", "POINT", "P", 80.0, 90.0)], key=repr)


def test_files_of_a_folder(spark, workdir):
    with open(f"{workdir}/G1.1.tsv", "w", encoding="utf-8") as out:
        out.write(f"{OLD}\nc1\t5\t9\t+\tblaÄ\tAMR\tAMR\tEXACT\t100\t99.5\n")
    rows = parse_hit_files(read_file_contents(spark, workdir)).collect()
    assert [(r.assembly_accession, r.gene_symbol) for r in rows] == [("G1.1", "blaÄ")]


@pytest.fixture
def raw_tables(spark, workdir):
    """Six genomes: R, S, first drug decides, no finder file, no test, no hits."""
    def tested(sample, drug, phenotype, **changed):
        return {"#BioSample": sample, "Antibiotic": drug, "Resistance phenotype": phenotype, "Testing standard": "CLSI",
                "Scientific name": "Escheria colina", "Isolation type": "clinical"} | changed

    tests = [tested("S1", "amika", "resistant"), tested("S2", "amika", "susceptible"), tested("S3", "tobra", "susceptible"),
             tested("S3", "amika", "intermediate"), tested("S4", "amika", "resistant"), tested("S6", "tobra", "Susceptible "),
             tested("S5", "amika", "resistant", **{"Scientific name": "Shigellia sonneta"}), tested("S5", "other", "resistant")]
    gene = lambda *names: "\n".join([OLD, *(f"c\t1\t2\t+\t{n}\tAMR\tAMR\tX\t1\t1" for n in names)])
    tables = {
        "ast_exports": ([("a", export(*tests[:4])), ("b", export(*tests[3:]))], FILES),
        "finder_files": ([("G1.1.tsv", gene("blaA", "blaA", "aac-1", "all")), ("G2.1.tsv", gene("blaA", "all")), ("G3.1.tsv", gene("all")),
                          ("G5.1.tsv", gene("blaB", "all")), ("G6.1.tsv", "")], FILES),
        "drug_classes": ([("amika", "aminoglycoside"), ("tobra", "aminoglycoside"), ("other", "else")], "antibiotic string, antibiotic_class string"),
        "assembly_links": ([(f"S{i}", f"G{i}.1", dt.datetime(2022, 1, 1)) for i in range(1, 7)],
                           "biosample string, assembly_accession string, fetched_at timestamp_ntz")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/in/{name}.parquet")
    return f"{workdir}/in"


def test_features_from_raw_files(spark, raw_tables, workdir):
    got = {r.assembly_accession: (r.features, r.y) for r in
           raw_files.features_from_raw_files(spark, raw_tables, hi=0.79, out_dir=f"{workdir}/out").collect()}
    want = {"G1.1": (["aac_1", "blaA"], 1), "G2.1": (["blaA"], 0), "G3.1": ([], 1), "G6.1": ([], 0)}
    assert got == want
    unmatched = {(r.assembly_accession, r.side) for r in spark.read.parquet(f"{workdir}/out/unmatched").collect()}
    assert unmatched == {("G4.1", "labels_only"), ("G5.1", "features_only")}
    assert {tuple(r) for r in spark.read.parquet(f"{workdir}/out/y").collect()} == {(g, y) for g, (_, y) in want.items()}
    assert spark.read.parquet(f"{workdir}/out/X").count() == 3
    everyone = raw_files.features_from_raw_files(spark, raw_tables, hi=0.79, keep_unlabelled=True, out_dir=f"{workdir}/all")
    assert {r.assembly_accession: (r.features, r.y) for r in everyone.collect()} == want | {"G5.1": (["blaB"], None)}


def test_other_label_column_and_bounds(spark, raw_tables, workdir):
    got = raw_files.features_from_raw_files(spark, raw_tables, label_column="resistance_phenotype", positive="resistant",
                                            negative="susceptible", out_dir=f"{workdir}/out")
    assert {r.assembly_accession: r.y for r in got.collect()} == {"G1.1": 1, "G2.1": 0, "G6.1": 0}
    with pytest.raises(NoFeaturesError):
        raw_files.features_from_raw_files(spark, raw_tables, lo=0.97, out_dir=f"{workdir}/none")
