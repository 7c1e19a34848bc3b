"""Jobs on genes and genomes beside each other: clones, genes that lie together,
and genes that go with resistance within species."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrscope.functions.text import species_of
from amrscope.operators.genes import named_hits, resistance_hits
from amrscope.operators.joins import assembly_links
from amrscope.operators.labels import R
from amrscope.operators.splits import genome_attribute, group_split
from amrscope.plans.cohort import drop_conflicts, encode_labels
from amrscope.plans.genomes import gene_prevalence, presence_pairs, searched_genomes
from amrscope.session import output_path
from amrscope.sources.tables import read_table, written

KEY = "assembly_accession"
