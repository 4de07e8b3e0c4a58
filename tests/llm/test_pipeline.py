"""Tests for the corpus pipeline stages and for behaviour shared by all reports."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import columns, reports
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.simhash import fingerprints
from ledgerloom.sources.scratch import materialize
from tests.compare import assert_rows_equal, physical_plan, collect_rows
from tests.llm.made_up import CLASHING_COLUMNS
from tests.llm.test_simhash import close
from tests.test_graph import reference_component_labels
from tests.test_operators import largest_partition_share

REPORTS = [
    function for name, function in vars(reports).items() if name.endswith("_report")
]
JVM_ONLY_REPORTS = [
    reports.shard_report,
    reports.mix_report,
    reports.personal_data_report,
]


def run_stages_separately(spark, corpus_dir: str) -> list:
    dfs = [Corpus(spark, corpus_dir).documents]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], corpus_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [df.toArrow().to_pandas() for df in dfs]


def test_every_stage_takes_effect(spark, corpus, library):
    _, filtered, deduplicated, redacted, mixed, encoded = run_stages_separately(
        spark, corpus
    )
    labels = spark.read.parquet(f"{corpus}/labels.parquet").toPandas()
    retention_rate = labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    assert retention_rate[0] < 0.1 and retention_rate[1] > 0.98
    simhashes = fingerprints(pa.array(filtered.text), 3).to_pylist()
    components = reference_component_labels(close(set(simhashes), 2))
    assert set(deduplicated.doc_id) == set(
        filtered.doc_id.groupby(
            [components.get(value, value) for value in simhashes]
        ).min()
    )
    assert deduplicated.text.is_unique and len(deduplicated) < len(filtered)

    joined = deduplicated.merge(redacted, on="doc_id", how="outer")
    assert (
        joined.text_x.str.contains("@").any()
        and not joined.text_y.str.contains("@").any()
    )
    assert (joined.text_x == joined.text_y)[~joined.text_x.str.contains("[0-9@]")].all()
    assert (redacted.n_chars == redacted.text.str.len()).all()

    assert set(mixed.doc_id.value_counts()) == {
        1,
        2,
        3,
    } and mixed.doc_id.nunique() < len(redacted)
    assert mixed.text.str.split().str.len().sum() == pytest.approx(
        redacted.text.str.split().str.len().sum(), rel=0.03
    )
    decoded = [
        library.decode(ids.tolist(), skip_special_tokens=False)
        for ids in encoded.token_ids
    ]
    assert sorted(zip(encoded.doc_id, decoded, strict=True)) == sorted(
        zip(mixed.doc_id, mixed.text, strict=True)
    )


def test_stages_preserve_extra_columns_on_edge_case_rows(spark, odd_corpus):
    *stage_outputs, encoded = run_stages_separately(spark, odd_corpus)
    assert len(encoded) == len(stage_outputs[-1]) > 0 and encoded.decodes_back.all()
    assert all(
        (output[name] == f"my {name}").all()
        for output in stage_outputs
        for name in CLASHING_COLUMNS
    )


@pytest.mark.parametrize(
    "job", [*REPORTS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables(spark, empty_corpus, job):
    assert collect_rows(job(spark, empty_corpus)) == []


@pytest.mark.parametrize("report", JVM_ONLY_REPORTS, ids=lambda job: job.__name__)
def test_plans_have_no_python_operators_or_cross_joins(
    spark, monkeypatch, corpus, report
):
    dataframe_class, plans = type(spark.range(0)), []
    original_write = dataframe_class.write.fget
    monkeypatch.setattr(
        dataframe_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or original_write(df)),
    )
    plans.append(physical_plan(report(spark, corpus)))
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_skew_aware_join_does_not_shuffle_hot_key(
    spark, monkeypatch, configure, as_if_large
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(columns, "_HEAVY_KEYS", 2)
    skewed_df = spark.range(3000, numPartitions=6).withColumn(
        "key", F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(1)
    )
    lookup_df = materialize(skewed_df.where("key < 2000").groupBy("key").count())
    joined_df = columns.skew_aware_join(skewed_df, lookup_df, "key", "count", "left")
    assert_rows_equal(joined_df, collect_rows(skewed_df.join(lookup_df, "key", "left")))
    assert largest_partition_share(joined_df) < 0.2
