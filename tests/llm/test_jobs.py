"""Tests for the corpus jobs and pipeline on the sample tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from featureloom.llm import jobs, jobs_sql
from featureloom.llm.frames import materialize_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.cut_repeated_passages, jobs_sql.REPEATED_PASSAGES),
        (jobs.group_near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["repeats", "near duplicates"],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        actual = job(spark, corpus_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize(
    ("job", "label"), [(jobs.score_quality, "quality"), (jobs.score_toxicity, "toxic")]
)
def test_held_out_accuracy(spark, data_root, job, label):
    data_dir = str(data_root / "sf0.1")
    rows = (
        job(spark, data_dir)
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.predicted == row[label] for row in rows if row.held_out]) > 0.98


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    checked_df = jobs.apply_quality_rules(spark, data_dir).filter("NOT base_failed")
    by_quality = checked_df.join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    ).groupBy("quality")
    pass_rates = dict(by_quality.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_neighbour_search_has_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = jobs.read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    expected = {
        (query_id, neighbour_id)
        for query_id in range(0, len(vectors), jobs.QUERY_ID_STEP)
        for neighbour_id in np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1)
        )[1:11]
    }
    actual = set(
        jobs.search_neighbours(spark, data_dir).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_extracts_full_article_text(spark, corpus_dir):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|b|br)>",
            re.search("<article>(.*)</article>", page_html, re.S)[1],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = jobs.read_table(spark, corpus_dir, "pages").collect()
    articles = [
        (page.page_id, page.url, extract_article_text(page.html)) for page in pages
    ]
    assert_same_rows(
        jobs.extract_articles(spark, corpus_dir), [(*r, len(r[2])) for r in articles]
    )


def test_default_mix_allocates_full_word_budget(spark, corpus_dir):
    texts = dict(
        jobs.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = jobs.mix_sources(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(d, len(words_of(t))) for d, t in texts.items()]
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert targets["src0"] == pytest.approx(targets["src1"] / 2) == targets["src10"] / 3
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_each_stage_transforms_corpus_and_pipeline_packs_result(spark, corpus_dir):
    stage_dfs = [jobs.read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize_frame(stage(spark, stage_dfs[-1], corpus_dir)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    raw, cleaned, deduplicated, trimmed, mixed = (df.collect() for df in stage_dfs)
    assert len(raw) > len(cleaned) > len(deduplicated) == len(trimmed) > 0.7 * len(raw)
    assert set(raw) > set(cleaned) > set(deduplicated) and set(trimmed) > set(mixed)
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    assert sum(row.n_chars for row in trimmed) == sum(len(row.text) for row in trimmed)
    assert sum(row.n_chars for row in trimmed) < sum(
        row.n_chars for row in deduplicated
    )

    first_chunks = corpus_pipeline.run(spark, corpus_dir).filter("start = 0").collect()
    assert Counter(row.doc_id for row in first_chunks) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    ("rows", "counts"),
    [
        ([], [0] * 5),
        (
            [*enumerate(EDGE_CASE_TEXTS, -20), (None, "a"), (-1, "b"), (-1, "b")],
            [10, 9, 9, 5, 5],
        ),
    ],
    ids=["empty", "odd"],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus_dir, rows, counts):
    docs = with_conflicting_columns(documents(spark, rows))
    for (_, stage), expected_count in zip(corpus_pipeline.STAGES, counts, strict=True):
        docs = materialize_frame(stage(spark, docs, corpus_dir))
        assert docs.count() == expected_count
