"""Tests for the built-in queries and the corpus pipeline."""

import html
import random
import re
from collections import Counter

from pyspark.sql.functions import col, regexp_replace

import corpus_pipeline
from factvintage.llm import queries
from factvintage.llm.tables import materialize
from factvintage.llm.urls import extract_host_and_path
from factvintage.llm.wrappers import extract_main_text
from tests.llm.corpus import collect_row_counts, table
from tests.llm.test_language import generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def extract_article_text(page_html):
    article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, sample_dir)
        .join(docs, "doc_id")
        .filter("held_out")
    )
    match_counts = collect_row_counts(predictions_df, col("lang") == col("lang_pred"))
    assert match_counts[True,] > 0.99 * match_counts.total() > 0.25 * docs.count()


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages").collect()
    actual = {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    }
    assert actual == {page.page_id: extract_article_text(page.html) for page in pages}


def test_wrappers_extract_articles_without_semantic_markup(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages").select(
        "*", extract_host_and_path("url")[0]
    )
    pages = pages.join(pages.groupBy("host").count().filter("count >= 5"), "host")
    generic_html = regexp_replace(
        "html", "<(/?)(nav|article|footer|div)[^>]*>", "<$1div>"
    )
    actual = dict(
        extract_main_text(pages.withColumn("html", generic_html)).drop("url").collect()
    )
    assert actual == {
        page.page_id: extract_article_text(page.html) for page in pages.collect()
    }


def test_each_pipeline_stage_produces_expected_output(spark):
    rng = random.Random(13)
    boilerplate = generate_text(rng, "aa", 40)
    long_text = generate_text(rng, "bb", 30_000)
    texts = {doc_id: generate_text(rng, "aa", 80) for doc_id in range(20)}
    texts |= {
        20: f"{boilerplate}\nkaro",
        21: f"romi\n{boilerplate}",
        22: long_text,
        23: f"{long_text} akor",
    }
    texts |= {
        24: texts[0],
        25: None,
        26: "",
        27: "1 2 3",
        None: generate_text(rng, "aa", 80),
    }
    rows = [
        (n, text, *(("bb", "big") if n in (22, 23) else ("aa", None)), len(text or ""))
        for n, text in texts.items()
    ]
    results = [table(spark, [*rows, rows[1]], SCHEMA)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    docs, filtered, line_deduped, doc_deduped, mixed, packed = (
        result.collect() for result in results
    )
    assert all(result.columns == results[0].columns for result in results[:-1])

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert (count_ids(docs) - count_ids(filtered)).keys() == {25, 26, 27}
    assert {r.doc_id: r.text for r in line_deduped if r.text != texts[r.doc_id]} == {
        21: "romi",
        24: "",
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert count_ids(line_deduped) - count_ids(doc_deduped) == {1: 1, 23: 1}
    assert count_ids(mixed) == {
        n: 1 if n == 22 else 3 for n in count_ids(doc_deduped) if n != 24
    }
    assert count_ids(chunk for chunk in packed if chunk.start == 0) == count_ids(mixed)


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
