import random
from collections import Counter

import pytest

import corpus_pipeline
from factvintage.llm.lines import hash_lines, remove_repeated_lines, winnow
from factvintage.llm.queries import repeated_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_row_counts, rank, table, words


def brute_force_line_dedup(rows, min_lines, min_chars):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (n, content)
            for n, line in enumerate(lines)
            if (content := line.strip(" \t\r"))
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + 8, len(non_blank)) + 1):
                line_numbers, run = zip(*non_blank[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(run)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results[doc_id, text] = None if text is None else deduped_text
    return Counter((doc_id, results[doc_id, text]) for doc_id, text in rows)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 100), (4, 10**6), (1, 100)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    pool = [
        "",
        " \r",
        *(" ".join(words(rng, size)) for size in (1, 1, 1, 2, 3, 9, 12, 12, 30)),
    ]
    pool.append(f"  {pool[3]}\r")
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join(words(rng, 20_000, 40)),
        *["menu\nhome\nabout\nend"] * 250,
    ]
    texts += [
        "\n".join(rng.choices([*pool, f"own {n}"], k=rng.randrange(12)))
        for n in range(200)
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *enumerate(texts[:9]),
        (None, "new\nmenu\nhome\nabout\nend"),
    ]
    result_df = remove_repeated_lines(table(spark, rows), min_lines, min_chars)
    assert collect_row_counts(result_df, "doc_id", "text") == brute_force_line_dedup(
        rows, min_lines, min_chars
    )


def test_removes_repeated_run_when_its_lines_first_occur_separately(spark):
    texts = ["a\nx\nb\ny\nc", "a\nb\nc", "top\na\n\nb\nc\nx", "z\nz\nz\nz\nz"]
    actual = (
        remove_repeated_lines(table(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [texts[0], texts[1], "top\nx", "z"]
    assert (actual[2].n_lines, actual[2].removed_lines, actual[2].removed) == (
        6,
        [1, 2, 3, 4],
        "extra",
    )


def test_removes_blanks_between_long_lines_only_within_repeated_run(spark):
    a, b, c = (letter * 100 for letter in "abc")
    texts = [f"{a}\n{b}\n{c}", f"x\n{a}\n\n{b}\n\n{c}\ny", f"v\n{c}\n\n{a}\nw"]
    actual = (
        remove_repeated_lines(table(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [texts[0], "x\ny", "v\n\nw"]


def test_query_and_pipeline_keep_only_first_occurrence_of_isolated_short_line(
    spark, tmp_path
):
    texts = [f"Home\nstory {n}\nAll rights reserved.\nend {n}" for n in range(250)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [texts[0], *(f"story {n}\nend {n}" for n in range(1, 250))]
    pipeline_df = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    for result_df in (repeated_lines(spark, str(tmp_path)), pipeline_df):
        assert [row.text for row in result_df.orderBy("doc_id").collect()] == expected


def test_winnowing_covers_every_window_and_selects_about_half_the_lines(spark):
    docs = table(spark, [(1, "\n".join(map(str, range(1000))))])
    positions = sorted(row.place for row in winnow(hash_lines(docs), 3, 100).collect())
    assert max(b - a for a, b in zip([-1, *positions], [*positions, 1000])) <= 3
    assert 450 < len(positions) < 550


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []
