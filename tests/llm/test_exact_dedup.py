"""Tests for exact deduplication against the reference SQL and hand-computed duplicate groups."""

import pytest
from pyspark.sql import functions as F

from reelrank.llm import queries, queries_sql
from reelrank.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    runs_python,
    with_conflicting_columns,
)
from tests.support import (
    TINY_LIMITS,
    assert_matches_sql,
    assert_rows,
    override_limits,
    collect_sorted_rows,
)


def test_job_matches_reference_sql(spark, data_dir):
    result = queries.exact_copies(spark, data_dir / "sf0.01")
    assert not runs_python(result)
    assert_matches_sql(result, queries_sql.EXACT_COPIES, data_dir / "sf0.01")


def test_ignores_only_ascii_whitespace_and_keeps_longest_text(spark, tmp_path):
    rows = [
        (1, "ab"),
        (2, "a\vb"),
        (3, "a b"),
        (4, "a b"),
        (5, None),
        (6, "\f"),
        (7, "éé"),
        (8, "AB"),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.exact_copies(spark, tmp_path)
    assert [row[1] for row in collect_sorted_rows(result, "doc_id", "keep_id")] == [
        2,
        2,
        2,
        4,
        6,
        6,
        7,
        8,
    ]
    assert_matches_sql(result, queries_sql.EXACT_COPIES, tmp_path)


@pytest.mark.parametrize("plans", [{}, TINY_LIMITS], ids=["small", "large"])
@pytest.mark.parametrize(
    "hasher",
    [md5_bytes, lambda content: F.unhex(F.left(F.md5(content), F.lit(1)))],
    ids=["md5", "weak"],
)
def test_hash_collisions_are_resolved_by_comparing_bytes(spark, hasher, plans):
    rows = (
        make_edge_case_rows()
        + [(number, prose(number % 25, 6)) for number in range(60)]
        + [(n, "hot") for n in range(60, 100)]
    )
    expected = []
    for row_index, (doc_id, text) in enumerate(rows):
        group = sorted(
            (i is None, i, other_index)
            for other_index, (i, t) in enumerate(rows)
            if (t or "") == (text or "")
        )
        expected.append((doc_id, group[0][1], len(group), group[0][2] == row_index))
    with override_limits(spark, **plans):
        assert_rows(
            find_exact_duplicates(
                with_conflicting_columns(make_documents(spark, rows)), hasher=hasher
            ),
            expected,
        )


@pytest.mark.parametrize("plans", [{}, {"broadcast_bytes": 10}], ids=["small", "large"])
def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark, plans):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(make_documents(spark, rows))
    with override_limits(spark, **plans):
        deduplicated_df = drop_exact_duplicates(docs)
        assert deduplicated_df.columns == docs.columns
        assert_rows(deduplicated_df.select("doc_id", "text"), rows[2:9] + rows[10:12])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_exact_duplicates(make_documents(spark, [])))
        == collect_sorted_rows(drop_exact_duplicates(make_documents(spark, [])))
        == []
    )
