"""Compare SQL-expressible corpus queries with their DuckDB reference SQL. Edge-case rows are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recfunnel.llm import queries, queries_sql
from tests.llm.rows import EDGE_CASE_TEXTS, mutate_text, prose
from tests.support import assert_same_table, run_sql

REFERENCE_SQL = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS,
    queries.near_duplicate_components: queries_sql.JACCARD_COMPONENTS,
    queries.archived_pages: queries_sql.ARCHIVED_RECORDS,
}


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    """Write a corpus of edge-case texts and return its path.

    Includes near-duplicates on both sides of the similarity threshold, duplicate rows, and benchmark items
    shorter than one window.
    """
    folder = tmp_path_factory.mktemp("odd-corpus")
    base_text = prose(1, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[mutate_text(base_text, seed, seed) for seed in range(12)],
    ]
    ids = [*range(len(texts)), 4, None]
    texts = [*texts, texts[4], base_text]
    items = {
        "item_id": [9, 10, 11, 12, None],
        "text": [base_text[:150], base_text[100:300], "One!", None, "2, 3"],
    }
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table({"page_id": ids, "url": list(map(str, ids)), "html": texts}),
        folder / "pages.parquet",
    )
    pq.write_table(pa.table(items), folder / "benchmark.parquet")
    return str(folder)


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    assert_same_table(
        query(spark, folder).toArrow(), run_sql(folder, REFERENCE_SQL[query])
    )
