from pyspark.sql import functions as F

from loanloom.llm import queries
from loanloom.llm.line_dedup import (
    extract_host,
    remove_boilerplate,
    strip_boilerplate,
    strip_boilerplate_before_dedup,
)
from loanloom.llm.workspace import Workspace
from loanloom.queries.definitions import render_sql_definition
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    make_documents,
    random_text,
    uses_python_udf,
    to_sorted_tuples,
    with_clashing_columns,
)


def test_query_matches_reference_sql(spark, data_dir, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    cleaned = queries.text_without_boilerplate(spark, data_dir)
    expected = run_sql(
        render_sql_definition("text_without_boilerplate", queries.SQL_FOLDER), data_dir
    )
    assert sum(expected["n_lines_dropped"].to_pylist()) > 100
    assert_same_rows(cleaned.toArrow(), expected)
    assert not uses_python_udf(cleaned)


def test_line_frequency_threshold_is_applied_per_host(spark):
    rows = [
        (i, f"Menu\nstory {i}", None, f"https://WWW.small.example/{i}")
        for i in range(3)
    ]
    rows += [(3, "story 3", None, "http://small.example")]
    rows += [
        (10 + i, "Menu" if i < 3 else "", None, "https://big.example/")
        for i in range(6)
    ]
    cleaned = remove_boilerplate(
        make_documents(spark, rows), extract_host("source"), max_ratio=0.5
    )
    texts = dict(cleaned.select("doc_id", "text").collect())
    assert [texts[i] for i in range(4)] == [f"story {i}" for i in range(4)]
    assert texts[10] == "Menu"


def test_removes_only_boilerplate_from_edge_case_rows(spark):
    body = "\n".join(f"line {i}" for i in range(50_000))
    rows = [
        (1, "ad\n\nown\n  ad \r\nad"),
        (2, "ad"),
        (2, "ad"),
        (None, "echo\necho\necho\n\nad"),
        (3, None),
        (4, ""),
        (5, body.replace("\n", "\nad\n")),
        (1, "same id\n"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    cleaned = remove_boilerplate(docs)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_lines_dropped"]
    assert to_sorted_tuples(
        cleaned.select("doc_id", "text", "n_lines_dropped").collect()
    ) == to_sorted_tuples(
        [
            (1, "\nown", 3),
            (2, "", 1),
            (2, "", 1),
            (None, "echo\necho\necho\n", 1),
            (3, None, 0),
            (4, "", 0),
            (5, body, 49_999),
            (1, "same id\n", 0),
        ]
    )
    stripped = strip_boilerplate(docs)
    assert stripped.columns == docs.columns
    assert stripped.filter(F.col("doc_id") == 2).isEmpty() and stripped.count() == 6


def test_duplicate_documents_are_counted_once(spark):
    bodies = ["often\ncopied"] * 400 + ["first", "second"]
    rows = [(i, f"Menu\n{body}") for i, body in enumerate(bodies)]
    cleaned = remove_boilerplate(make_documents(spark, rows)).orderBy("doc_id")
    assert [row.text for row in cleaned.collect()] == bodies


def test_strip_before_dedup_preserves_boilerplate_only_documents(spark):
    rows = [
        (None, text)
        for text in ("Menu\nfirst", "Menu\nsecond", "Menu", "Menu", "", None)
    ]
    stripped = (
        strip_boilerplate_before_dedup(make_documents(spark, rows))
        .select("text")
        .collect()
    )
    assert to_sorted_tuples(stripped) == to_sorted_tuples(
        zip(["first", "second", "Menu", "Menu", "", None])
    )


def test_strip_before_dedup_preserves_near_duplicates_without_python_udfs(
    spark, monkeypatch
):
    original_store, udf_flags = Workspace.store, []

    def spy_store(self, df):
        udf_flags.append(uses_python_udf(df))
        return original_store(self, df)

    monkeypatch.setattr(Workspace, "store", spy_store)
    texts = [f"{random_text(1, 60)}\nedit {i}" for i in range(4)] + [
        random_text(2, 9),
        random_text(3, 9),
    ]
    docs = make_documents(spark, [(i, f"Menu\n{text}") for i, text in enumerate(texts)])
    stripped = strip_boilerplate_before_dedup(docs).orderBy("doc_id")
    assert [row.text for row in stripped.collect()] == texts
    assert udf_flags and not any(udf_flags) and not uses_python_udf(stripped)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents(spark, [])).count() == 0
