from collections import Counter

import corpus_pipeline
from loanloom.llm.workspace import Workspace
from tests.llm.corpora import make_documents, random_text, with_clashing_columns

# Two synthetic languages, distinguished by their alphabets.
ALPHABETS = ("abcdefghijkl", "mnopqrstuvwx")


def clean_text(seed):
    return random_text(seed, 60, ALPHABETS[seed % 2])


def test_each_stage_removes_only_expected_content(spark):
    texts = [clean_text(i) + "\nsubscribe now" * (i < 10) for i in range(80)]
    rows = [
        (i, text, f"l{i % 2}", "big" if i < 60 else None)
        for i, text in enumerate(texts)
    ]
    rows += [
        (100, None, "l0", "big"),
        (101, "", None, None),
        (102, "12345 !!!", "l1", "big"),
        (103, clean_text(70) + " abc", "l0", None),
        rows[71],
        (None, clean_text(200), None, None),
        (104, random_text(3, 30_000, ALPHABETS[0]), "l0", "long"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    rows_by_stage = {}
    with Workspace(spark, "test") as workspace:
        for name, stage in corpus_pipeline.STAGES:
            input_columns, docs = docs.columns, workspace.store(stage(spark, docs, ""))
            assert name == "packing" or docs.columns == input_columns
            rows_by_stage[name] = docs.collect()
    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }

    assert (
        ids["language_id"]
        == ids["line_dedup"]
        == Counter([*range(80), 71, 103, 104, None])
    )
    first_doc = next(row for row in rows_by_stage["line_dedup"] if row.doc_id == 0)
    assert (first_doc.text, first_doc.n_chars) == (clean_text(0), len(clean_text(0)))
    assert ids["jaccard_join"] == Counter([*range(80), 104, None])
    assert ids["source_mixing"] <= ids["jaccard_join"]
    assert ids["source_mixing"].keys() >= {*range(60, 80), None}
    assert ids["packing"].keys() == ids["source_mixing"].keys()


def test_keeps_one_intact_document_per_large_duplicate_group(spark):
    first_line = clean_text(100)
    second_line = clean_text(102)
    texts = [clean_text(i) for i in range(20)] + [
        f"{clean_text(101)}\n{clean_text(103)}"
    ] * 20
    texts += [f"{i} {first_line}\n{second_line}" for i in range(10)]
    texts += [f"{first_line}\n{second_line} {i}" for i in range(10)]
    languages = [i % 2 for i in range(20)] + [1] * 20 + [0] * 20
    rows = [
        (i, f"{text}\nsubscribe now", f"l{languages[i]}", "web")
        for i, text in enumerate(texts)
    ]
    docs = make_documents(spark, rows)
    with Workspace(spark, "test") as workspace:
        for _, stage in corpus_pipeline.STAGES[:3]:
            docs = workspace.store(stage(spark, docs, ""))
        deduplicated = docs.select("doc_id", "text").orderBy("doc_id").collect()
    assert deduplicated == [(i, texts[i]) for i in (*range(21), 40)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
