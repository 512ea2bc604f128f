import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from loanloom.llm import queries
from loanloom.llm.license_templates import TEMPLATES, LicenseTemplate
from loanloom.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_documents,
    physical_plan,
    random_text,
    uses_python_udf,
    with_clashing_columns,
)


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def brute_force_best_match(text, min_dice):
    """Find the best match by scoring every passage against every template, without pruning."""
    separators = (r"\n[^\w\n]*\n", r"\n", r"(?<=[.!?])\s+|\n")
    segments = re.split(separators[-1], text)
    spans = (
        " ".join(segments[start:end])
        for start, end in combinations(range(len(segments) + 1), 2)
    )
    passages = map(
        bigrams,
        {text, *spans, *(part for sep in separators for part in re.split(sep, text))},
    )
    templates = [(name, bigrams(template_text)) for name, template_text in TEMPLATES]
    neg_score, name = min(
        (-2 * len(passage & template) / (len(passage) + len(template)), name)
        for passage in passages
        for name, template in templates
    )
    return (name, -neg_score) if -neg_score >= min_dice else (None, None)


def perturb_text(text, rng):
    """Return a synthetic variant of a licence text with words randomly dropped or replaced."""
    rate = rng.choice([0, 0.03, 0.08, 0.15])
    return " ".join(
        w if rng.random() > rate else rng.choice(["", "zork"]) for w in text.split()
    )


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rng = random.Random(1)
    texts = [
        f"{random_text(i, 12)}.{rng.choice([' ', chr(10), 2 * chr(10)])}{perturb_text(template.text, rng)}"
        for i, template in enumerate(TEMPLATES * 2)
    ]
    scanned = scan_licenses(
        make_documents(spark, list(enumerate(texts))), min_dice=min_dice
    )
    actual = [(row.license, row.dice) for row in scanned.orderBy("doc_id").collect()]
    assert actual == [brute_force_best_match(text, min_dice) for text in texts]
    assert 0 < actual.count((None, None)) < len(actual) / 2


def embed_notice(notice, n_words):
    return "\n".join(
        [
            textwrap.fill(random_text(1, n_words)),
            notice,
            textwrap.fill(random_text(2, n_words)),
        ]
    )


def test_detects_wrapped_and_multi_paragraph_licenses_in_long_documents(spark):
    def wrap_text(text, width):
        return textwrap.fill(" ".join(text.split()), width, break_long_words=False)

    notices = [
        (name, notice)
        for name, text in TEMPLATES
        for notice in (
            wrap_text(text, 72),
            wrap_text(text, 20).replace("\n", "\r\n * "),
            "\n\n".join(
                wrap_text(part, 72) for part in re.split(r"(?<=[a-z][.:])\s", text)
            ),
        )
    ]
    rows = [(i, embed_notice(notice, 600)) for i, (_, notice) in enumerate(notices)]
    scanned = scan_licenses(make_documents(spark, rows)).orderBy("doc_id").collect()
    assert [list(map(tuple, row.license_matches)) for row in scanned] == [
        [(name, 1.0, notice)] for name, notice in notices
    ]


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_pruned_scan_matches_brute_force_on_multiline_spans(spark, min_dice):
    rng = random.Random(2)
    texts = [
        embed_notice(
            textwrap.fill(perturb_text(template.text, rng), rng.choice([30, 72])), 30
        )
        for template in TEMPLATES
    ]
    scanned = scan_licenses(
        make_documents(spark, list(enumerate(texts))), min_dice=min_dice
    )
    actual = [(row.license, row.dice) for row in scanned.orderBy("doc_id").collect()]
    assert actual == [brute_force_best_match(text, min_dice) for text in texts]


def test_match_can_span_many_lines_and_contain_another_notice(spark):
    bsd_text = next(text for name, text in TEMPLATES if name == "BSD-2-Clause")
    inserts = ("la la\n" * 5_000, "All rights reserved.\n" * 300)
    rows = [
        (
            i,
            embed_notice(
                bsd_text.replace("THIS SOFTWARE IS", f"{insert}THIS SOFTWARE IS"), 600
            ),
        )
        for i, insert in enumerate(inserts)
    ]
    scanned = scan_licenses(make_documents(spark, rows)).orderBy("doc_id").collect()
    assert [[match.license for match in row.license_matches] for row in scanned] == [
        ["BSD-2-Clause"],
        ["Proprietary", "BSD-2-Clause"],
    ]


def test_handles_edge_case_rows_and_embedded_notices(spark):
    mit_text = next(text for name, text in TEMPLATES if name == "MIT")
    header = textwrap.indent(
        f"Copyright Nobody\n\n{textwrap.fill(mit_text, 50)}\n", " * ", bool
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "We license nothing. Rights are discussed under the table."),
        (4, f"/*\n{header} */\nint main() {{}}"),
        (5, f"{random_text(1, 100_000)}. ALL   rights reserved!"),
        (None, "Released under the MIT License. Licensed under CC BY-NC 4.0."),
        (2, ""),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    scanned = scan_licenses(docs)
    assert scanned.columns == [*docs.columns, "dice", "license_matches"]
    actual = scanned.collect()
    assert [row.license for row in actual] == [
        None,
        None,
        None,
        "MIT",
        "Proprietary",
        "CC-BY-NC-4.0",
        None,
    ]
    assert actual[0].license_matches == []
    assert [match.license for match in actual[5].license_matches] == [
        "CC-BY-NC-4.0",
        "MIT",
    ]
    assert scan_licenses(make_documents(spark, [])).count() == 0


def test_query_detects_corpus_notices_without_python_udf_or_shuffle(spark, data_dir):
    scanned = queries.document_licenses(spark, data_dir)
    docs = queries.read_documents(spark, data_dir)
    docs_with_notices = docs.filter(
        "text RLIKE 'icensed under|eleased under the MIT|ll rights reserved'"
    )
    assert {row.doc_id for row in scanned.collect() if row.license} == {
        row.doc_id for row in docs_with_notices.collect()
    }
    assert not uses_python_udf(scanned) and "Exchange" not in physical_plan(scanned)


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents(spark, []), [LicenseTemplate("X", "word")])
