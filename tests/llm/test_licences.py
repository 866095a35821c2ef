"""Licence phrases and notices in built texts."""

from __future__ import annotations

import re

import pytest

from ledgerlake.llm import licences, queries
from ledgerlake.llm.licence_texts import NOTICES
from tests.llm.tables import corpus, rows, write_tables

MIT = next(text for label, text, _ in NOTICES if label == "mit")


def test_labels_and_places(spark, tmp_path):
    texts = [
        "Released under the MIT License. mit-license; MIT\n\nLICENSE",
        "GNU General Public License and the Apache license, mit licenses, summit license, mit no license",
        None,
        "",
        "Some code.\n/* " + MIT.replace(" ", "\n * ").upper() + " */ end",
        "This text is licensed under CC BY-NC 4.0. Enjoy!",
        "This text is licensed under CC BY 4.0. And cc by nc. Licensed under the agreement by 4 people.",
        MIT.replace("without restriction", "with restrictions"),
        MIT.replace("sublicense", "rent"),
        "mit",
        "license. " + "long " * 60_000 + "apache license",
    ]
    folder = write_tables(spark, str(tmp_path), documents=corpus(texts))
    found = {r.doc_id: r for r in queries.licence_labels(spark, folder).collect()}
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for _, r in sorted(found.items())] == [
        (3, 3, 7, "mit"),
        (2, 1, 6, "apache,gpl"),
        *[(0, None, None, "")] * 8,
        (1, 60_001, 60_001, "apache"),
    ]
    labels = ["mit", "apache,gpl", "", "", "mit", "cc-by-nc", "cc-by", "", "mit", "", "apache"]
    assert [r.labels for _, r in sorted(found.items())] == labels
    assert all((r.score > 0.8) == bool(r.labels) and 0 <= r.score <= 1 for r in found.values())
    assert found[4].score == 1 > found[8].score
    assert [found[i].n_words for i in (0, 2, 3, 9)] == [9, 0, 0, 1]


@pytest.mark.parametrize("label, text", [(label, text) for label, text, _ in NOTICES])
def test_every_notice_is_found_in_running_text(spark, label, text):
    docs = spark.createDataFrame([(1, f"An intro, by the way. {text} And 4 more words."), (2, " ".join(reversed(text.split())))], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert (label, 5, 1.0) in [(n.label, n.word, n.share) for n in found[1].notices]
    assert {n.label for n in found[1].notices} == {label} and not found[2].notices


def test_no_documents(spark, tmp_path):
    assert rows(queries.licence_labels(spark, write_tables(spark, str(tmp_path)))) == []


def test_notice_without_its_mandatory_phrase_is_refused(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    with pytest.raises(ValueError, match="mandatory"):
        licences.scan_licences(docs, notices=[("x", "some words", ["other words"])])
    assert re.fullmatch(r"[ -~]+", MIT)  # notices are ASCII, as the index expects
