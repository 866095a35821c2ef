"""Boilerplate in several languages and menus; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from ledgerlake.llm.line_rules import clean_lines, line_fault, menu_lines
from tests.llm.rows import documents, prose


@pytest.mark.parametrize(
    "line",
    [
        "© 2020 Muster GmbH. Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Voir nos conditions d’utilisation",
        "Politique de confidentialité et SOUS LICENCE libre",
        "Todos los derechos reservados",
        "Lea la POLÍTICA DE PRIVACIDAD",
        "All rights reserved.",
    ],
)
def test_notices_of_four_languages(line):
    assert line_fault(line, len(line.split())) == "boilerplate"
    assert line_fault(line + " so" * 20, len(line.split()) + 20) is None


def test_menus_are_runs_of_short_open_lines():
    lines = ["Home", "", "About us", "Contact", "He came home.", "Title", "One more", "It ends here.", "a", "b", "c"]
    assert menu_lines(lines, [len(x.split()) for x in lines]) == {0, 2, 3, 8, 9, 10}
    assert menu_lines(["No.", "Yes!", "Why?", "Well,"], [1] * 4) == set()
    assert menu_lines([], []) == set()


def test_menus_go_and_documents_of_menus_are_rejected(spark):
    words = " ".join(prose(random.Random(5), 80)) + "."
    menu = "\n".join(f"Entry {i}" for i in range(60))
    found = {r.doc_id: r for r in clean_lines(documents(spark, [f"Start\nNews\nShop\n{words}", menu, words, None, ""])).collect()}
    assert found[0].kept and found[0].text == words and found[0].lost_chars == 13
    assert not found[1].kept and found[1].text == ""
    assert found[2].kept and found[2].text == words
    assert not found[3].kept and not found[4].kept
    assert clean_lines(documents(spark, [])).count() == 0
