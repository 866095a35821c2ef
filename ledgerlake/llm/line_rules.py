"""Clean documents line by line, then reject those that lose too much text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlake.llm.hashing import mix, text_slices, word_hashes

#: Phrases of notices that web pages repeat, by language; a short line with one of them is boilerplate.
BOILERPLATE = {
    "en": (
        "all rights reserved", "accept cookies", "enable javascript", "privacy policy", "terms of use",
        "sign up for our newsletter", "click here", "licensed under", "released under",
    ),
    "de": (
        "alle rechte vorbehalten", "cookies akzeptieren", "javascript aktivieren", "datenschutzerklärung",
        "nutzungsbedingungen", "newsletter abonnieren", "hier klicken", "lizenziert unter",
    ),
    "fr": (
        "tous droits réservés", "accepter les cookies", "activer javascript", "politique de confidentialité",
        "conditions d'utilisation", "abonnez-vous à notre newsletter", "cliquez ici", "sous licence",
    ),
    "es": (
        "todos los derechos reservados", "aceptar cookies", "activar javascript", "política de privacidad",
        "condiciones de uso", "suscríbete a nuestro boletín", "haz clic aquí", "bajo licencia", "bajo la licencia",
    ),
}
_NOTICE = re.compile("|".join(re.escape(phrase) for phrases in BOILERPLATE.values() for phrase in phrases), re.I)
#: A menu is at least so many lines in a row, each of at most so many words and without the end of a sentence.
MENU_LINES, MENU_WORDS = 3, 4
_OPEN_END = re.compile(r"[^\W_]\s*\Z")
_NOISE = re.compile(r"[#*$%&<>!?|]{2,}(?=\s|$)")
_SEPARATOR = re.compile(r"(?:^|\s)[|»›·•>](?=\s|$)")
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def line_fault(line: str, words: int) -> str | None:
    """The first rule that a line of ``words`` words fails, if any.

    - punctuation: a quarter of its words end in a run of symbols;
    - navigation: separators stand between fragments of at most three words;
    - boilerplate: a known notice in a line of at most 20 words, in any of the languages.
    """
    if 4 * len(_NOISE.findall(line)) >= max(words, 4):
        return "punctuation"
    if (bars := len(_SEPARATOR.findall(line))) >= 2 and words - bars <= 3 * (bars + 1):
        return "navigation"
    if words <= 20 and _NOTICE.search(unicodedata.normalize("NFC", line).replace("\u2019", "'")):
        return "boilerplate"
    return None


def _repeated(hashes: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more."""
    if len(hashes) < 4:
        return 0
    windows = mix(mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    twice = times[which] > 1
    covered = np.zeros(len(hashes), dtype=bool)
    for i in range(3):
        covered[i : i + len(twice)] |= twice
    return int(covered.sum())


def menu_lines(lines: list[str], words: list[int]) -> set[int]:
    """Places of the lines that form menus: short entries in a row, none of which ends a sentence.

    Blank lines neither count nor end a menu.
    """
    found, run = set(), []
    for i, (line, n) in enumerate(zip(lines, words)):
        if not n:
            continue
        if n <= MENU_WORDS and _OPEN_END.search(line):
            run.append(i)
            continue
        if len(run) >= MENU_LINES:
            found.update(run)
        run = []
    return found.union(run) if len(run) >= MENU_LINES else found


def _clean(text: str) -> tuple[str, int, int]:
    """The text without failing lines, the characters lost, and lines that repeat an earlier one."""
    kept, lost, seen, repeats = [], 0, set(), 0
    lines = text.split("\n")
    words = [len(line.encode().split()) for line in lines]
    menus = menu_lines(lines, words)
    for i, (line, n) in enumerate(zip(lines, words)):
        if n:
            repeats += line in seen
            seen.add(line)
        if n and (i in menus or line_fault(line, n)):
            lost += len(line)
        else:
            kept.append(line)
    return "\n".join(kept), lost, repeats


def clean_lines(docs: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """Text statistics, the cleaned text and the verdict for every document.

    Returns ``doc_id, text, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, lost_chars, kept``.  ``text`` has no line that
    fails a rule of :func:`line_fault` or belongs to a menu (:func:`menu_lines`).  A document is kept if it has at least
    50 words, at most half of them in repeated three-word windows, and the
    dropped lines held at most ``max_lost`` of its characters.  NULL or empty
    text has no words and is not kept; repeated rows are judged one by one.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_chars"]
    schema = T.StructType(
        [docs.schema["doc_id"], T.StructField("text", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in counts]
        + [T.StructField(c, T.BooleanType()) for c in ("base_failed", "kept")]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for row, data, offsets in text_slices(texts):
                hashes, first = word_hashes(data, offsets, lower=False)
                inside = np.ones(len(data), dtype=np.int64)
                inside[np.isin(data, [9, 10, 11, 12, 13, 32]) | (data & 0xC0 == 0x80)] = 0
                chars, symbols = (np.append(0, np.cumsum(x))[offsets] for x in (inside, _SYMBOL[data]))
                part = texts.slice(row, len(offsets) - 1)
                out = {c: [] for c in schema.names[1:]}
                for i, text in enumerate(part.to_pylist()):
                    rest, lost, repeats = _clean(text or "")
                    n = int(first[i + 1] - first[i])
                    again = _repeated(hashes[first[i] : first[i + 1]])
                    failed = n < 50 or 100 * again > 50 * n
                    values = (rest, n, int(chars[i + 1] - chars[i]), int(symbols[i + 1] - symbols[i]), repeats, again, lost)
                    for c, v in zip(out, (*values, failed, not failed and lost <= max_lost * len(text))):
                        out[c].append(v)
                ids = batch.column("doc_id").slice(row, len(part))
                arrays = [pa.array(v, pa.string() if c == "text" else None) for c, v in out.items()]
                yield pa.RecordBatch.from_arrays([ids, *arrays], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(judge, schema)
