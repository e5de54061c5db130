"""Licence scan: notice phrases, licence tags and the expressions that follow them.

One automaton finds every phrase and tag in a text's words.  After a tag such
as ``SPDX-License-Identifier:`` stands an expression of licences joined by
AND, OR and WITH; it is put into postfix order and evaluated.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.llm.words import split_words

# Notice phrases, as words, and the label each stands for.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "apache license": "apache",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "2 clause bsd": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "3 clause bsd": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
# Words of the tag that announces a licence expression.
TAG = "spdx license identifier"
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
# Names that licence expressions use: families of licences, with versions and variants behind a hyphen.
_NAME = re.compile(
    r"(?:0bsd|afl|agpl|apache|apsl|artistic|blueoak|bsd|bsl|busl|cc|cc0|cddl|cecill|cpl|ecl|epl|eupl|gfdl|gpl|hpnd|ijg|isc|"
    r"lgpl|lppl|licenseref|mit|mpl|ms|mulanpsl|ncsa|odbl|ofl|openssl|osl|php|postgresql|psf|python|ruby|sspl|unicode|"
    r"unlicense|upl|vim|w3c|wtfpl|x11|zlib|zpl)(?:-[a-z0-9.+-]+)?\+?")

# How freely a text under the licence may be reused, from 0 to 1, by the start of its label.
FREEDOM = {"mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "bsl": 1.0, "cc0": 1.0, "cc-by": 0.9,
           "cc-by-sa": 0.6, "cc-by-nc": 0.2, "cc-by-nd": 0.1, "epl": 0.6, "gfdl": 0.3,
           "mpl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "all-rights-reserved": 0.0}
UNKNOWN_FREEDOM = 0.1
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in BASE_PHRASES.items():
        found.add_word(f" {phrase} ", (len(phrase), label, True))
    for phrase, label in MORE_PHRASES.items():
        found.add_word(f" {phrase} ", (len(phrase), label, False))
    found.add_word(f" {TAG} ", (len(TAG), None, False))
    found.make_automaton()
    return found


def freedom_of(label: str) -> float:
    """Of the longest known start of a licence label."""
    known = [k for k in FREEDOM if label.startswith(k)]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN_FREEDOM


def to_postfix(expression: str) -> list[str]:
    """Shunting-yard: licences and operators of an expression in postfix order.

    The expression ends where another licence follows without an operator, or
    at a word that names no licence, as in a comment that goes on in prose.
    What WITH adds must be called an exception.  Unclosed brackets are closed.
    """
    output: list[str] = []
    waiting: list[str] = []
    after_licence = False
    for token in _TOKEN.findall(expression.lower()):
        if token == "(":
            if after_licence:
                break
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif token in _PRECEDENCE:
            if not after_licence:
                break
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[token]:
                output.append(waiting.pop())
            waiting.append(token)
            after_licence = False
        else:
            exception = bool(waiting) and waiting[-1] == "with"
            if after_licence or not ("exception" in token if exception else _NAME.fullmatch(token)):
                break
            output.append(token)
            after_licence = True
    output += [t for t in reversed(waiting) if t != "("]
    return output


def evaluate(postfix: list[str]) -> tuple[set[str], float] | None:
    """Licence labels and freedom of a postfix expression.

    OR lets the reader choose the freest licence, AND binds to all of them,
    WITH adds an exception to its licence and changes nothing else.  An
    operator without its second licence is ignored.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(({token}, freedom_of(token)))
        elif len(stack) > 1:
            (labels, right), (more, left) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((more, left))
            else:
                stack.append((more | labels, max(left, right) if token == "or" else min(left, right)))
    return stack[-1] if stack else None


def scan_licenses(text: str | None) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one text."""
    words = split_words(text)
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, freedoms, starts, tagged, notices = set(), set(), [], [], False, []
    for end, (length, label, is_base) in _automaton().iter(line):
        if label is None:
            tagged = True
            continue
        if is_base:
            base.add(label)
            starts.append(end - length)
        notices.append((end - length, -end, label, is_base))
    reached = 0
    for _, end, label, is_base in sorted(notices):
        # A notice inside a longer one, like "apache license", says nothing of its own.
        if is_base or -end > reached:
            labels.add(label)
            freedoms.append(freedom_of(label))
        reached = max(reached, -end)
    for found in _EXPRESSION.finditer(text) if tagged else ():
        if value := evaluate(to_postfix(found[1])):
            labels |= value[0]
            freedoms.append(value[1])
    first, last = (line.count(" ", 0, min(starts)) - 1, line.count(" ", 0, max(starts)) - 1) if starts else (None, None)
    return (len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)),
            min(freedoms, default=0.0))


def licenses_in(text: Column) -> Column:
    """Struct of the licences that a text column states.

    ``n_words`` counts words; ``n_base``, ``first_word`` and ``last_word``
    tell how many of the base notices stand in the text and where the first
    and last begin; ``base_labels`` and ``labels`` are sorted, comma-joined
    labels of those notices and of all notices and expressions; ``score``
    tells how freely the text may be reused, by its strictest licence, 0
    without any.  A null text counts as an empty one.
    """
    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, "
                  "base_labels string, labels string, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan_licenses(t) for t in texts], dtype=object,
                            columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return scan(text)
