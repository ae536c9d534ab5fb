"""Licence statements wrapped inside longer texts, against comparing every passage."""

from __future__ import annotations

import re

from screenwise.llm import licences

from .test_corpus import ODD, prose, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def pairs(words):
    return set(zip(words, words[1:]))


def plain_passages(text):
    """Licences of at least twenty words that some passage of their length is alike enough to."""
    own, found = WORD.findall((text or "").lower()), set()
    for name, statement in licences.TEMPLATES:
        words = WORD.findall(statement.lower())
        if len(words) >= licences.PASSAGE:
            wanted = pairs(words)
            for i in range(max(1, len(own) - 1)):
                part = pairs(own[i:i + len(words)])
                if part and 2 * len(part & wanted) >= licences.LEAST * (len(part) + len(wanted)):
                    found.add(name)
                    break
    return found


def wrapped(statement, width):
    words = statement.split()
    return "\n * ".join(" ".join(words[i:i + width]) for i in range(0, len(words), width))


def test_wrapped_licences_inside_prose(spark):
    mit, apache = licences.TEMPLATES[5][1], licences.TEMPLATES[1][1]
    around = lambda i, *parts: "\n".join([" ".join(prose(i, 150)), *parts, " ".join(prose(i + 50, 90))])
    altered = " ".join(w if i % 12 else "thing" for i, w in enumerate(mit.split()))
    spoilt = " ".join(w if i % 4 else "thing" for i, w in enumerate(mit.split()))
    texts = [around(1, wrapped(mit, 9)), around(2, wrapped(apache, 7)), around(3, wrapped(mit, 11), wrapped(apache, 5)),
             around(4, wrapped(altered, 8)), around(5, wrapped(spoilt, 8)), around(6), around(7, mit[:300]), wrapped(mit, 3), *ODD]
    expect = {i: plain_passages(t) for i, t in enumerate(texts)}
    assert expect[0] == {"MIT"} and expect[2] == {"MIT", "Apache-2.0"} and expect[3] == {"MIT"} and not expect[4] | expect[5]
    rows = licences.find_licences(table(spark, list(enumerate(texts)) + [(None, None)], "doc_id long, text string")).collect()
    got = {i: {r["licence"] for r in rows if r["doc_id"] == i and r["line"] == -1} for i in range(len(texts))}
    assert got == expect and not any(r["doc_id"] is None for r in rows)


def test_only_short_templates(spark):
    docs = table(spark, [(1, "All rights reserved."), (2, "prose with all rights reserved inside")], "doc_id long, text string")
    templates = table(spark, [("own", "All rights reserved")], "name string, statement string")
    assert {(r["doc_id"], r["line"], r["licence"]) for r in licences.find_licences(docs, templates).collect()} == {(1, -1, "own"), (1, 0, "own")}
