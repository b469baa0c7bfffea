"""License, secret and quality scans against plain-Python versions on small made-up texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from logtide.llm import credentials, license_templates, quality_rules, url_templates

TEXTS = [
    None, "", " \n\t ", "Cc-By cc by  CC/BY", "x general  public\nLicense y; All rights reserved. all rights reserved",
    "Released under the MIT License.", "intro line\nLicensed under the Apache License, Version 2.0.\nend",
    "é license ünder the MIT Licensé all rights\nreserved",
    # Made-up credentials in the shapes that the scan looks for.
    'token=token: abcdefgh', 'é password = "hunter22" and API_KEY:abc', "AKIA" + "B7" * 8 + " AKIASHORT",
    "deadbeef" * 4 + "g" + "0123456789abcdef" * 2, "user=alice " + "aB3" * 12, "user=alice only",
    "a b c a b c a b c d\nsame\nsame\n\n\n#x $y", "ä " * 60,
    "word" + " all rights reserved" * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "extra") for k, text in enumerate(TEXTS)] + [(None, "all rights reserved", "x"), (3, "cc by", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(3)


def test_base_phrases_match_a_word_by_word_search(docs):
    def expected(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                           re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at, labels = [], set()
        for phrase, label in license_templates.PHRASES.items():
            parts = phrase.split()
            found = [k for k in range(len(words)) if words[k:k + len(parts)] == parts]
            at += found
            labels |= {label} if found else set()
        return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels)))

    texts = {(r.doc_id, r.text) for r in docs.collect()}
    got = sorted(map(str, ((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
                           for r in license_templates.license_scan(docs).collect())))
    assert got == sorted(str((i, *expected(text))) for i, text in texts)


def _labels(text):
    """Labels of a short text by trying every notice at every place."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    notices = [(label, re.findall("[a-z0-9]+", t.lower())) for label, t in license_templates.TEMPLATES]
    found = []
    for label, notice in notices:
        telling = set(notice) - {w for other, ws in notices if other != label for w in ws}
        pairs = [p for p in zip(notice, notice[1:]) if telling & set(p)]
        beside = sum(p in set(zip(words, words[1:])) for p in pairs)
        slack = license_templates.SLACK
        _, there = max((len(there), there) for at in range(-slack, len(words) + 1) for there in [
            [w for k, w in enumerate(notice) if w in words[max(0, at + k - slack):max(0, at + k + slack + 1)]]])
        placed = len(there)
        if (not pairs or 2 * beside > len(pairs)) and placed >= license_templates.MIN_CONTAINMENT * len(notice) - 1e-9 \
                and len(set(notice) & set(words)) >= license_templates.MIN_CONTAINMENT * len(set(notice)) - 1e-9:
            found.append((placed / len(notice), label, set(notice), (telling or set(notice)) & set(there)))
    kept = {label for share, label, _, told in found if not any(s > share and told <= other for s, _, other, _ in found)}
    spaced = f" {' '.join(words)} "
    return kept | {label for phrase, label in license_templates.PHRASES.items() if f" {phrase} " in spaced}


# Made-up sentences about licenses, and all that they say.
NOTICES = {
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "distributed under the terms of the GNU General Public License": "gpl",
    "This work is licensed under the GNU General Public License, version 2. See section 3": "gpl,gpl-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "The researchers at MIT released the results under a new license": "",
    "The MIT group released the results under a license": "",
    "This work is licensed under the GNU General Public License, version 3, parts under the Apache License, "
    "Version 2.0, like all that is licensed under the Apache License, Version 2.0": "apache-2.0,gpl,gpl-3.0",
    "Permission is granted to any person": "",
    "Released under the MIT License.": "mit",
    "All rights reserved.": "reserved",
}


def test_notices_have_exactly_their_labels(spark):
    rows = list(enumerate([*NOTICES, *(t for _, t in license_templates.TEMPLATES), *TEXTS[:8]]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_templates.license_scan(docs).collect()}
    for k, text in rows:
        assert found[k] == ",".join(sorted(_labels(text))), text
        assert found[k] == NOTICES.get(text, found[k]), text
    assert found[len(NOTICES) + len(license_templates.TEMPLATES) + 7] == "reserved"


def test_notices_are_found_across_line_breaks(spark):
    notices = {
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose is hereby granted",
        "mpl-2.0": "This file is subject to the terms of the Mozilla Public\n * License, v. 2.0.",
    }
    before = "word " * 40 + "\n"
    docs = spark.createDataFrame([(k, before + text) for k, text in enumerate(notices.values())],
                                 "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_templates.license_scan(docs).collect()}
    assert found == dict(enumerate(notices))


def test_every_notice_of_a_block_counts_but_not_its_likenesses(spark):
    texts = {
        "Licensed under either the MIT License or the Apache License 2.0": "apache-2.0,mit",
        "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa",
        "This work is licensed under the GNU General Public License, version 2.0": "gpl,gpl-2.0",
        "under the terms of the GNU Lesser General Public License": "gpl,lgpl",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_templates.license_scan(docs).collect()}
    assert found == dict(enumerate(texts.values()))


def test_secret_spans_match_python_regexes(docs):
    def expected(text):
        spans = []
        for kind_no, (kind, (pattern, group, least)) in enumerate(credentials.STRONG.items()):
            spans += [(m.start(), kind_no, f"{kind}:{m.start()}:{m.end()}")
                      for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        return hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()

    got = sorted((str(r.doc_id), r.base_sha256) for r in credentials.secret_scan(docs).collect())
    assert got == sorted((str(r.doc_id), expected(r.text)) for r in docs.collect())


def test_places_of_many_matches_are_exact(spark):
    # Made-up credentials between letters that take several bytes, some too short to count.
    text = "".join(f"é token={'x' * (k % 11 + 1)} ü" for k in range(3000))
    pattern, group, least = credentials.STRONG["assign"]
    found = [f"assign:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if len(m[group]) >= least]
    assert credentials.secret_scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans == ",".join(found)


def test_weak_candidates_need_complementary_parts(docs):
    spans = {r.doc_id: r.spans for r in credentials.secret_scan(docs).where("doc_id > 9").collect()}
    assert spans[12] == "account:0:10,random:11:47"
    assert spans[13] == ""


def test_parts_out_of_reach_are_not_linked(spark):
    def spans(gap):
        text = "user=alice " + "x " * gap + "aB3" * 12
        return credentials.secret_scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert spans(150) and not spans(500)


def test_long_parts_are_linked_from_their_ends(spark):
    # Made-up credentials: a long token with an account right after it, and an account at the far end of a long address.
    texts = ["token=" + "x" * 900 + " username = bob", "password=hunter22 http://" + "y" * 900 + " username = bob",
             "http://" + "y" * 1300 + " username = bob password=hunter22"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [s.split(":")[0] for s in r.spans.split(",")] for r in credentials.secret_scan(docs).collect()}
    assert kinds == {0: ["assign", "account"], 1: ["assign", "endpoint"], 2: ["endpoint", "account", "assign"]}


def test_linked_candidates_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    parts = []
    for row in range(60):
        for start in rng.integers(0, 60, 4):
            parts.append((row, int(start), int(rng.integers(len(credentials.KINDS))), int(start + rng.integers(1, 40))))
    parts = sorted(set(parts))

    def linked(row, start, kind_no, end):
        role = credentials.ROLES[credentials.KINDS[kind_no]]
        near = {credentials.ROLES[credentials.KINDS[k]] for r, s, k, e in parts
                if r == row and s <= end + 10 and e >= start - 10} - {role}
        return {"name": "secret" in near, "secret": bool(near), "place": near == {"name", "secret"}}[role]
    table = spark.createDataFrame(parts, "row long, start int, kind_no int, end int")
    weak = [p for p in parts if p[2] >= len(credentials.STRONG)]
    assert sorted(map(tuple, credentials.linked_candidates(table, 10).collect())) == [p for p in weak if linked(*p)]


def test_text_statistics_match_a_plain_count():
    for text in TEXTS:
        data = (text or "").encode()
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        many = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 100 else set(windows)
        repeated = {k + j for k, w in enumerate(windows) if w in many for j in range(3)}
        if len(words) >= 100:
            continue
        assert quality_rules.text_statistics(data, data.split()) == (
            sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_separates_junk_from_text_like_the_trusted(spark):
    rng = np.random.default_rng(1)

    def text(junk):
        return " ".join(("~" if junk else "") + str(w) for w in rng.integers(0, 300, 80))
    rows = [(k, text(k % 4 == 0)) for k in range(400)] + [(None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1, None) for k in range(400) if k % 4] + [(None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    model = quality_rules.fit_quality(docs, labels)
    found = quality_rules.score_documents(docs, model).collect()
    assert len(found) == len(rows)
    good = [r for r in found if r.doc_id is not None and r.doc_id % 4 and r.n_words]
    assert sum(r.kept for r in good) >= 0.97 * len(good)
    assert not any(r.kept for r in found if r not in good)
    kept = quality_rules.keep_good_documents(docs, model)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in found if r.kept)


def test_a_single_abusive_word_rejects_a_document_of_good_quality(spark):
    rng = np.random.default_rng(2)

    def text(k):  # made-up texts; "slur" stands for an abusive word
        words = [str(w) for w in rng.integers(0, 300, 200)]
        return " ".join([*words, "slur"] if k % 5 == 0 else words)
    docs = spark.createDataFrame([(k, text(k)) for k in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(400)], "doc_id long, quality int, toxic int")
    model = quality_rules.fit_quality(docs, labels)
    kept = {r.doc_id for r in quality_rules.score_documents(docs, model).where("kept").collect()}
    assert not any(k % 5 == 0 for k in kept)
    assert len(kept) >= 0.97 * 480
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs, model).collect()} == kept


def test_without_labels_or_documents_nothing_fails(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.score_documents(none, quality_rules.fit_quality(none, labels)).count() == 0
    assert license_templates.license_scan(none).count() == 0
    assert credentials.secret_scan(none).count() == 0


@pytest.mark.parametrize("above", ["", "/a/b/c/d/e/f", "/x" * 40])
def test_blocked_folders_leave_their_neighbours_alone(spark, above):
    rules = [("site.test", f"{above}/bad/", "block"), ("site.test", "/fine/", "allow")]
    urls = [f"http://site.test{above}/{part}/p{k}" for part in ("bad", "good") for k in range(30)] + ["http://site.test/fine/x"] * 20
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r.path: r.verdict for r in url_templates.url_verdicts(pages, rules).collect()}
    assert all(v == ("block" if "/bad/" in path else "allow") for path, v in verdicts.items())
