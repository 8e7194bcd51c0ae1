"""License notices against a search of every place; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
import string

import pytest

from seriesmill.llm import license_scan

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD_TEXTS = [None, "", " .", "MIT License", "mit\nlicense, MIT-licensE", "licença mit license", "(CC BY) cc-by 4.0",
             "gnu general public general public license", "MIT Kicense İ license", "mit license " * 20_000]


def named_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(at, label) for phrase, label in license_scan.NAMES.items()
              for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
    starts = [at for at, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(4)
    words = ["GNU", "general", "public", "License", "cc", "by", "mit", "apache", "é"]
    texts = ODD_TEXTS + [draw.choice(" -\t").join(draw.choices(words, k=draw.randrange(30))) for _ in range(200)]
    root = str(tmp_path_factory.mktemp("licenses"))
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(3, "MIT License", "clash")] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, phrase string")
    documents.write.parquet(f"{root}/documents.parquet")
    documents.limit(0).write.parquet(f"{root}/none/documents.parquet")
    return root, rows


def test_every_named_license_is_found_at_every_place(spark, folder):
    root, rows = folder
    found = license_scan.scan_documents(spark, root).collect()
    assert sorted((r.doc_id, r.n_words, r.n_base, r.first_word or -1, r.last_word or -1, r.base_labels) for r in found) == \
        sorted((i, n, k, first or -1, last or -1, labels) for i, text, _ in rows
               for n, k, first, last, labels in [named_places(text)])
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels for r in found)
    assert license_scan.scan_documents(spark, f"{root}/none").count() == 0


def test_notices_may_differ_in_a_word_but_not_in_the_version(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [notice, notice.replace("any person", "any one person"), notice.replace("hereby", "here"),
             notice[:60], "GNU General Public License, version 3", "Apache License, Version 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {s.label for s in r.spans} for r in license_scan.scan_licenses(docs).collect()}
    assert found == {0: {"mit"}, 1: {"mit"}, 2: {"mit"}, 3: set(), 4: {"gpl", "gpl-3"}, 5: {"apache", "apache-2"}}
