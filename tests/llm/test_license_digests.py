"""Licence lookup on texts made up from known licences."""

import re
import textwrap

from frota.llm import license_digests as ld


def test_entire_texts_and_lines(spark):
    mit = (ld.FOLDER / "MIT.txt").read_text()
    rows = [(1, "Copyright (c) 2020 A. Nobody\n\n" + mit.upper().replace(",", " ;")), (2, mit[:-30]), (3, mit + " and more"),
            (4, "Some prose.\n  released under the M.I.T. licence!\nMore"), (5, "Some prose.\nReleased under the MIT Licence.\nLicensed under CC BY-NC 4.0"),
            (6, None), (7, ""), (8, "\n \n"), (5, "Released under the MIT License"), (None, "Released under the MIT License"), (9, "It was Released under the MIT License")]
    docs = spark.createDataFrame([(*r, "w") for r in rows], "doc_id long, text string, whole string")
    got = sorted([tuple(r) for r in ld.find_licenses(docs, ld.known_licenses(spark)).collect()], key=str)
    want = [(1, "MIT", ["MIT"]), (2, None, []), (3, None, []), (4, None, []), (5, None, ["CC-BY-NC-4.0", "MIT"]), (6, None, []), (7, None, []),
            (8, None, []), (5, "MIT", ["MIT"]), (None, "MIT", ["MIT"]), (9, None, [])]
    assert got == sorted(want, key=str)


def test_empty_tables(spark):
    known = ld.known_licenses(spark)
    docs = spark.createDataFrame([(1, "Released under the MIT License")], "doc_id long, text string")
    assert ld.find_licenses(docs.limit(0), known).count() == 0
    assert [tuple(r) for r in ld.find_licenses(docs, known.limit(0)).collect()] == [(1, None, [])]


def test_titled_and_wrapped_licence_files(spark):
    # The holders are made up for the test.
    titles = {"MIT": ["MIT License", "The MIT License (MIT)"], "ISC": ["ISC License"], "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD Licence"]}
    rows = []
    for name, heads in titles.items():
        paragraphs = (ld.FOLDER / f"{name}.txt").read_text().split("\n\n")
        for width in range(40, 100):
            body = "\n\n".join(textwrap.fill(p, width) for p in paragraphs)
            rows += [(f"{head}\n\n{held}\n\n{body}", name) for head, held in zip(heads * 2, (
                "Copyright (c) 2020 A. Nobody\nAll rights reserved.", "Copyright 2019-2020, The Nobody Authors. All rights reserved."))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, name string")
    found = ld.find_licenses(docs, ld.known_licenses(spark)).collect()
    assert {r.doc_id: r.whole for r in found} == {i: name for i, (_, name) in enumerate(rows)}


def test_terms_are_compared_though_they_begin_with_copyright(spark):
    known = spark.createDataFrame([("A", "Keep the\ncopyright notice."), ("B", "MIT License"), ("C", "Copyright 2020 Nobody")], "license string, text string")
    docs = spark.createDataFrame([(1, "Keep the copyright\nnotice."), (2, "Keep the"), (3, "MIT License\nmore"), (4, "")], "doc_id long, text string")
    assert sorted(tuple(r) for r in ld.find_licenses(docs, known).collect()) == [(1, "A", ["A"]), (2, None, []), (3, None, ["B"]), (4, None, [])]


def test_every_bundled_text_is_found_as_files_hold_it(spark):
    rows = []
    for path in sorted(ld.FOLDER.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        forms = [text, text.replace("https://", "http://"), text.partition("END OF TERMS AND CONDITIONS")[0], re.sub(r"(?m)^\d\. (?=Redis|Neither)", "* ", text)]
        forms += ["\n\n".join(p if "Copyright (C)" in p else textwrap.fill(p, width) for p in text.split("\n\n")) for width in range(50, 90, 3)]
        rows += [(form, path.stem) for form in forms]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, name string")
    found = {r.doc_id: r.whole for r in ld.find_licenses(docs, ld.known_licenses(spark)).collect()}
    assert found == {i: name for i, (_, name) in enumerate(rows)}
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-3.0-only", "MPL-2.0"} <= set(found.values())
