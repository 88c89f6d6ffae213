from importlib.resources import files

from cnpguard.llm.licence_lookup import find_licences, known_digests
from cnpguard.llm.licence_texts import LICENCE_TEXTS

DOCS = "doc_id long, text string, text_licence string"


def found(spark, texts):
    rows = find_licences(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS), known_digests(spark)).collect()
    assert len(rows) == len(texts)
    return [(r.text_licence, r.line_licences) for r in sorted(rows, key=lambda r: r.doc_id)]


def test_whole_texts_match_whatever_their_case_layout_and_copyright_lines(spark):
    mit, isc = LICENCE_TEXTS["MIT"][0], LICENCE_TEXTS["ISC"][0]
    texts = [
        "Copyright (c) 2019 Jo Doe\n\n" + mit.upper().replace(", ", ",\n   "),
        "© 2020 Ann\nAll rights reserved.\n" + isc.replace("PERFORMANCE", "performance"),
        mit.replace("sublicense", "sub-licence"), mit + " But not on Sundays.",
    ]
    assert [t for t, _ in found(spark, texts)] == ["MIT", "ISC", "MIT", None]


def test_full_texts_of_longer_licences_are_found(spark):
    folder = files("cnpguard.llm").joinpath("licences")
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    texts = [folder.joinpath(f"{n}.txt").read_text(encoding="utf-8") for n in names]
    assert [t for t, _ in found(spark, [t.replace("\n", "\r\n  ") for t in texts])] == names
    assert [t for t, _ in found(spark, [texts[0].split("APPENDIX")[0], texts[1].replace("1. ", "* ").replace("2. ", "* ")])] == names[:2]


def test_notice_lines_and_texts_without_words(spark):
    texts = ["Prose.\nThis work is licensed under the GNU General Public License, version 3.\nReleased under the MIT licence.",
             "We discussed the Apache License, Version 2.0.", None, "", "!!! ---", "Licensed under CC BY-NC 4.0."]
    assert found(spark, texts) == [(None, ["GPL-3.0", "MIT"]), (None, []), (None, []), (None, []), (None, []), ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"])]
    assert found(spark, []) == []
