"""Full licence texts in documents: named rightly, found whole, also in bundles and changed a little."""

from importlib.resources import files

import pytest

from ledgerflow.llm import licenses

TEXTS = {file.name.removesuffix(".txt"): file.read_text() for file in files("ledgerflow.llm").joinpath("license_texts").iterdir()}


def found(text):
    return [(licence, text.encode()[start:end].decode()) for start, end, (licence, *_) in licenses.find(text.encode())]


@pytest.mark.parametrize("name", sorted(TEXTS))
def test_a_full_text_is_one_licence_with_its_own_name(name):
    [(start, end, (licence, saved, differences))] = licenses.find(TEXTS[name].encode())
    assert (licence, differences) == (name, []) and saved > 0.8
    assert end - start > 0.98 * len(TEXTS[name].encode())


def test_each_licence_of_a_bundle_is_found_at_its_place():
    parts = ["GPL-3.0", "LGPL-3.0", "Apache-2.0", "GPL-3.0", "GPL-2.0"]
    text = "\nnaïve café\n".join(TEXTS[part] for part in parts) + "\nLicensed under the MIT License.\n"
    places = found(text)
    assert [name for name, _ in places] == [*parts, "MIT"]
    assert all(part.strip() in TEXTS[name] for name, part in places[:-1])


def test_comment_signs_and_changed_words_do_not_hide_a_licence():
    commented = "\n".join(f" * {line}" for line in TEXTS["GPL-2.0"].splitlines())
    assert [name for name, _ in found(commented)] == ["GPL-2.0"]
    words = TEXTS["MPL-2.0"].split()
    words[200::300] = ["another"] * len(words[200::300])
    [(_, _, (name, _, differences))] = licenses.find(" ".join(words).encode())
    assert name == "MPL-2.0" and differences.count("another") == len(words[200::300])


def test_a_family_name_alone_names_no_version():
    assert found("GNU GENERAL PUBLIC LICENSE") == [] and found("artistic licence " * 50) == []


def test_stored_rows_with_a_licence_file(spark):
    rows = [(1, TEXTS["LGPL-2.1"]), (1, TEXTS["GPL-2.0"]), (2, None), (3, "")]
    notices = licenses.notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.license) for row in notices) == [(1, "GPL-2.0"), (1, "LGPL-2.1")]
