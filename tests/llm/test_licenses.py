from clickweave.llm.licenses import NOTICES, TEXTS, found_licenses, known_licenses
from clickweave.llm.queries import document_licenses
from tests.llm.data import documents, odd_documents, prose

MIT = next(t for name, t in NOTICES if name == "MIT" and len(t) > 500)


def test_whole_texts_match_in_any_layout(spark):
    texts = [
        f"MIT License text follows\n{MIT}",
        f"Copyright (c) 2020 Some One\n\n{MIT.upper()}",
        MIT.replace("sublicense", "sublicence").replace(",", "").replace(" ", "\n"),
        MIT[:-30],
        "Some text.\n* licensed under the APACHE Licence version 2.0\nMore. Released under the MIT License.",
        "copyright is a word here\nReleased under the MIT License",
    ]
    found = {r.key.id: (r.license, r.in_lines) for r in found_licenses(documents(spark, texts), known_licenses(spark)).collect()}
    assert found == {0: ("MIT", []), 1: ("MIT", []), 2: ("MIT", []), 4: (None, ["Apache-2.0"]), 5: (None, ["MIT"])}


def test_full_texts_match_with_and_without_title_and_appendix(spark):
    full = {p.stem: p.read_text() for p in TEXTS.glob("*.txt")}
    gpl, apache, bsd = full["GPL-2.0"], full["Apache-2.0"], full["BSD-3-Clause"]
    cases = [(name.split("~")[0], text) for name, text in full.items()] + [
        ("MIT", f"MIT License\n\nCopyright (c) 2020 Some One\n\n{MIT}"),
        ("MIT", f"The MIT License (MIT)\n\n{MIT}"),
        ("GPL-2.0", gpl.replace("51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330")),
        ("GPL-2.0", gpl[: gpl.index("How to Apply")]),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2021 Some One")),
        ("Apache-2.0", apache[: apache.index("END OF TERMS")]),
        ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright 2020, Some One\nAll rights reserved.\n\n" + bsd),
        ("BSD-3-Clause", bsd.replace("the copyright holder nor", "Some Company Inc. nor")),
        (None, gpl[:9000]),
        (None, gpl + prose(1, 2000)),
        (None, f"A story\n{MIT}"),
    ]
    rows = found_licenses(documents(spark, [t for _, t in cases]), known_licenses(spark)).collect()
    found = {r.key.id: r.license for r in rows}
    assert [found.get(i) for i in range(len(cases))] == [name for name, _ in cases]


def test_odd_rows_and_empty_tables(spark):
    known = known_licenses(spark)
    assert found_licenses(odd_documents(spark), known).count() == 0
    assert found_licenses(odd_documents(spark).limit(0), known).count() == 0
    assert found_licenses(odd_documents(spark), known.limit(0)).count() == 0


def test_every_document_has_a_row(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = document_licenses(spark, sf0001).collect()
    assert len(rows) == docs.count()
    named = {r.doc_id for r in docs.collect() if "MIT License." in (r.text or "")}
    assert {r.doc_id for r in rows if "MIT" in r.in_lines} == named
