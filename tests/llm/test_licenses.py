"""Licence lookup on variants of known texts."""

import textwrap

from pyspark.sql import functions as F

from particula.llm.license_texts import LICENSES, license_files
from particula.llm.licenses import known_licenses, license_matches


def test_variants_match_and_changes_do_not(spark):
    rows, expected = [], {}

    def add(text, name):
        expected[len(rows)] = name
        rows.append((len(rows), text, "x"))

    for name, text in LICENSES.items():
        add(text, name)
        add(text.upper().replace('"', "``").replace("LICENSE", "LICENCE"), name)
        for width in (40, 72, 79):
            add("Copyright (c) 1999-2004, Ann Example\n(c) Bob\n© 2001 Eve. All rights reserved.\n\n" + "\n".join(textwrap.wrap(text, width)), name)
        add(text + " Except on Sundays.", None)
        add(text[:-30], None)
    for text in (None, "", " ...", "plain words", "copyright 2020 Ann", text * 300):
        add(text, None)
    docs = spark.createDataFrame(rows, "doc_id long, text string, license_id string")
    assert {r.doc_id: r.license_id for r in license_matches(docs, known_licenses(spark)).collect()} == expected
    assert license_matches(docs.limit(0), known_licenses(spark)).count() == 0


def test_files_as_projects_ship_them(spark):
    # Names and years are made up for the test.
    owner = "Copyright (c) 2021 Ann Example\n"
    bsd = "\n\n".join(textwrap.fill(part, 78) for part in LICENSES["BSD-3-Clause"].split("\n\n"))
    files = [
        ("MIT License\n\n" + owner + "\n" + textwrap.fill(LICENSES["MIT"], 78) + "\n", "MIT"),
        ("# The MIT License (MIT)\r\n\r\n" + owner + "\r\n" + LICENSES["MIT"], "MIT"),
        ("BSD 3-Clause License\n\n" + owner + "All rights reserved.\n\n" + bsd, "BSD-3-Clause"),
        (owner + "\n" + bsd.replace("the copyright holder nor", "Example Inc. nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "), "BSD-3-Clause"),
        ("ISC License\n\n" + owner + "\n" + LICENSES["ISC"], "ISC"),
        ("MIT License\n\n" + owner + "\n" + LICENSES["MIT"].replace("free of charge", "for a fee"), None),
        ("MIT License\n", None),
    ]
    for name, text in license_files().items():
        files += [(text, name), (text.replace("\n", "\r\n"), name), (text.replace("http:", "https:") + "\nNot on Sundays.\n", None)]
    apache = license_files()["Apache-2.0"]
    files += [(apache.replace("[yyyy] [name of copyright owner]", "2021 Ann Example"), "Apache-2.0"), (apache[: apache.index("   APPENDIX")], "Apache-2.0")]
    files.append((apache.replace("You must retain, in the Source form", "You may drop, in the Source form"), None))
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(files)], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in license_matches(docs, known_licenses(spark)).collect()}
    assert [found[i] for i in range(len(files))] == [name for _, name in files]


def test_every_known_form_in_other_spellings(spark):
    # The owner is made up for the test.
    known = known_licenses(spark)
    changed = [F.concat(F.lit("Copyright (c) 2019 A. Nyone\n\n"), F.upper("text")), F.replace("text", F.lit(","), F.lit(" ;\n"))]
    rows = known.select(F.posexplode(F.array(*changed)).alias("way", "text"), F.struct("license_id", "way").alias("doc_id"))
    missed = license_matches(rows, known).where("license_id is null or license_id <> doc_id.license_id")
    assert [tuple(r.doc_id) for r in missed.collect()] == []
