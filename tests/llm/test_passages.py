"""Repeated passages, benchmark passages and licences."""

import random
import subprocess
import sys
import zipfile
from pathlib import Path

from pyspark.sql import functions as F

import fleetlake
from fleetlake.llm import license_scan
from fleetlake.llm.decontamination import contaminated, edit_distance_within, without_benchmark
from fleetlake.llm.license_scan import licences
from fleetlake.llm.substring_dedup import repeated_spans, without_spans


def test_edit_distance_equals_the_table_method():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
        assert edit_distance_within(item, text) == min(row)


def test_edited_benchmark_items_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from a distant hill"
    rows = [(1, "Before. " + item.upper().replace(" ", ", ") + " after"), (2, item.replace("lazy", "lzy")), (3, "the quick brown fox left"),
            (4, None), (5, ""), (6, item[:60])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "..."), (10, item)], "item_id bigint, text string")
    got = sorted((r.doc_id, r.item_id, r.distance) for r in contaminated(documents, benchmark).collect())
    assert got == [(1, 10, 0), (2, 10, 1)]
    assert sorted(r.doc_id for r in without_benchmark(documents, benchmark).collect()) == [3, 4, 5, 6]
    assert contaminated(documents, benchmark.limit(0)).count() == 0


def test_items_are_not_found_inside_words(spark):
    documents = spark.createDataFrame([(1, "The party starts."), (2, "Modern art, of course."), (3, "art"), (4, "")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "Art")], "item_id bigint, text string")
    assert sorted((r.doc_id, r.first_word) for r in contaminated(documents, benchmark).collect()) == [(2, 1), (3, 0)]


def test_repeats_are_removed_after_their_first_place(spark):
    passage = "This passage has more than eight words and appears in several places. Short one. It then goes on for another eight words or so."
    rows = [(1, f"First text. {passage}"), (2, f"Other words. {passage}\nShort one."), (3, "Short one."), (4, None), (5, ""), (None, passage),
            (1, f"First text. {passage}")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("word", F.lit("extra"))
    spans = repeated_spans(documents, min_words=20)
    assert {(r.doc_id, r.first_doc_id) for r in spans.collect()} == {(2, 1)}
    got = {r.doc_id: r.text for r in without_spans(documents, spans).collect()}
    assert got[1] == rows[0][1] and got[3] == "Short one." and got[4] is None and got[5] == "" and got[None] == passage
    assert got[2].split() == "Other words. Short one.".split()
    assert repeated_spans(documents).count() == 0 and repeated_spans(documents.limit(0)).count() == 0


def test_passages_are_removed_to_their_ends(spark):
    """Passages cut out anywhere, across sentences or within a long one, against comparing all words of two texts."""
    rng = random.Random(5)

    def text(n: int, stop: float) -> list[str]:
        return [f"{''.join(rng.choices('abcdefgh', k=6))}{'.' * (rng.random() < stop)}" for _ in range(n)]

    rows, want = [], {}
    for i in range(0, 120, 2):
        stop = rng.choice((0, 0.03, 0.1, 0.3))
        first, other, n = text(150, stop), text(60, stop), rng.randint(51, 90)
        start, at = rng.randint(0, 150 - n), rng.randint(0, 60)
        rows += [(i, " ".join(first)), (i + 1, " ".join(other[:at] + first[start:start + n] + other[at:]))]
        want[i + 1] = other
    hot = " ".join(text(60, 0.1))
    rows += [(i, f"{i}a {hot} {i}b") for i in range(1000, 1300)]
    want |= {i: [f"{i}a", f"{i}b"] for i in range(1001, 1300)}
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in without_spans(documents, repeated_spans(documents)).collect()}
    assert {i: got[i].split() for i in want} == want
    assert {i: t for i, t in rows if i not in want} == {i: t for i, t in got.items() if i not in want}


def test_licences_are_stated_or_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/own.py", "# Licensed under the Apache License, Version 2.0\ncode"),
            ("z/y.py", "code"), ("ab/x.py", None), (None, "Released under the MIT License."), ("top.py", "")]
    got = {r.path: (r.licence, r.from_directory) for r in licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/c/x.py": ("MIT", "a"), "a/b/own.py": ("Apache-2.0", None),
                   "z/y.py": (None, None), "ab/x.py": (None, None), None: (None, None), "top.py": (None, None)}


def test_a_notice_is_found_in_corpora_of_any_size(spark):
    # Notices made up for the test.
    notices = {"mit": "Copyright 2024 Jane Doe. Released under the MIT License.",
               "apache": "// Licensed under the Apache Software License, Version 2.0; see there for the terms",
               "gpl": "You may copy it under the terms of the GNU General Public License, version 3, or leave it.",
               "none": "A licence to fish is sold to the general public, released under the terms of version 3 of the rules."}
    want = {"mit": "MIT", "apache": "Apache-2.0", "gpl": "GPL-3.0", "none": None}
    for others in (0, 20_000):
        rows = [*notices.items(), *((f"other/{i}", f"Copyright of number {i}, all rights reserved") for i in range(others))]
        files = spark.createDataFrame(rows, "path string, text string")
        got = licences(files).where("path not like 'other/%'").collect()
        assert {r.path: r.licence for r in got} == want


def test_full_licence_texts_are_told_apart(spark):
    texts = license_scan.licence_texts()
    rows = [(f"{name}/LICENSE", text.replace("<year>", "2024").replace("<copyright holder>", "Jane Doe")) for name, text in texts.items()]
    rows += [(f"{name}/code.c", "int x;") for name in texts]
    header = "".join(f"// {line}\n" for line in texts["BSD-3-Clause"].splitlines())
    rows += [("header.c", header + "\nint x;\n"), ("block.c", f"/*\n{texts['BSD-3-Clause']}*/\nint x;\n"),
             ("doc/x.py", f'#!/usr/bin/python\n"""{texts["MIT"]}"""\nx = 1\n'), ("two/LICENSE-MIT", "MIT License"), ("two/x.c", "int x;")]
    got = {r.path: r.licence for r in licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert len(texts) == 10
    assert got == {path: path.split("/")[0] for path, _ in rows[:-5]} | {
        "header.c": "BSD-3-Clause", "block.c": "BSD-3-Clause", "doc/x.py": "MIT", "two/LICENSE-MIT": "MIT", "two/x.c": "MIT"}


def test_licence_texts_are_found_in_a_zip(tmp_path):
    package = Path(fleetlake.__file__).parent
    with zipfile.ZipFile(tmp_path / "fleetlake.zip", "w") as archive:
        for file in package.rglob("*.*"):
            archive.write(file, file.relative_to(package.parent))
    code = "from fleetlake.llm import license_scan as s; print(s.__file__, len(s.licence_texts()))"
    out = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={"PYTHONPATH": str(tmp_path / "fleetlake.zip")}, capture_output=True, text=True)
    assert "fleetlake.zip" in out.stdout and out.stdout.split()[-1] == "10", out.stderr
