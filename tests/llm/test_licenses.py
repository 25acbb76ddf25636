"""Tests for license detection. All repositories, files and copyright holders are fictional."""

import math
import random
import re
import runpy
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest

from fundspark.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from fundspark.llm.licenses import UNRECOGNISED, scan_licenses, detect_declared_licenses
from tests.llm.corpus import make_df, prose
from tests.support import assert_rows

MIT = "Released under the MIT License."
GPL = "Licensed under the GNU GPL v2."
WORD_PATTERN = r"[^\W_]+(?:\.\d+)?"


def create_files_df(spark, rows):
    types = dict.fromkeys(["repository", "path", "text"], pa.string())
    return make_df(spark, rows, doc_id=pa.int64(), **types)


def get_license_template(license_id):
    return next(text for name, text in TEMPLATES if name == license_id)


def full_text(license_id):
    return max((text for name, text in TEMPLATES if name == license_id), key=len)


def comment_out(text, prefix):
    return "".join(f"{prefix} {line}\n" for line in text.splitlines())


def assert_stated_licenses(spark, cases, path="f"):
    df = create_files_df(
        spark, [(i, "r", path, text) for i, (_, text) in enumerate(cases)]
    )
    expected = [(i, license_id) for i, (license_id, _) in enumerate(cases)]
    assert_rows(detect_declared_licenses(df).select("doc_id", "license"), expected)


def count_ngrams(text):
    normalized = text.lower().replace("licenc", "licens")
    words = [
        word
        for word in re.findall(WORD_PATTERN, normalized)
        if word not in ("a", "an", "of", "the")
    ]
    return Counter([*words, *zip(words, words[1:])])


@cache
def notice_idf():
    licenses_by_term = defaultdict(set)
    notice_terms = set()
    for name, template in TEMPLATES:
        terms = count_ngrams(template)
        notice_terms.update(terms if len(terms) <= 40 else ())
        for term in terms:
            licenses_by_term[term].add(name)
    num_licenses = len(dict(TEMPLATES))
    raw_idf = {
        term: math.log((num_licenses + 1) / (len(licenses_by_term[term]) + 0.5))
        for term in notice_terms
    }
    return {term: min(max(idf, 0.5), 1.5) for term, idf in raw_idf.items()}


@cache
def vector(text):
    weights = {
        term: (1 + math.log(count)) * notice_idf().get(term, 0.5)
        for term, count in count_ngrams(text).items()
    }
    norm = math.hypot(*weights.values())
    return {term: weight / norm for term, weight in weights.items()}


@cache
def plain_best_match(text):
    def cosine(left, right):
        return sum(left[term] * right[term] for term in left.keys() & right.keys())

    similarities = [
        (name, cosine(vector(text), vector(template))) for name, template in TEMPLATES
    ]
    return max(similarities, key=lambda match: match[1])


def test_scores_match_tf_idf_cosine_similarity(spark):
    texts = [
        "this tool is licensed under the apache license version 2.0",
        "mit license mit license or so",
        "the license of the free software foundation",
    ]
    df = create_files_df(spark, [(i, "r", "f", text) for i, text in enumerate(texts)])
    detected_df = detect_declared_licenses(df, min_score=0.01).select(
        "doc_id", "license", "score"
    )
    assert_rows(
        detected_df,
        [(i, *plain_best_match(text)) for i, text in enumerate(texts)],
        1e-8,
    )


def test_identifies_licenses_in_notices_headers_and_full_texts(spark):
    copyright_line = "Copyright (c) 2031 Example Ltd. All rights reserved.\n\n"
    cases = [
        (
            "Apache-2.0",
            comment_out(copyright_line + get_license_template("Apache-2.0"), "//")
            + "int main() {}",
        ),
        (
            "BSD-2-Clause",
            comment_out(copyright_line + get_license_template("BSD-2-Clause"), "#")
            + "import os",
        ),
        (
            "BSD-3-Clause",
            comment_out(copyright_line + get_license_template("BSD-3-Clause"), " *")
            + "package a;",
        ),
        (
            "MIT",
            comment_out(copyright_line + get_license_template("MIT"), "--")
            + "SELECT 1",
        ),
        ("GPL-2.0", get_license_template("GPL-2.0")),
        ("LGPL-3.0", get_license_template("LGPL-3.0")),
        (
            "GPL-3.0",
            "This work is licensed under the GNU General Public Licence, version 3.",
        ),
        (
            "CC-BY-NC-4.0",
            f"{prose(1, 50_000)}\nLICENSED UNDER CC BY-NC 4.0.\nmore words",
        ),
        ("CC-BY-4.0", "Photos are ours. Licensed under CC BY 4.0. Enjoy them."),
        ("MPL-2.0", "/* SPDX-License-Identifier: MPL-2.0 */"),
        ("ISC", "Licensed under the MIT License.\nLicensed under the ISC License."),
        (ALL_RIGHTS_RESERVED, copyright_line),
        (None, "A driving licence is issued under the terms of the act."),
        (None, "Licensed under the Frobnitz Shared Source Agreement."),
        (None, ""),
        (None, None),
    ]
    df = create_files_df(
        spark, [(i, "r", f"{i}.txt", text) for i, (_, text) in enumerate(cases)]
    )
    expected = [(i, license_id) for i, (license_id, _) in enumerate(cases)]
    assert_rows(detect_declared_licenses(df).select("doc_id", "license"), expected)


def test_file_inherits_from_nearest_ancestor_license_file(spark, either_scale):
    cases = [
        ("r", "LICENSE", get_license_template("MIT"), "MIT", "LICENSE"),
        ("r", "a.c", None, "MIT", "LICENSE"),
        ("r", None, "", "MIT", "LICENSE"),
        ("r", "./x//y/a.c", "code", "MIT", "LICENSE"),
        ("r", "x/own.c", GPL, "GPL-2.0", "x/own.c"),
        ("r", "lib/COPYING.txt", GPL, "GPL-2.0", "lib/COPYING.txt"),
        ("r", "lib/LICENSE-MIT", MIT, "MIT", "lib/LICENSE-MIT"),
        ("r", "lib/deep/er/a.c", "code", "GPL-2.0", "lib/COPYING.txt"),
        ("r", "library/license.py", "code", "MIT", "LICENSE"),
        ("r", "odd/Licence.md", "Ask first.", UNRECOGNISED, "odd/Licence.md"),
        ("r", "odd/a.c", "code", UNRECOGNISED, "odd/Licence.md"),
        ("other", "lib/a.c", "code", None, None),
        (None, "LICENSE", GPL, "GPL-2.0", "LICENSE"),
        (None, "a.c", "code", "GPL-2.0", "LICENSE"),
    ]
    df = create_files_df(spark, [(None, *case[:3]) for case in cases * 2])
    expected = [
        (repository, path, license_id, source not in (None, path), source)
        for repository, path, _, license_id, source in cases
    ]
    assert_rows(scan_licenses(df).drop("doc_id", "score"), expected)


def test_cli_scans_files_table(spark, tmp_path, monkeypatch, capsys):
    create_files_df(spark, [(1, "r", "LICENSE", GPL)]).write.parquet(
        f"{tmp_path}/files.parquet"
    )
    monkeypatch.setattr("sys.argv", ["fundspark.llm", "file_licenses", str(tmp_path)])
    runpy.run_module("fundspark.llm", run_name="__main__")
    assert "GPL-2.0" in capsys.readouterr().out


def test_handles_empty_input(spark):
    assert scan_licenses(create_files_df(spark, [])).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="word"):
        detect_declared_licenses(create_files_df(spark, []), templates=[("Own", "...")])


def test_supports_custom_template_with_arbitrary_wording(spark):
    df = create_files_df(
        spark, [(1, "r", "f", "Hello.\nDo as you please!"), (2, "r", "g", "Hello.")]
    )
    detected_df = detect_declared_licenses(
        df, templates=[("Own", "Do as you please.")], min_score=1.0
    )
    assert_rows(detected_df.select("doc_id", "license"), [(1, "Own"), (2, None)])


def test_detects_creative_commons_licenses_by_official_name(spark):
    cases = [
        ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
        (
            "CC-BY-NC-4.0",
            "Released under the Creative Commons Attribution-NonCommercial 4.0 International.",
        ),
        (
            "CC-BY-NC-ND-4.0",
            "Attribution-NonCommercial-NoDerivatives 4.0 International",
        ),
    ]
    assert_stated_licenses(spark, cases)


@pytest.mark.parametrize("min_score", [0.4, 0.7, 0.9])
def test_detects_every_passage_meeting_min_score(spark, min_score):
    rng, texts = random.Random(0), []
    for _, template in TEMPLATES:
        words = re.findall(WORD_PATTERN, template.lower())
        start, stop = sorted(rng.sample(range(len(words) + 1), 2))
        texts.append(" ".join(words[start:stop] + ["frobnitz"] * rng.randrange(2)))
    df = create_files_df(spark, [(i, "r", "f", text) for i, text in enumerate(texts)])
    detected_df = detect_declared_licenses(df, min_score=min_score).filter(
        "license IS NOT NULL"
    )
    expected = [
        (i,) for i, text in enumerate(texts) if plain_best_match(text)[1] >= min_score
    ]
    assert 0 < len(expected) < len(texts)
    assert_rows(detected_df.select("doc_id"), expected)


def test_matches_paraphrased_notices_but_not_partial_names(spark):
    header = (
        "# Copyright (c) Example Ltd. All rights reserved.\n"
        "# Licensed under the MIT License.  See License.txt in the project root for\n"
        "# license information.\nimport os"
    )
    cases = [
        ("MIT", "This project is licensed under the MIT License."),
        ("MIT", "The source code of Frobnitz is available under the MIT license."),
        ("MIT", header),
        ("Apache-2.0", "Frobnitz is made available under the Apache License 2.0."),
        ("CC-BY-SA-3.0", "All text on this site is available under CC BY-SA 3.0."),
        (
            "LicenseRef-GPL",
            "Frobnitz is released under the GNU General Public License.",
        ),
        (
            "GPL-3.0",
            "GNU General Public License\nFrobnitz is released under the GNU GPL v3.",
        ),
        (None, "This work is licensed under the Frobnitz License."),
        (None, "The MIT Press"),
        (None, "Courtesy of MIT."),
        (None, "Komm mit."),
        (None, "Version 2.0"),
        (None, "By nd."),
    ]
    assert_stated_licenses(spark, cases)


def test_detects_long_license_without_title_and_appendix(spark):
    license_ids = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    bodies = [text[300 : len(text) * 4 // 5] for text in map(full_text, license_ids)]
    assert_stated_licenses(spark, list(zip(license_ids, bodies)), path="LICENSE")
