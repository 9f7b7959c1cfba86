"""Test license notice detection on synthetic texts."""

import random

import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.license_scan import (
    ROWS_PER_BAND,
    TemplateIndex,
    compute_num_bands,
    scan_licenses,
)
from shelfcast.llm.license_templates import TEMPLATES, LicenseTemplate
from shelfcast.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def notices(texts: list[str], templates=TEMPLATES) -> list[list[dict]]:
    return (
        TemplateIndex.of(templates, containment=0.8, recall=0.999)
        .scan(pa.array(texts))
        .tolist()
    )


@pytest.mark.parametrize("similarity", [0.15, 0.4, 0.9])
def test_num_bands_is_minimal_for_target_recall(similarity):
    num_bands = compute_num_bands(similarity, 0.999)
    miss_probability = 1 - similarity**ROWS_PER_BAND
    assert miss_probability**num_bands <= 0.001 < miss_probability ** (num_bands - 1)


def test_every_template_is_uniquely_identified_at_any_offset():
    cases = [(template, offset) for template in TEMPLATES for offset in range(0, 90, 7)]
    reformatted = [template.text.upper().replace(" ", "\n * ") for template, _ in cases]
    texts = [
        f"🙂 {generate_text(n, n)} {text} {generate_text(20, 1)}"
        for (_, n), text in zip(cases, reformatted)
    ]
    for (template, _), notice_text, text, [notice] in zip(
        cases, reformatted, texts, notices(texts)
    ):
        assert (notice["license"], notice["containment"]) == (template.license, 1.0)
        assert text[notice["start"] : notice["end"]] == notice_text.rstrip(".")


@pytest.mark.parametrize(
    ("license", "ending"),
    [
        ("MIT", "other dealings in the Software."),
        ("Apache-2.0", "limitations under the License."),
        ("BSD-2-Clause", "possibility of such damage."),
        ("BSD-3-Clause", "possibility of such damage."),
        ("ISC", "performance of this software."),
        ("GPL-2.0", "02110-1301 USA."),
        ("GPL-3.0", "www.gnu.org/licenses."),
    ],
)
def test_adjacent_full_notices_have_exact_spans(license, ending):
    full_template, *_ = [
        t for t in TEMPLATES if t.license == license and t.text.endswith(ending)
    ]
    longest = {
        t.license: t for t in sorted(TEMPLATES, key=lambda t: len(t.text))
    }.values()
    pairs = [
        pair
        for other in longest
        for pair in ((full_template, other), (other, full_template))
    ]
    texts = [
        f"{generate_text(5 * n, n)} {a.text}\n\n{b.text}"
        for n, (a, b) in enumerate(pairs)
    ]
    for pair, text, matches in zip(pairs, texts, notices(texts)):
        spans = [(m["license"], text[m["start"] : m["end"]]) for m in matches]
        assert spans == [(t.license, t.text.rstrip(".")) for t in pair]


def test_detects_common_one_line_notices():
    cases = {
        "Distributed under the MIT License.": ["MIT"],
        "Available under the terms of the MIT license.": ["MIT"],
        "Released under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "Licensed under the Apache 2.0 license.": ["Apache-2.0"],
        "Photo: CC BY-ND 4.0, cropped": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
        "Released under CC BY-NC 3.0.": ["CC-BY-NC-3.0"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0;": [
            "CC-BY-SA-4.0"
        ],
        "Licensed under a Creative Commons Attribution 4.0 International License.": [
            "CC-BY-4.0"
        ],
        "Distributed under the same license.": [],
    }
    assert [
        [m["license"] for m in matches] for matches in notices(list(cases))
    ] == list(cases.values())


def test_edited_notices_match_only_when_containment_meets_threshold():
    def shingles(words: list[str]) -> set:
        return set(zip(words, words[1:], words[2:]))

    rng, texts, expected = random.Random(3), [], []
    templates = [
        LicenseTemplate(str(n), "permissive", generate_text(8 + 3 * n, n, 5000))
        for n in range(60)
    ]
    for template in templates * 5:
        words = template.text.split()
        edited = [word if rng.random() > 0.07 else "changed" for word in words]
        containment = len(shingles(words) & shingles(edited)) / len(shingles(words))
        texts.append(
            " ".join(["filler"] * rng.randrange(300) + edited + ["filler"] * 50)
        )
        expected.append([(template.license, containment)] if containment >= 0.8 else [])
    assert 100 < sum(map(bool, expected)) < 250
    actual = notices(texts, templates)
    assert [
        [(m["license"], m["containment"]) for m in matches] for matches in actual
    ] == expected


def test_scan_adds_licenses_and_most_restrictive_category(spark):
    mit_notice = "Released under the MIT License."
    mixed_text = f"All rights reserved. {generate_text(200_000, 1)} {mit_notice} {generate_text(40, 2)} {mit_notice}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "All rights", "reserved"]),
        (50, mixed_text),
        *[(None, mit_notice)] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows, 1), "notices", "category"
    )
    actual = scan_licenses(docs_df).collect()
    assert len(actual) == len(rows)
    expected = {
        50: (3, ["All-Rights-Reserved", "MIT"], "proprietary"),
        None: (1, ["MIT"], "permissive"),
    }
    for row in actual:
        summary = len(row.notices), row.licenses, row.category
        assert summary == expected.get(row.doc_id, (0, [], None))
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_rejects_templates_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="at least 3 words"):
        notices([], [LicenseTemplate("MIT", "permissive", "MIT License")])


def test_query_detects_license_notices_in_sample_corpus(spark, medium_dir):
    markers = {
        "All-Rights-Reserved": "rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
    }
    expected = {
        row.doc_id: ",".join(
            name for name, marker in markers.items() if marker in row.text
        )
        for row in read_table(spark, medium_dir, "documents").collect()
    }
    result_df = queries.license_notices(spark, medium_dir).select("doc_id", "licenses")
    assert any(expected.values()) and dict(result_df.collect()) == expected
