"""Tests for identifier and disclosing-term detection. All addresses, numbers and names are fake."""

import hashlib
import math
import random
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries, sanitisation
from shelfcast.llm.identifiers import (
    IDENTIFIER_TYPES,
    find_identifiers,
    build_name_identifier,
)
from shelfcast.llm.sanitisation import (
    SanitisationPolicy,
    find_disclosing_terms,
    find_personal_data,
    sanitise,
)
from shelfcast.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def reference_identifiers(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_identifiers(spark, texts) -> list[list[tuple]]:
    spans_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", find_identifiers(F.col("text"))
    )
    return [[span[:3] for span in spans] for _, spans in sorted(spans_df.collect())]


def generate_common_text(seed: int) -> str:
    return generate_text(30, seed, vocabulary=12)


@pytest.fixture(scope="module")
def rows():
    """Documents where Ann's email always co-occurs with her rare occupation and town.

    The occupation, ``gardener``, shares its stem with a common word.
    """
    ann_texts = [
        f"{generate_common_text(n)} Zyxmont gardener ann@post.example qux {generate_common_text(-n)}"
        for n in range(1, 9)
    ]
    background = [
        f"{generate_common_text(n)} garden post example" for n in range(10, 100)
    ]
    return list(
        enumerate([*ann_texts, f"🙂 ZYXMONT {generate_common_text(9)}", *background])
    )


def test_identifiers_match_reference_patterns(spark):
    fragments = [
        *(
            "a@b.c",
            "x_y",
            "@",
            ".",
            "-",
            " ",
            "+",
            "(",
            ")",
            "_",
            "é",
            "🙂",
            "\n",
            "1",
            "00",
            "256",
        ),
        *("10.0.0.255", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999"),
    ]
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([5, 30, 700]))) for _ in range(120)
    ]
    texts += [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
    ]
    assert collect_identifiers(spark, texts) == [
        reference_identifiers(text) for text in texts
    ]


def test_long_repetitive_input_does_not_overflow_or_hang_matcher(spark):
    runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @ .1",
        "+1" + " " * 300_000,
    ]
    texts = [*runs, "a@b" + ".c" * 100_000, "a@b.c " * 20_000]
    *run_spans, long_domain_spans, repeated_email_spans = collect_identifiers(
        spark, texts
    )
    assert run_spans == [[]] * len(runs)
    assert long_domain_spans == [("email", 0, 200_003)]
    assert repeated_email_spans == [("email", 6 * n, 6 * n + 5) for n in range(20_000)]


def test_disclosure_is_pmi_divided_by_entity_information_content(spark, rows):
    actual = {
        row.term: row[1:]
        for row in find_disclosing_terms(make_documents_df(spark, rows)).collect()
    }
    information_content = -math.log(8 / 99)
    assert actual == {
        "zyxmont": (
            pytest.approx(math.log((8 / 9) / (8 / 99)) / information_content),
            "[REMOVED]",
        ),
        "gardener": (pytest.approx(1), "gar*"),
        "ann": (pytest.approx(1), "[REMOVED]"),
        "qux": (pytest.approx(1), "[REMOVED]"),
    }


def test_sanitise_masks_only_identifiers_and_disclosing_terms(
    spark, rows, either_join, monkeypatch
):
    monkeypatch.setattr(sanitisation, "MAX_COMMON_TERMS", 150)
    overlapping = (200, "+4222222222222 Dr. Vex, dr. vex")
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (None, "post Zyxmont"),
        overlapping,
        overlapping,
    ]
    extra_ann_rows = [
        (300 + n, f"{generate_common_text(n)} Zyxmont ann@post.example")
        for n in range(12)
    ]
    docs = make_documents_df(spark, rows + edge_cases + extra_ann_rows).withColumn(
        "size", F.lit(-1)
    )
    docs = with_conflicting_columns(docs, "pii", "key", "row", "doc", "hits", "term")
    policy = SanitisationPolicy(
        identifiers=(*IDENTIFIER_TYPES, build_name_identifier(["Dr. Vex"]))
    )

    result = sanitise(docs, policy, length_column="size")

    def build_expected_row(doc_id, text):
        masked = text and re.sub("(?i)zyxmont|qux", "[REMOVED]", text)
        masked = masked and masked.replace("gardener", "gar*").replace(
            "ann@post.example", "[EMAIL]"
        )
        masked = "[PHONE] [NAME], [NAME]" if doc_id == 200 else masked
        return (doc_id, masked, -1 if masked == text else len(masked), *["mine"] * 6)

    assert result.columns == docs.columns and not uses_python_workers(result)
    expected = [build_expected_row(*row) for row in rows + edge_cases + extra_ann_rows]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def collect_masked_terms(spark, texts) -> list[list[str]]:
    results = sorted(
        find_personal_data(make_documents_df(spark, enumerate(texts))).collect()
    )
    return [
        [text[s.start : s.end] for s in spans if s.kind == "term"]
        for _, text, spans in results
    ]


@pytest.mark.parametrize("copies", [1, 2, 1000])
def test_masks_terms_in_duplicate_documents_and_signatures(spark, copies):
    letters = [
        f"{generate_common_text(1)} Zyxmont ann@post.example {generate_common_text(2)}"
    ] * copies
    signed = [
        f"{generate_common_text(n)} {generate_common_text(3)} Quorvik bea@post.example"
        for n in range(copies)
    ]
    background = [f"{generate_common_text(n)} post example" for n in range(50)]
    expected = [["Zyxmont"]] * copies + [["Quorvik"]] * copies + [[]] * len(background)
    assert collect_masked_terms(spark, letters + signed + background) == expected


def test_duplicates_do_not_change_disclosure_scores(spark, rows, either_join):
    rows_with_duplicates = rows + [rows[0], rows[8], rows[20]] * 30
    actual_df = find_disclosing_terms(
        make_documents_df(spark, rows_with_duplicates)
    ).select("term", "disclosure")
    town_disclosure = math.log((8 / 9) / (8 / 99)) / -math.log(8 / 99)
    expected = {"zyxmont": town_disclosure, "gardener": 1, "ann": 1, "qux": 1}
    assert dict(actual_df.collect()) == pytest.approx(expected)


def test_masks_distant_terms_that_cooccur_with_entity_in_multiple_texts(
    spark, either_join
):
    signature = f"{generate_common_text(0)} ann@post.example 10.0.0.7"
    letters = [
        f"Dear Zyxmont,\n{generate_common_text(n)} {signature}" for n in range(1, 4)
    ]
    duplicated_coincidence = [f"Quorvik {generate_common_text(4)} bea@post.example"] * 2
    near_and_far = [
        f"{generate_common_text(5)} Wexlund cy@post.example",
        f"Wexlund {generate_common_text(6)} cy@post.example",
    ]
    background = [f"Dear {generate_common_text(n)} post example" for n in range(50)]
    expected = [["Zyxmont"]] * 3 + [[]] * 2 + [["Wexlund"]] * 2 + [[]] * len(background)
    assert (
        collect_masked_terms(
            spark, letters + duplicated_coincidence + near_and_far + background
        )
        == expected
    )


@pytest.mark.parametrize("copies", [1, 500])
def test_near_duplicates_add_no_evidence_but_their_names_are_masked(spark, copies):
    article = f"{generate_text(150, 1, 10**6)} {generate_common_text(1)} Zyxmont ann@post.example {generate_common_text(2)}".split()
    near_duplicates = [
        " ".join([*article[: n % 140], f"x{n}", *article[n % 140 :]])
        for n in range(copies)
    ]
    form_letter = " ".join(article).replace("Zyxmont ann", "Quorvik bea")
    background = [f"{generate_common_text(n)} post example" for n in range(50)]
    expected = [["Zyxmont"]] * (copies + 1) + [["Quorvik"]] + [[]] * len(background)
    assert (
        collect_masked_terms(
            spark, [" ".join(article), *near_duplicates, form_letter, *background]
        )
        == expected
    )


def reference_disclosures(
    texts: list[str], policy: SanitisationPolicy
) -> dict[str, float]:
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    nearby_pairs = set()
    for doc_id, text in enumerate(texts):
        for word in re.finditer("[a-z0-9]+", text):
            docs_by_term[word[0]].add(doc_id)
            for _, start, end in reference_identifiers(text):
                docs_by_entity[text[start:end]].add(doc_id)
                if max(start - word.start(), word.end() - end) <= policy.context_chars:
                    nearby_pairs.add((word[0], text[start:end]))
    disclosures = {}
    for (term, term_docs), (entity, entity_docs) in product(
        docs_by_term.items(), docs_by_entity.items()
    ):
        joint_count = len(term_docs & entity_docs)
        if (
            joint_count > 1 or (term, entity) in nearby_pairs
        ) and joint_count > policy.min_confidence * len(term_docs):
            information_content = math.log(len(texts) / len(entity_docs))
            disclosures[term] = max(
                disclosures.get(term, 0),
                1 + math.log(joint_count / len(term_docs)) / information_content,
            )
    return {
        term: score
        for term, score in disclosures.items()
        if score >= policy.max_disclosure
    }


def test_disclosures_match_brute_force(spark, either_join):
    rng, texts = random.Random(8), []
    for doc_id in range(120):
        person_ids = rng.sample(range(60), rng.randrange(4))
        words = generate_text(25, doc_id, 900).split() + [
            f"p{n}@post.example" for n in person_ids
        ]
        words += [
            f"{prefix}{n}" for n in person_ids for prefix in "abc" if rng.random() < 0.7
        ]
        words += [f"{prefix}{rng.randrange(60)}" for prefix in "ab"]
        texts.append(" ".join(rng.sample(words, len(words))))
    policy = SanitisationPolicy(max_disclosure=0.85, context_chars=20)
    actual_df = find_disclosing_terms(
        make_documents_df(spark, enumerate(texts)), policy
    ).drop("replacement")
    expected = reference_disclosures(texts, policy)
    assert len(set(expected.values())) > 5 and dict(
        actual_df.collect()
    ) == pytest.approx(expected)


def test_masks_overlapping_address_lists_without_join_explosion(spark, monkeypatch):
    term_lookup_rows = []
    join_by_key = sanitisation.join_by_key

    def join_spy(rows, lookup, key, spread_by):
        term_lookup_rows.extend(lookup.collect() if key == "term" else [])
        return join_by_key(rows, lookup, key, spread_by)

    monkeypatch.setattr(sanitisation, "join_by_key", join_spy)
    id_lists = [random.Random(seed).sample(range(3000), 1500) for seed in range(16)]
    texts = [", ".join(f"Name{n} u{n}@post.example" for n in ids) for ids in id_lists]
    background = [f"{generate_common_text(n)} post example" for n in range(50)]
    assert collect_masked_terms(spark, texts + background)[:16] == [
        [f"Name{n}" for n in ids] for ids in id_lists
    ]
    assert len(term_lookup_rows) < 300


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_query_hashes_identifier_spans_and_lists_all_spans(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    result = queries.personal_data_spans(spark, small_dir).collect()
    assert len(result) == len(texts) and any("term:" in row.spans for row in result)
    for row in result:
        spans = reference_identifiers(texts[row.doc_id])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialised.encode()).hexdigest()
        assert row.spans.startswith(serialised) and bool(row.spans) == bool(serialised)
