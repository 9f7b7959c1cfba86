"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from shelfcast.sources.small_tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two WORDS",
    "It's 12.5%, isn't it?  They'll   say:\n\n 'NO'... a,b.c",
    "Ünïcödé ÀB İstanbul ΟΔΟΣ straße 日本語のテキスト 🙂🙂 “quoted”",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a",
    "a\xa0b\x85c\N{LINE SEPARATOR} d\x1ce\x00",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>, <|ENDOFTEXT|> <|startoftext|>.",
    "a" * 1001 + " " + "ab" * 500 + " " * 300 + "!" * 257,
]


def generate_text(num_words: int, seed: int, vocabulary: int = 400) -> str:
    """Generate random words from a fixed synthetic vocabulary."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join("bdfgklmnpr"[int(digit)] + "o" for digit in str(n)) for n in word_ids
    )


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Create a documents DataFrame from (doc_id, text) tuples."""
    return create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: F.lit("mine") for name in names})


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, returning an empty string for None."""
    return (text or "").encode().lower().decode()


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_hamming_groups(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Group fingerprints by Hamming distance using an all-pairs comparison."""
    xors = {
        (a, b): (fingerprints[a] ^ fingerprints[b]) % (1 << 64)
        for a, b in combinations(fingerprints, 2)
    }
    edges = [pair for pair, bits in xors.items() if bits.bit_count() <= max_distance]
    return reference_connected_components(fingerprints, edges)


def uses_python_workers(df) -> bool:
    """Return whether the physical plan requires Python workers on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
