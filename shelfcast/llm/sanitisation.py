"""Information-theoretic sanitisation (Sánchez and Batet, 2016), in built-in functions only.

Direct identifiers are the protected entities. Masking them is not enough where the words that
remain give them away. A term ``t`` discloses the share ``PMI(c; t) / IC(c)`` of the information in
an entity ``c``, where ``PMI = log p(c | t) / p(c)`` and ``IC = -log p(c)``; at 1 it names the
entity as surely as the identifier does. Probabilities are document frequencies in the whole corpus,
where equal texts are one document in every count, and so are near copies that mention an entity. A
term and an entity co-occur at any distance if they share several documents. If they share just one,
they must stand near each other, since chance puts rare words into any document.
A disclosing term is generalised to its first letters, or removed if those disclose too much too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.hot_groups import join_by_key
from shelfcast.llm.identifiers import (
    IDENTIFIER_TYPES,
    WORD_CHARACTER,
    IdentifierType,
    find_identifiers,
)
from shelfcast.llm.spans import (
    split_into_chunks,
    substring_from_chunks,
    let,
    find_matches,
    replace_spans,
    with_reach,
)
from shelfcast.llm.texts import DOC_ID_COL, TEXT_COL, text_or_empty
from shelfcast.operators.joins import broadcast_if_small, fits_broadcast
from shelfcast.sources.workspace import materialize, scratch_scope

PII_COL = "pii"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
# A term is common if it has more than one in so many of all uses, which bounds their number.
MAX_COMMON_TERMS = 2_000_000
# A text is known by the smallest hashes of its shingles. It is a near copy if at most this share of
# them is new; at a similarity of 0.8, a ninth is.
SHINGLE_WORDS = 5
SKETCH_HASHES = 64
NEAR_COPY_NOVELTY = 0.3

_WORD_PATTERN = f"{WORD_CHARACTER}+"
_WORD_SEPARATOR_PATTERN = f"[^{WORD_CHARACTER[1:]}+"
_STEM_WILDCARD = "*"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class SanitisationPolicy:
    """What to protect, and how strictly.

    Attributes:
        identifiers: The kinds of entities to protect; see ``identifiers.named_entities`` for more.
        max_disclosure: A term that discloses this share of an entity's information is sanitised.
        min_confidence: It must also predict the entity in more than this share of its documents.
            In a huge corpus a single coincidence would otherwise count as a disclosure.
        context_chars: A term that shares just one document with an entity co-occurs with it if it
            lies within so many characters of it.
        stem_letters: How many first letters a generalised term keeps.
    """

    identifiers: Sequence[IdentifierType] = IDENTIFIER_TYPES
    max_disclosure: float = 0.9
    min_confidence: float = 0.5
    context_chars: int = 48
    stem_letters: int = 3


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add the array ``pii`` to every row, replacing a column of that name.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and its
    ``replacement``. The identifiers come first, by kind and then by start; kinds may overlap. The
    disclosing terms follow as kind ``term``, in any document, unless they start in an identifier.

    Null and empty texts have no spans, and a text of any length is searched whole. Repeated rows
    get equal spans, and neither they nor near copies add evidence. An empty table stays empty.
    """
    key = F.struct(DOC_ID_COL, F.xxhash64(TEXT_COL).alias("text_hash")).alias("key")
    with scratch_scope() as keep:
        found = _find_disclosing_occurrences(
            docs.select(key, TEXT_COL), policy
        ).groupBy("key")
        hits = keep(
            found.agg(F.collect_set(F.struct("place", "replacement")).alias("hits"))
        )
    keyed = docs.select(key, F.struct("*").alias("row"))
    rows = keyed.join(
        F.broadcast(hits) if fits_broadcast(hits) else hits, "key", "left"
    )
    spans = let(
        text_or_empty(f"row.{TEXT_COL}"),
        lambda text: _build_redaction_spans(text, F.col("hits"), policy),
    )
    return rows.select(F.col("row").withField(PII_COL, spans).alias("row")).select(
        "row.*"
    )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """All rows and columns, with the spans of ``find_personal_data`` replaced in ``text``.

    A row without spans stays exactly as it is. In the others, ``length_column`` is set to the
    new text's number of characters.
    """
    found = find_personal_data(
        docs.select(DOC_ID_COL, TEXT_COL, F.struct("*").alias("doc")), policy
    )

    def with_text(text: Column) -> Column:
        doc = F.col("doc").withField(TEXT_COL, text)
        if length_column is None:
            return doc
        length = F.length(text).cast(docs.schema[length_column].dataType)
        return doc.withField(length_column, length)

    def rewritten(spans: Column) -> Column:
        text = let(
            _sort_by_start(spans),
            lambda ordered: replace_spans(text_or_empty(), ordered),
        )
        return F.when(F.size(spans) > 0, let(text, with_text)).otherwise(F.col("doc"))

    return found.select(F.inline(F.transform(F.array(PII_COL), rewritten)))


def find_disclosing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Each lower-case ``term`` that must go, its highest ``disclosure`` and its ``replacement``."""
    texts, contexts = _extract_texts_and_contexts(docs, policy)
    return _find_terms_over_threshold(
        texts, contexts, _compute_document_frequencies(texts, policy), policy
    )


def _extract_texts_and_contexts(
    docs: DataFrame, policy: SanitisationPolicy
) -> tuple[DataFrame, DataFrame]:
    """The texts that count, and the ``context`` of each ``entity`` in those and in near copies.

    A near copy can name someone else, as a form letter does, so its contexts are examined too.
    """
    texts = _deduplicate_texts(docs)
    mentioning = materialize(_find_texts_with_mentions(texts, policy))
    near_copies = broadcast_if_small(_find_near_duplicates(mentioning))
    marked = mentioning.join(near_copies, "text_hash", "left")
    contexts = marked.select("text_hash", "near_copy", F.inline("contexts"))
    return texts.join(near_copies, "text_hash", "left_anti"), contexts


def _find_near_duplicates(sketched: DataFrame) -> DataFrame:
    """The texts that add little to those before them, in the order of their hashes."""
    shingles = sketched.select("text_hash", F.explode("sketch").alias("shingle"))
    firsts = shingles.groupBy("shingle").agg(F.min("text_hash").alias("text_hash"))
    return (
        sketched.select("text_hash", F.size("sketch").alias("size"))
        .join(firsts.groupBy("text_hash").count(), "text_hash", "left")
        .filter(F.zeroifnull("count") <= NEAR_COPY_NOVELTY * F.col("size"))
        .selectExpr("text_hash", "true AS near_copy")
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Each ``text`` once, with its ``text_hash``. Only texts that have copies are grouped."""
    hashed = docs.select(F.xxhash64(TEXT_COL).alias("text_hash"), DOC_ID_COL, TEXT_COL)
    copied = hashed.groupBy("text_hash").count().filter(F.col("count") > 1)
    marked = join_by_key(hashed, copied, "text_hash", spread_by=DOC_ID_COL)
    is_single = F.col("count").isNull()
    single, copies = (
        marked.filter(c).select("text_hash", TEXT_COL) for c in (is_single, ~is_single)
    )
    return single.unionByName(materialize(copies.distinct()))


def _find_disclosing_occurrences(
    docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """The ``key`` of the row, the ``place`` among its words and the ``replacement`` of each use.

    The common terms are judged where they stand, so only uses of rare ones can enter a shuffle.
    """
    texts, contexts = _extract_texts_and_contexts(
        docs.select(f"key.{DOC_ID_COL}", TEXT_COL), policy
    )
    frequencies = _compute_document_frequencies(texts, policy)
    terms = _find_terms_over_threshold(texts, contexts, frequencies, policy)
    disclosing = broadcast_if_small(
        terms.select(F.xxhash64("term").alias("hash"), "replacement")
    )
    all_uses = frequencies.agg(F.zeroifnull(F.sum("frequency"))).first()[0]
    common = (
        frequencies.filter(F.col("frequency") > all_uses / MAX_COMMON_TERMS)
        .join(disclosing, "hash", "left")
        .select("hash", F.struct("replacement").alias("common"))
    )
    words = F.posexplode(F.regexp_extract_all(text_or_empty(), F.lit(_WORD_PATTERN), 0))
    is_rare = F.col("common").isNull()
    settled = F.col("common.replacement")
    return (
        docs.select("key", words.alias("place", "word"))
        .withColumn("hash", F.xxhash64(F.lower("word")))
        .join(F.broadcast(common), "hash", "left")
        .filter(is_rare | settled.isNotNull())
        .withColumn(
            "hash", F.when(is_rare, F.col("hash")).otherwise(F.xxhash64("key", "place"))
        )
        .join(disclosing.toDF("hash", "if_rare"), "hash", "left")
        .select("key", "place", F.coalesce(settled, "if_rare").alias("replacement"))
        .filter(F.col("replacement").isNotNull())
    )


def _find_terms_over_threshold(
    texts: DataFrame,
    contexts: DataFrame,
    frequencies: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    total = texts.count()
    joint = F.col("joint")
    frequency = F.col("frequency")
    mentions = F.col("entity_docs")
    information = F.log(total / mentions)
    disclosure = F.try_divide(F.log(joint / frequency) + information, information)
    exceeding = materialize(
        _count_co_occurrences(texts, contexts, frequencies, policy)
        .join(frequencies, F.xxhash64("term") == F.col("hash"), "left")
        .fillna(1, ["frequency"])
        .filter(
            (disclosure >= policy.max_disclosure)
            & (joint > policy.min_confidence * frequency)
        )
        .groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"))
    )
    is_stem = F.col("term").endswith(_STEM_WILDCARD)
    unsafe_stems = exceeding.filter(is_stem).selectExpr(
        "term AS stem", "true AS unsafe"
    )
    terms = exceeding.filter(~is_stem).withColumn("stem", _stem(F.col("term"), policy))
    replacement = F.coalesce(
        F.when(F.col("unsafe").isNull(), F.col("stem")), F.lit(REDACTION_PLACEHOLDER)
    )
    return join_by_key(terms, unsafe_stems, "stem", spread_by="term").select(
        "term", "disclosure", replacement.alias("replacement")
    )


def _stem(term: Column, policy: SanitisationPolicy) -> Column:
    """The generalised term; null if that would hide less than two letters."""
    stem = F.concat(F.substring(term, 1, policy.stem_letters), F.lit(_STEM_WILDCARD))
    return F.when(F.length(term) >= policy.stem_letters + 2, stem)


def _terms_and_stems(words: Column, policy: SanitisationPolicy) -> Column:
    def with_stems(terms: Column) -> Column:
        stems = F.array_distinct(F.transform(terms, lambda term: _stem(term, policy)))
        return F.concat(terms, F.array_compact(stems))

    return let(F.array_distinct(words), with_stems)


def _extract_terms(policy: SanitisationPolicy) -> Column:
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    return _terms_and_stems(words, policy)


def _compute_document_frequencies(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    terms = texts.select(F.explode(_extract_terms(policy)).alias("term"))
    by_hash = terms.groupBy(F.xxhash64("term").alias("hash"))
    return materialize(by_hash.agg(F.count("*").alias("frequency")))


def _count_co_occurrences(
    texts: DataFrame,
    contexts: DataFrame,
    frequencies: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Per ``term`` and ``joint`` count, the ``entity_docs`` of the rarest entity with that count.

    The joint count is the number of texts in which term and entity co-occur. A passage that several
    texts share counts for each, as it does in the frequencies that the count is compared with.
    """
    mentions = (
        contexts.filter(F.isnull("near_copy")).select("entity", "text_hash").distinct()
    )
    entities = materialize(mentions.groupBy("entity").agg(*_text_set_signature()))
    # The first and last piece of a context are empty, or words that its edges have cut.
    words = let(
        F.split(F.lower("context"), _WORD_SEPARATOR_PATTERN),
        lambda pieces: F.slice(pieces, 2, F.greatest(F.size(pieces) - 2, F.lit(0))),
    )
    sized = join_by_key(contexts, entities, "entity", spread_by="text_hash")
    beside = F.explode(_terms_and_stems(words, policy)).alias("term"), F.lit(1).alias(
        "joint"
    )
    pairs = sized.fillna(1, ["entity_docs"]).select(*beside, "entity_docs")
    if not entities.filter("entity_docs > 1").isEmpty():
        pairs = pairs.unionByName(
            _find_recurring_pairs(texts, mentions, entities, frequencies, policy)
        )
    return pairs.groupBy("term", "joint").agg(F.min("entity_docs").alias("entity_docs"))


def _find_recurring_pairs(
    texts: DataFrame,
    mentions: DataFrame,
    entities: DataFrame,
    frequencies: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """``term``, ``joint`` and ``entity_docs`` of the pairs that share several texts and can matter.

    Pairing every term of a text with every entity would be quadratic in a list of addresses. But
    entities of the very same texts have the same counts, so one stands for all. A term of the very
    same texts as an entity discloses no other more, so it is not paired. And any other term can
    only predict entities that are frequent enough, given its own frequency.
    """
    alike = entities.filter(F.col("entity_docs") > 1).groupBy(
        "texts_hash", "entity_docs"
    )
    chosen = alike.agg(F.min("entity").alias("entity"))
    per_text = broadcast_if_small(
        join_by_key(mentions, chosen, "entity", spread_by="text_hash")
        .dropna()
        .groupBy("text_hash")
        .agg(F.collect_list(F.struct("entity", "entity_docs")).alias("entities"))
    )
    held = texts.join(per_text, "text_hash", "left_semi")
    held = materialize(held.select("text_hash", _extract_terms(policy).alias("terms")))
    uses = held.select("text_hash", F.explode("terms").alias("term"))
    needed = F.greatest(policy.min_confidence * F.col("frequency"), F.lit(1)).alias(
        "needed"
    )
    candidates = materialize(
        uses.groupBy("term")
        .agg(*_text_set_signature())
        .filter("entity_docs > 1")
        .join(frequencies, F.xxhash64("term") == F.col("hash"))
        .select("term", "entity_docs", "texts_hash", needed)
        .filter("entity_docs > needed")
        .join(chosen, ["texts_hash", "entity_docs"], "left")
    )
    matched = candidates.dropna().selectExpr(
        "term", "entity_docs AS joint", "entity_docs"
    )
    unmatched = candidates.filter(F.isnull("entity")).select("term", "needed")
    return matched.unionByName(
        join_by_key(uses, unmatched, "term", spread_by="text_hash")
        .dropna()
        .groupBy("text_hash")
        .agg(F.collect_list(F.struct("term", "needed")).alias("terms"))
        .join(per_text, "text_hash")
        .select("entities", F.inline("terms"))
        .selectExpr("term", "inline(filter(entities, own -> own.entity_docs > needed))")
        .groupBy("term", "entity", "entity_docs")
        .agg(F.count("*").alias("joint"))
        .filter("joint > 1")
        .drop("entity")
    )


def _text_set_signature() -> tuple[Column, Column]:
    """Aggregates that tell which texts a group has: their number, and a hash of them all."""
    return F.count("*").alias("entity_docs"), F.bit_xor("text_hash").alias("texts_hash")


def _compute_minhash_sketch(text: Column) -> Column:
    def smallest_hashes(words: Column) -> Column:
        def shingle(first: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, first + ahead) for ahead in range(SHINGLE_WORDS))
            )

        firsts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
        )
        hashes = F.array_distinct(F.transform(firsts, shingle))
        return F.slice(F.sort_array(hashes), 1, SKETCH_HASHES)

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0), smallest_hashes
    )


def _find_texts_with_mentions(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """The texts that mention an entity, each with its mentions' ``contexts`` and its ``sketch``."""
    margin = policy.context_chars + 1
    padding = F.lit(" " * margin)

    def in_context(text: Column, mentions: Column) -> Column:
        def describe(padded: Column, mention: Column) -> Column:
            context = substring_from_chunks(
                padded, mention["start"], mention["end"] + 2 * margin
            )
            return F.struct(
                F.xxhash64(mention["entity"]).alias("entity"), context.alias("context")
            )

        described = let(
            split_into_chunks(F.concat(padding, text, padding)),
            lambda padded: F.transform(
                mentions, lambda mention: describe(padded, mention)
            ),
        )
        found = F.struct(
            described.alias("contexts"), _compute_minhash_sketch(text).alias("sketch")
        )
        return F.when(F.size(mentions) > 0, F.array(found))

    def of_text(text: Column) -> Column:
        mentions = find_identifiers(text, policy.identifiers)
        return let(mentions, lambda found: in_context(text, found))

    return texts.select("text_hash", F.inline(let(text_or_empty(), of_text)))


def _build_redaction_spans(
    text: Column, hits: Column, policy: SanitisationPolicy
) -> Column:
    def masked(mention: Column) -> Column:
        mask = F.concat(F.lit("["), F.upper(mention["kind"]), F.lit("]"))
        return F.struct(mention["kind"], mention["start"], mention["end"], mask)

    def term_spans(words: Column) -> Column:
        def span(hit: Column) -> Column:
            word = words[hit["place"]]
            return F.struct(
                F.lit(TERM_KIND), word["start"], word["end"], hit["replacement"]
            )

        return F.transform(hits, span).cast(_SPANS_SCHEMA)

    def is_free_term(span: Column) -> Column:
        return (span["kind"] == TERM_KIND) & (span["reach"] <= span["start"])

    def with_terms(direct: Column) -> Column:
        every = _sort_by_start(
            F.concat(direct, let(find_matches(text, _WORD_PATTERN), term_spans))
        )
        free = F.transform(
            F.filter(let(every, with_reach), is_free_term), _drop_reach_field
        )
        return F.when(hits.isNull(), direct).otherwise(F.concat(direct, free))

    mentions = find_identifiers(text, policy.identifiers)
    return let(F.transform(mentions, masked).cast(_SPANS_SCHEMA), with_terms)


def _drop_reach_field(span: Column) -> Column:
    return span.dropFields("reach")


def _sort_by_start(spans: Column) -> Column:
    """Sorted by start; of spans that start together, identifiers come before terms."""

    def keyed(span: Column) -> Column:
        is_term = span["kind"] == TERM_KIND
        return F.struct(
            span["start"].alias("start"), is_term.alias("is_term"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, keyed))["span"]
